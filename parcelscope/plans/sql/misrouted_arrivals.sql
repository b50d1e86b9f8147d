SELECT s.office, count(*) AS n_scans, count(DISTINCT s.parcel_id) AS n_parcels
FROM ({{deduped_scans}}) s JOIN ({{latest_waybills}}) w USING (parcel_id)
WHERE s.status = 400 AND s.office IS NOT NULL AND w.dest_office IS NOT NULL AND s.office <> w.dest_office
GROUP BY s.office
