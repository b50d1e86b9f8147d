SELECT parcel_id, count(*) AS n_scans, min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms
FROM ({{typed_scans}}) s
WHERE NOT EXISTS (SELECT 1 FROM waybills w WHERE w.parcel_id = s.parcel_id)
GROUP BY parcel_id
