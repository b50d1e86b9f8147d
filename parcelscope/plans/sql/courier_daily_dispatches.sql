SELECT courier, CAST(epoch_ms(event_ms) AS DATE) AS day, count(*) AS n_dispatches,
       count(DISTINCT parcel_id) AS n_parcels, count(DISTINCT office) AS n_offices
FROM ({{deduped_scans}})
WHERE status = 500 AND courier IS NOT NULL AND event_ms IS NOT NULL
GROUP BY ALL
