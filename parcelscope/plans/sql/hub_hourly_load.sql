SELECT office, CAST(floor((event_ms % 86400000 + 86400000) % 86400000 / 3600000) AS INTEGER) AS hour, status,
       count(*) AS n_scans, count(DISTINCT parcel_id) AS n_parcels
FROM ({{deduped_scans}}) WHERE event_ms IS NOT NULL AND office IS NOT NULL
GROUP BY ALL
