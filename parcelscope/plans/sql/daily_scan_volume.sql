SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, strftime(CAST(epoch_ms(event_ms) AS DATE), '%Y%m%d') AS day_key,
       status, count(*) AS n_scans, count(DISTINCT parcel_id) AS n_parcels
FROM ({{deduped_scans}}) WHERE event_ms IS NOT NULL
GROUP BY ALL
