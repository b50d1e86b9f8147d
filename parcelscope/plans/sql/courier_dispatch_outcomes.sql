WITH s AS (SELECT * FROM ({{deduped_scans}}) WHERE event_ms IS NOT NULL),
d AS (SELECT parcel_id, courier, event_ms, CAST(epoch_ms(event_ms) AS DATE) AS day FROM s
      WHERE status = 500 AND courier IS NOT NULL)
SELECT courier, day, count(DISTINCT parcel_id) AS n_parcels,
       count(DISTINCT parcel_id) FILTER (WHERE EXISTS (SELECT 1 FROM s x WHERE x.parcel_id = d.parcel_id AND x.status = 501 AND x.event_ms > d.event_ms)) AS n_delivered,
       count(DISTINCT parcel_id) FILTER (WHERE EXISTS (SELECT 1 FROM s x WHERE x.parcel_id = d.parcel_id AND x.status = 503 AND x.event_ms > d.event_ms)) AS n_cancelled,
       count(DISTINCT parcel_id) FILTER (WHERE EXISTS (SELECT 1 FROM s x WHERE x.parcel_id = d.parcel_id AND x.status = 504 AND x.event_ms > d.event_ms)) AS n_returned
FROM d GROUP BY courier, day
