WITH s AS (SELECT * FROM ({{deduped_scans}}) WHERE event_ms IS NOT NULL),
r AS (
    SELECT parcel_id, status AS return_status, event_ms AS return_ms FROM s
    WHERE status IN (503, 504)
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY event_ms, status) = 1
),
e AS (
    SELECT r.*, s.event_ms AS reentry_ms, s.office AS reentry_office
    FROM r JOIN s ON s.parcel_id = r.parcel_id AND s.status = 300 AND s.event_ms > r.return_ms
    QUALIFY row_number() OVER (PARTITION BY r.parcel_id ORDER BY s.event_ms, s.office NULLS LAST) = 1
)
SELECT parcel_id, return_status, return_ms, reentry_ms, reentry_office,
       (reentry_ms - return_ms) / 3600000.0 AS hours_to_reentry
FROM e
