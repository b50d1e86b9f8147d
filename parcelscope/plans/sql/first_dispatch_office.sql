WITH latest AS (
    SELECT parcel_id, status FROM ({{typed_scans}})
    QUALIFY row_number() OVER (
        PARTITION BY parcel_id
        ORDER BY event_ms DESC NULLS LAST, status DESC NULLS LAST,
                 ingest_id DESC NULLS LAST, office DESC NULLS LAST) = 1
),
dispatch AS (
    SELECT parcel_id, office, event_ms FROM ({{typed_scans}})
    WHERE status = 500 AND event_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY event_ms ASC, office ASC NULLS LAST) = 1
)
SELECT l.parcel_id, l.status AS latest_status, d.office AS dispatch_office, d.event_ms AS dispatch_ms
FROM latest l LEFT JOIN dispatch d ON d.parcel_id = l.parcel_id
WHERE l.status > 500
