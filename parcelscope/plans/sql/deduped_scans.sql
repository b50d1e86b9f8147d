SELECT parcel_id, status, event_ms, office, courier, ingest_id, day FROM (
    SELECT *, row_number() OVER (
        PARTITION BY parcel_id, status, event_ms
        ORDER BY ingest_id DESC NULLS LAST, office DESC NULLS LAST, courier DESC NULLS LAST,
                 day DESC NULLS LAST) AS rn
    FROM ({{typed_scans}}))
WHERE rn = 1
