SELECT parcel_id, status, office, event_ms, ingest_id, n_scans FROM (
    SELECT *, count(*) OVER (PARTITION BY parcel_id) AS n_scans,
           row_number() OVER (
               PARTITION BY parcel_id
               ORDER BY event_ms DESC NULLS LAST, status DESC NULLS LAST,
                        ingest_id DESC NULLS LAST, office DESC NULLS LAST) AS rn
    FROM ({{typed_scans}}))
WHERE rn = 1
