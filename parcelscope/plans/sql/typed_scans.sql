SELECT parcel_id,
       TRY_CAST(trunc(TRY_CAST(trim(status) AS DECIMAL(38,18))) AS INTEGER) AS status,
       TRY_CAST(trunc(TRY_CAST(trim(event_ms) AS DECIMAL(38,18))) AS BIGINT) AS event_ms,
       office, courier,
       TRY_CAST(trunc(TRY_CAST(trim(ingest_id) AS DECIMAL(38,18))) AS BIGINT) AS ingest_id,
       CAST(strptime(partition, '%Y%m%d') AS DATE) AS day
FROM scans
WHERE TRY_CAST(trunc(TRY_CAST(trim(status) AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL
