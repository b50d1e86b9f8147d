WITH params AS ({{params}}),
window_scans AS (
    SELECT s.* FROM ({{typed_scans}}) s, params
    WHERE s.day BETWEEN params.as_of - 59 AND params.as_of
),
newest_copies AS (
    SELECT * FROM window_scans
    QUALIFY ingest_id = max(ingest_id) OVER (PARTITION BY parcel_id, status, event_ms)
),
latest_scan AS (
    SELECT * FROM newest_copies
    QUALIFY row_number() OVER (
        PARTITION BY parcel_id
        ORDER BY event_ms DESC NULLS LAST, status DESC NULLS LAST,
                 ingest_id DESC NULLS LAST, office DESC NULLS LAST) = 1
),
candidates AS (
    SELECT l.parcel_id, l.status, l.office AS current_office, l.event_ms AS last_event_ms
    FROM latest_scan l
    WHERE l.status = 400 AND l.event_ms IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM newest_copies x
          WHERE x.parcel_id = l.parcel_id AND (x.status >= 500 OR x.status IN (107, 201)))
),
window_waybills AS (
    SELECT w.* FROM ({{typed_waybills}}) w, params
    WHERE w.day BETWEEN params.as_of - 79 AND params.as_of
),
latest_waybills AS (
    SELECT * FROM window_waybills
    QUALIFY row_number() OVER (
        PARTITION BY parcel_id
        ORDER BY entered_ms DESC NULLS LAST, ingest_id DESC NULLS LAST, dest_office DESC NULLS LAST,
                 origin_office DESC NULLS LAST, sent_ms DESC NULLS LAST, fee DESC NULLS LAST,
                 weight DESC NULLS LAST, cod DESC NULLS LAST, goods_code DESC NULLS LAST,
                 service_code DESC NULLS LAST) = 1
),
directory AS ({{directory}})
SELECT c.parcel_id,
       coalesce(w.origin_office, 'CHUA_XAC_DINH') AS origin_office,
       coalesce(o.branch, 'CHUA_XAC_DINH') AS origin_branch,
       coalesce(o.district, 'CHUA_XAC_DINH') AS origin_district,
       coalesce(o.district_name, 'CHUA_XAC_DINH') AS origin_district_name,
       coalesce(w.dest_office, 'CHUA_XAC_DINH') AS dest_office,
       coalesce(d.branch, 'CHUA_XAC_DINH') AS dest_branch,
       coalesce(d.district, 'CHUA_XAC_DINH') AS dest_district,
       coalesce(d.district_name, 'CHUA_XAC_DINH') AS dest_district_name,
       coalesce(c.current_office, 'CHUA_XAC_DINH') AS current_office,
       coalesce(cur.branch, 'CHUA_XAC_DINH') AS current_branch,
       CASE w.goods_code WHEN 'HH' THEN 'HANG' WHEN 'TH' THEN 'THU' WHEN 'KH' THEN 'KIEN'
            ELSE 'CHUA_XAC_DINH' END AS goods_type,
       CAST(c.status AS BIGINT) AS status,
       c.last_event_ms, w.sent_ms, w.entered_ms, w.cod, w.fee, w.weight,
       params.as_of AS report_date
FROM candidates c
JOIN latest_waybills w ON w.parcel_id = c.parcel_id
CROSS JOIN params
LEFT JOIN directory cur ON cur.office = c.current_office
LEFT JOIN directory o ON o.office = w.origin_office
LEFT JOIN directory d ON d.office = w.dest_office
WHERE c.current_office = w.dest_office
