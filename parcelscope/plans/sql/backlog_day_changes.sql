WITH p AS ({{params}}),
s AS ({{typed_scans}}),
w AS ({{typed_waybills}}),
days AS (SELECT as_of AS d FROM p UNION ALL SELECT as_of - 1 FROM p),
latest_scan AS (
    SELECT days.d, s.* FROM days JOIN s ON s.day BETWEEN days.d - 59 AND days.d
    QUALIFY row_number() OVER (
        PARTITION BY days.d, s.parcel_id
        ORDER BY event_ms DESC NULLS LAST, status DESC NULLS LAST, ingest_id DESC NULLS LAST, office DESC NULLS LAST) = 1
),
excluded AS (
    SELECT DISTINCT days.d, s.parcel_id FROM days JOIN s ON s.day BETWEEN days.d - 59 AND days.d
    WHERE s.status >= 500 OR s.status IN (107, 201)
),
latest_waybill AS (
    SELECT days.d, w.parcel_id, w.dest_office FROM days JOIN w ON w.day BETWEEN days.d - 79 AND days.d
    QUALIFY row_number() OVER (
        PARTITION BY days.d, w.parcel_id
        ORDER BY entered_ms DESC NULLS LAST, ingest_id DESC NULLS LAST, dest_office DESC NULLS LAST,
                 origin_office DESC NULLS LAST, sent_ms DESC NULLS LAST, fee DESC NULLS LAST,
                 weight DESC NULLS LAST, cod DESC NULLS LAST, goods_code DESC NULLS LAST,
                 service_code DESC NULLS LAST) = 1
),
backlog AS (
    SELECT l.d, l.parcel_id, coalesce(l.office, 'CHUA_XAC_DINH') AS current_office
    FROM latest_scan l
    JOIN latest_waybill lw ON lw.d = l.d AND lw.parcel_id = l.parcel_id AND lw.dest_office = l.office
    WHERE l.status = 400 AND l.event_ms IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM excluded x WHERE x.d = l.d AND x.parcel_id = l.parcel_id)
),
t AS (SELECT b.* FROM backlog b, p WHERE b.d = p.as_of),
y AS (SELECT b.* FROM backlog b, p WHERE b.d = p.as_of - 1)
SELECT coalesce(t.parcel_id, y.parcel_id) AS parcel_id,
       CASE WHEN t.parcel_id IS NOT NULL AND y.parcel_id IS NOT NULL THEN 'stayed'
            WHEN t.parcel_id IS NOT NULL THEN 'entered' ELSE 'left' END AS change,
       coalesce(t.current_office, y.current_office) AS current_office
FROM t FULL OUTER JOIN y ON t.parcel_id = y.parcel_id
