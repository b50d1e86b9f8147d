WITH bounds AS (
    SELECT CAST(strptime(min(partition), '%Y%m%d') AS DATE) AS first_day,
           CAST(strptime(max(partition), '%Y%m%d') AS DATE) AS last_day FROM scans
),
days AS (
    SELECT CAST(d AS DATE) AS d FROM bounds, range(CAST(first_day AS TIMESTAMP), CAST(last_day + 1 AS TIMESTAMP), INTERVAL 1 DAY) t(d)
),
s AS ({{typed_scans}}),
w AS ({{typed_waybills}}),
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
directory AS ({{directory}})
SELECT l.d AS report_date, coalesce(dir.branch, 'CHUA_XAC_DINH') AS current_branch,
       coalesce(l.office, 'CHUA_XAC_DINH') AS current_office, count(*) AS n_backlog,
       count(*) FILTER (WHERE l.event_ms + 86400000 < epoch_ms(CAST(l.d + 1 AS TIMESTAMP))) AS n_overdue,
       count(*) FILTER (WHERE l.event_ms + 86400000 < epoch_ms(CAST(l.d + 1 AS TIMESTAMP))) / count(*) AS overdue_share
FROM latest_scan l
JOIN latest_waybill lw ON lw.d = l.d AND lw.parcel_id = l.parcel_id AND lw.dest_office = l.office
LEFT JOIN directory dir ON dir.office = l.office
WHERE l.status = 400 AND l.event_ms IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM excluded x WHERE x.d = l.d AND x.parcel_id = l.parcel_id)
GROUP BY ALL
