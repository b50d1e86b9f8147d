WITH s AS (
    SELECT parcel_id, status, event_ms,
           lag(status) OVER (PARTITION BY parcel_id ORDER BY event_ms, status) AS prev,
           row_number() OVER (PARTITION BY parcel_id ORDER BY event_ms, status) AS rn
    FROM ({{deduped_scans}}) WHERE event_ms IS NOT NULL
),
a AS (
    SELECT parcel_id,
           max(CASE WHEN rn = 1 THEN status END) AS first_status,
           count(*) AS n_scans,
           count(*) FILTER (WHERE prev IS NOT NULL AND (prev, status) NOT IN (
               (100, 200), (200, 300), (300, 400), (400, 500), (500, 501), (500, 503), (500, 504),
               (503, 300), (504, 300))) AS n_bad_steps,
           count(*) FILTER (WHERE status IN (503, 504)) AS n_returns
    FROM s GROUP BY parcel_id
)
SELECT parcel_id, first_status, n_scans, first_status NOT IN (100, 200) AS bad_start, n_bad_steps, n_returns,
       first_status IN (100, 200) AND n_bad_steps = 0 AND n_returns <= 1 AS ok
FROM a
