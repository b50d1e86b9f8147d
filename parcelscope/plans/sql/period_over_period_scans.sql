WITH p AS ({{params}}),
periods AS (
    SELECT 'current' AS period, as_of AS period_date FROM p
    UNION ALL SELECT 'day_1', as_of - 1 FROM p
    UNION ALL SELECT 'day_7', as_of - 7 FROM p
    UNION ALL SELECT 'month_1', CAST(as_of - INTERVAL 1 MONTH AS DATE) FROM p
    UNION ALL SELECT 'year_1', CAST(as_of - INTERVAL 1 YEAR AS DATE) FROM p
),
counts AS (
    SELECT pr.period, pr.period_date,
           (SELECT count(*) FROM ({{deduped_scans}}) s WHERE CAST(epoch_ms(s.event_ms) AS DATE) = pr.period_date)
               AS n_scans
    FROM periods pr
)
SELECT period, period_date, n_scans,
       CASE WHEN n_scans = 0 THEN NULL
            ELSE (SELECT n_scans FROM counts WHERE period = 'current') / n_scans END AS ratio
FROM counts
