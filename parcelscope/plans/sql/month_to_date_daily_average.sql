WITH p AS ({{params}}),
days AS (SELECT CAST(d AS DATE) AS d FROM p, range(CAST(date_trunc('month', p.as_of) AS TIMESTAMP),
                                                   CAST(p.as_of + 1 AS TIMESTAMP), INTERVAL 1 DAY) t(d)),
divisor AS (SELECT sum(CASE dayofweek(d) WHEN 6 THEN 0.5 WHEN 0 THEN 0.0 ELSE 1.0 END) AS v FROM days),
directory AS ({{directory}})
SELECT dir.branch, count(DISTINCT s.parcel_id) AS n_delivered, CAST(divisor.v AS DOUBLE) AS divisor,
       CASE WHEN divisor.v = 0 THEN NULL ELSE count(DISTINCT s.parcel_id) / divisor.v END AS avg_per_day
FROM ({{typed_scans}}) s CROSS JOIN p CROSS JOIN divisor
LEFT JOIN directory dir ON dir.office = s.office
WHERE s.status = 501 AND CAST(epoch_ms(s.event_ms) AS DATE) BETWEEN CAST(date_trunc('month', p.as_of) AS DATE) AND p.as_of
GROUP BY dir.branch, divisor.v
