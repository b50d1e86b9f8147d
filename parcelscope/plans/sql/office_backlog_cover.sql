WITH p AS ({{params}}),
backlog AS (
    SELECT current_office, current_branch, count(*) AS n_backlog FROM ({{backlog_detail}}) GROUP BY ALL
),
dispatched AS (
    SELECT s.office AS current_office, count(DISTINCT (s.parcel_id, CAST(epoch_ms(s.event_ms) AS DATE))) AS n
    FROM ({{typed_scans}}) s, p
    WHERE s.status = 500 AND s.day <= p.as_of
      AND CAST(epoch_ms(s.event_ms) AS DATE) BETWEEN p.as_of - 6 AND p.as_of
    GROUP BY s.office
)
SELECT b.current_branch, b.current_office, b.n_backlog, coalesce(d.n, 0) / 7.0 AS dispatched_per_day,
       CASE WHEN coalesce(d.n, 0) > 0 THEN b.n_backlog / (d.n / 7.0) END AS cover_days
FROM backlog b LEFT JOIN dispatched d USING (current_office)
