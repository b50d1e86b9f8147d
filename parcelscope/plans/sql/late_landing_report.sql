SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE event_ms IS NULL) AS n_untimed,
       count(*) FILTER (WHERE CAST(epoch_ms(event_ms) AS DATE) < day) AS n_late,
       CAST(coalesce(max(day - CAST(epoch_ms(event_ms) AS DATE)) FILTER (WHERE CAST(epoch_ms(event_ms) AS DATE) < day), 0)
            AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE CAST(epoch_ms(event_ms) AS DATE) > day) AS n_future
FROM ({{typed_scans}}) GROUP BY day
