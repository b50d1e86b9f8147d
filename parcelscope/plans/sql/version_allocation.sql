SELECT p.as_of AS report_date, 'backlog_unassigned' AS metric,
       coalesce((SELECT max(version) FROM version_ledger WHERE metric = 'backlog_unassigned'), 0) + 1 AS version,
       p.report_ms AS updated_ms
FROM ({{params}}) p
