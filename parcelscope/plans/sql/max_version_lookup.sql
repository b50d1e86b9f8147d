SELECT metric, max(version) AS max_version, max(report_date) FILTER (WHERE version = mv) AS max_date
FROM (SELECT *, max(version) OVER (PARTITION BY metric) AS mv FROM version_ledger)
GROUP BY metric
UNION ALL
SELECT 'backlog_unassigned', 0, NULL WHERE NOT EXISTS (SELECT 1 FROM version_ledger WHERE metric = 'backlog_unassigned')
