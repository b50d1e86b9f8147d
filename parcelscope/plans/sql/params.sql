SELECT CAST(strptime(max(partition), '%Y%m%d') AS DATE) AS as_of,
       epoch_ms(CAST(CAST(strptime(max(partition), '%Y%m%d') AS DATE) + 1 AS TIMESTAMP)) AS report_ms
FROM scans
