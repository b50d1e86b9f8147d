SELECT report_date, current_branch, current_office, goods_type, count(*) AS parcel_count
FROM ({{documented_backlog}})
GROUP BY ALL
