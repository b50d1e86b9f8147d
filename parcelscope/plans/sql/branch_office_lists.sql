SELECT current_branch, list_sort(list_distinct(list(current_office))) AS offices, sum(parcel_count) AS n_parcels
FROM ({{backlog_summary}}) GROUP BY current_branch
