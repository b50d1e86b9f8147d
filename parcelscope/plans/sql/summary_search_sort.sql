SELECT *, CAST(row_number() OVER (ORDER BY parcel_count DESC, current_branch, current_office, goods_type) AS INTEGER) AS rank
FROM ({{backlog_summary}})
WHERE contains(lower(current_branch), '000') OR contains(lower(current_office), '000') OR contains(lower(goods_type), '000')
