SELECT parcel_id,
       count(*) FILTER (WHERE status IN (107, 201, 501, 503, 504)) > 0 AS flagged,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IN (107, 201, 501, 503, 504)))),
                []::INTEGER[]) AS flag_codes
FROM ({{typed_scans}})
GROUP BY parcel_id
