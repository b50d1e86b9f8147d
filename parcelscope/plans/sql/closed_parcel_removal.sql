SELECT * FROM ({{typed_scans}}) s
WHERE NOT EXISTS (SELECT 1 FROM ({{typed_scans}}) c WHERE c.parcel_id = s.parcel_id AND c.status >= 500)
