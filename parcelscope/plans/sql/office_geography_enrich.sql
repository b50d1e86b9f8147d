WITH directory AS ({{directory}})
SELECT w.parcel_id, w.origin_office, o.branch AS origin_branch, o.district AS origin_district,
       o.district_name AS origin_district_name, w.dest_office, d.branch AS dest_branch,
       d.district AS dest_district, d.district_name AS dest_district_name
FROM ({{latest_waybills}}) w
LEFT JOIN directory o ON o.office = w.origin_office
LEFT JOIN directory d ON d.office = w.dest_office
