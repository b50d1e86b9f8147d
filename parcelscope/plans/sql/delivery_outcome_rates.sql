WITH flags AS (
    SELECT parcel_id, bool_or(status = 501) AS delivered, bool_or(status = 503) AS cancelled,
           bool_or(status = 504) AS returned
    FROM ({{typed_scans}}) GROUP BY parcel_id HAVING bool_or(status = 500)
),
directory AS ({{directory}})
SELECT d.branch AS dest_branch, count(*) AS n_dispatched, count(*) FILTER (WHERE delivered) AS n_delivered,
       count(*) FILTER (WHERE cancelled) AS n_cancelled, count(*) FILTER (WHERE returned) AS n_returned,
       count(*) FILTER (WHERE delivered) / count(*) AS delivered_rate
FROM flags f JOIN ({{latest_waybills}}) w USING (parcel_id)
LEFT JOIN directory d ON d.office = w.dest_office
GROUP BY d.branch
