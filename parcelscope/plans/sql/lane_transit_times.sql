WITH directory AS ({{directory}}),
w AS (SELECT * FROM ({{latest_waybills}}) WHERE sent_ms IS NOT NULL),
d AS (
    SELECT parcel_id, min(event_ms) AS delivered_ms FROM ({{typed_scans}})
    WHERE status = 501 AND event_ms IS NOT NULL GROUP BY parcel_id
),
t AS (
    SELECT o.branch AS origin_branch, dd.branch AS dest_branch, (d.delivered_ms - w.sent_ms) / 3600000.0 AS h
    FROM w JOIN d USING (parcel_id)
    LEFT JOIN directory o ON o.office = w.origin_office
    LEFT JOIN directory dd ON dd.office = w.dest_office
)
SELECT origin_branch, dest_branch, count(*) AS n_parcels, median(h) AS median_hours, max(h) AS max_hours
FROM t WHERE h >= 0 GROUP BY ALL
