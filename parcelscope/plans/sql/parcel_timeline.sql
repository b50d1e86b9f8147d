WITH s AS (SELECT * FROM ({{deduped_scans}}) WHERE event_ms IS NOT NULL),
w AS (SELECT parcel_id, origin_office, dest_office, sent_ms FROM ({{latest_waybills}}))
SELECT w.parcel_id, w.origin_office, w.dest_office, w.sent_ms,
       min(s.event_ms) FILTER (s.status = 300) AS handed_over_ms,
       min(s.event_ms) FILTER (s.status = 400 AND s.office = w.dest_office) AS arrived_ms,
       min(s.event_ms) FILTER (s.status = 500) AS dispatched_ms,
       first(s.status ORDER BY s.event_ms, s.status) FILTER (s.status IN (501, 503, 504)) AS outcome_status,
       min(s.event_ms) FILTER (s.status IN (501, 503, 504)) AS outcome_ms,
       min(s.event_ms) FILTER (s.status = 501) AS delivered_ms,
       count(*) FILTER (s.status = 500) AS n_dispatches
FROM w LEFT JOIN s ON s.parcel_id = w.parcel_id
GROUP BY ALL
