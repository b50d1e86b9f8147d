SELECT parcel_id, status, event_ms, office,
       coalesce(CAST(epoch_ms(event_ms) AS DATE), day) AS event_date,
       day > coalesce(CAST(epoch_ms(event_ms) AS DATE), day) AS is_late
FROM ({{typed_scans}})
