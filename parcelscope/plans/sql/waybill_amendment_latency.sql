WITH entries AS (
    SELECT parcel_id, entered_ms, dest_office FROM ({{typed_waybills}}) WHERE entered_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY parcel_id, entered_ms ORDER BY ingest_id DESC NULLS LAST, dest_office DESC NULLS LAST) = 1
),
a AS (
    SELECT parcel_id, entered_ms AS amended_ms,
           (entered_ms - min(entered_ms) OVER (PARTITION BY parcel_id)) / 3600000.0 AS hours_since_entry,
           lag(dest_office) OVER (PARTITION BY parcel_id ORDER BY entered_ms) AS old_dest,
           dest_office AS new_dest
    FROM entries QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY entered_ms) > 1
)
SELECT a.*, coalesce(s.office = a.old_dest, false) AS at_old_dest
FROM a LEFT JOIN ({{typed_scans}}) s ON s.parcel_id = a.parcel_id AND s.event_ms <= a.amended_ms
QUALIFY row_number() OVER (
    PARTITION BY a.parcel_id, a.amended_ms
    ORDER BY s.event_ms DESC NULLS LAST, s.status DESC NULLS LAST, s.ingest_id DESC NULLS LAST, s.office DESC NULLS LAST) = 1
