WITH w AS ({{typed_waybills}}),
firsts AS (
    SELECT parcel_id, dest_office AS first_dest FROM w
    QUALIFY row_number() OVER (
        PARTITION BY parcel_id
        ORDER BY entered_ms ASC NULLS LAST, ingest_id ASC NULLS LAST, dest_office ASC NULLS LAST) = 1
),
lasts AS (SELECT parcel_id, dest_office AS last_dest FROM ({{latest_waybills}})),
counts AS (
    SELECT parcel_id, count(DISTINCT dest_office) AS n_dests, count(*) AS n_rows FROM w GROUP BY parcel_id
)
SELECT c.parcel_id, f.first_dest, l.last_dest, c.n_dests, c.n_rows
FROM counts c JOIN firsts f USING (parcel_id) JOIN lasts l USING (parcel_id)
WHERE c.n_dests >= 2
