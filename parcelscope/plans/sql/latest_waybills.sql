SELECT * EXCLUDE (rn, n_versions), n_versions FROM (
    SELECT *,
           count(*) OVER (PARTITION BY parcel_id) AS n_versions,
           row_number() OVER (
               PARTITION BY parcel_id
               ORDER BY entered_ms DESC NULLS LAST, ingest_id DESC NULLS LAST, dest_office DESC NULLS LAST,
                        origin_office DESC NULLS LAST, sent_ms DESC NULLS LAST, fee DESC NULLS LAST,
                        weight DESC NULLS LAST, cod DESC NULLS LAST, goods_code DESC NULLS LAST,
                        service_code DESC NULLS LAST, day DESC NULLS LAST) AS rn
    FROM ({{typed_waybills}}))
WHERE rn = 1
