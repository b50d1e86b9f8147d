WITH p AS ({{params}}),
w AS (
    SELECT w.parcel_id, w.service_code FROM ({{typed_waybills}}) w, p
    WHERE w.day BETWEEN p.as_of - 79 AND p.as_of
    QUALIFY row_number() OVER (
        PARTITION BY parcel_id
        ORDER BY entered_ms DESC NULLS LAST, ingest_id DESC NULLS LAST, dest_office DESC NULLS LAST,
                 origin_office DESC NULLS LAST, sent_ms DESC NULLS LAST, fee DESC NULLS LAST,
                 weight DESC NULLS LAST, cod DESC NULLS LAST, goods_code DESC NULLS LAST,
                 service_code DESC NULLS LAST) = 1
)
SELECT d.parcel_id, d.current_office, coalesce(w.service_code IN ('GLK', 'GCTP', 'BHS', 'VTQ'), false) AS excluded,
       w.service_code
FROM ({{backlog_detail}}) d JOIN w USING (parcel_id)
