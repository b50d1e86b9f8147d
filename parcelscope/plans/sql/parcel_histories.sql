SELECT parcel_id,
       list(struct_pack(event_ms := event_ms, status := status, office := office, ingest_id := ingest_id)
            ORDER BY event_ms DESC NULLS LAST, status DESC NULLS LAST, ingest_id DESC NULLS LAST,
                     office DESC NULLS LAST) AS history,
       count(*) AS n_scans
FROM ({{deduped_scans}})
GROUP BY parcel_id
