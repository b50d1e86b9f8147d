SELECT parcel_id, sent_at,
       coalesce(epoch_ms(ts), CASE WHEN regexp_full_match(sent_at, '[+-]?[0-9]+') THEN TRY_CAST(sent_at AS BIGINT) END, 0)
           AS sent_at_ms,
       ts AS sent_at_ts
FROM (
    SELECT parcel_id, sent_at,
           CASE WHEN regexp_full_match(sent_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(sent_at, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM waybills)
