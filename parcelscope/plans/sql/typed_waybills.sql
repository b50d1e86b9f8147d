SELECT parcel_id, origin_office, dest_office,
       TRY_CAST(trunc(TRY_CAST(trim(sent_ms) AS DECIMAL(38,18))) AS BIGINT) AS sent_ms,
       TRY_CAST(trunc(TRY_CAST(trim(fee) AS DECIMAL(38,18))) AS BIGINT) AS fee,
       TRY_CAST(trunc(TRY_CAST(trim(entered_ms) AS DECIMAL(38,18))) AS BIGINT) AS entered_ms,
       TRY_CAST(trunc(TRY_CAST(trim(weight) AS DECIMAL(38,18))) AS BIGINT) AS weight,
       TRY_CAST(trunc(TRY_CAST(trim(cod) AS DECIMAL(38,18))) AS BIGINT) AS cod,
       goods_code, service_code,
       TRY_CAST(trunc(TRY_CAST(trim(ingest_id) AS DECIMAL(38,18))) AS BIGINT) AS ingest_id,
       CAST(strptime(partition, '%Y%m%d') AS DATE) AS day,
       CAST(epoch_ms(TRY_CAST(trunc(TRY_CAST(trim(sent_ms) AS DECIMAL(38,18))) AS BIGINT)) AS DATE) AS send_date
FROM waybills
