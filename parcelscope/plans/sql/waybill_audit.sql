WITH l AS ({{latest_waybills}}),
dup AS (SELECT count(*) AS n FROM (SELECT parcel_id FROM waybills GROUP BY parcel_id HAVING count(*) > 1))
SELECT 'duplicate_id' AS "check", (SELECT n FROM dup) AS n_failed
UNION ALL SELECT 'no_scan', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM scans s WHERE s.parcel_id = l.parcel_id)) FROM l
UNION ALL SELECT 'slow_entry', count(*) FILTER (WHERE coalesce(NOT (entered_ms - sent_ms BETWEEN 0 AND 180000), true)) FROM l
UNION ALL SELECT 'weight_band', count(*) FILTER (WHERE (goods_code = 'TH' AND coalesce(NOT (weight BETWEEN 10 AND 100), true))
                                                 OR (goods_code = 'HH' AND coalesce(NOT (weight BETWEEN 100 AND 10000), true))) FROM l
UNION ALL SELECT 'fee_range', count(*) FILTER (WHERE coalesce(NOT (fee BETWEEN 10000 AND 1000000), true)) FROM l
UNION ALL SELECT 'cod_range', count(*) FILTER (WHERE cod IS NULL OR (cod <> 0 AND NOT (cod BETWEEN 10000 AND 1000000))) FROM l
