SELECT goods_code,
       CASE goods_code WHEN 'HH' THEN 'HANG' WHEN 'TH' THEN 'THU' WHEN 'KH' THEN 'KIEN' END AS goods_type,
       count(*) AS n_rows
FROM waybills GROUP BY goods_code
