SELECT dest_branch, dest_district, dest_district_name, count(*) AS n_parcels,
       CAST(coalesce(sum(cod), 0) AS BIGINT) AS cod_total, CAST(coalesce(sum(weight), 0) AS BIGINT) AS weight_total
FROM ({{backlog_detail}}) GROUP BY ALL
