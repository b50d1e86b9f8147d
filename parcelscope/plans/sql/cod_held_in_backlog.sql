SELECT current_branch, count(*) AS n_parcels, count(*) FILTER (WHERE cod > 0) AS n_cod_parcels,
       CAST(coalesce(sum(cod), 0) AS BIGINT) AS cod_total, CAST(coalesce(sum(fee), 0) AS BIGINT) AS fee_total
FROM ({{backlog_detail}}) GROUP BY current_branch
