SELECT CASE grouping(co_regiao, co_uf, co_regiao_saude, id_municipio)
           WHEN 0 THEN 'municipality' WHEN 1 THEN 'health_region' WHEN 3 THEN 'state'
           WHEN 7 THEN 'region' ELSE 'total'
       END AS level,
       co_regiao, co_uf, co_regiao_saude, id_municipio, count(*) AS admissions,
       sum(vl_total_internacao)::DECIMAL(22, 2) AS total_cost, count(*) FILTER (fl_obito) AS deaths
FROM fato_internacoes JOIN dim_municipio USING (id_municipio)
GROUP BY ROLLUP (co_regiao, co_uf, co_regiao_saude, id_municipio)
HAVING count(*) > 0
