SELECT co_uf, year,
       (row_number() OVER (PARTITION BY co_uf, year ORDER BY total_cost DESC, id_municipio))::INTEGER AS ranking,
       id_municipio, ds_municipio, admissions, total_cost,
       total_cost::DOUBLE / nullif(sum(total_cost) OVER (PARTITION BY co_uf, year), 0) AS state_share
FROM (
    SELECT co_uf, year, id_municipio, ds_municipio, count(*) AS admissions,
           sum(vl_total_internacao)::DECIMAL(22, 2) AS total_cost
    FROM classified JOIN dim_municipio USING (id_municipio)
    WHERE waterborne
    GROUP BY ALL
)
QUALIFY ranking <= 10
