SELECT co_uf, year, ds_nivel, count(*) AS admissions, sum(vl_total_internacao)::DECIMAL(22, 2) AS total_cost,
       count(*) FILTER (died) AS deaths, deaths / admissions AS death_rate
FROM aligned
JOIN dim_nivel_saneamento USING (id_nivel_saneamento)
JOIN dim_municipio USING (id_municipio)
WHERE chronic
GROUP BY co_uf, year, ds_nivel
