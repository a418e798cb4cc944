SELECT grouping(co_uf, year, ds_nivel, id_capitulo)::INTEGER AS totalled, co_uf, year, ds_nivel, id_capitulo,
       count(*) AS admissions, sum(vl_total_internacao)::DECIMAL(22, 2) AS total_cost,
       count(*) FILTER (died) AS deaths, count(DISTINCT id_paciente) AS patients
FROM aligned
LEFT JOIN dim_municipio USING (id_municipio)
LEFT JOIN dim_nivel_saneamento USING (id_nivel_saneamento)
GROUP BY CUBE (co_uf, year, ds_nivel, id_capitulo)
HAVING count(*) > 0
