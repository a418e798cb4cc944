SELECT ds_municipio, ds_nivel,
       count(*) FILTER ((a.dt_carga_etl < '2025-01-01' AND s.dt_carga_etl < '2025-01-01') IS NOT false)
           AS total_before,
       count(*) - total_before AS added, count(*) AS total_obitos
FROM classified a
JOIN fato_indicadores_sociais s USING (id_municipio)
JOIN dim_nivel_saneamento USING (id_nivel_saneamento)
JOIN dim_municipio USING (id_municipio)
WHERE chronic AND died
GROUP BY ds_municipio, ds_nivel
