SELECT ds_municipio, ds_nivel, count(*) AS total_obitos
FROM classified
JOIN fato_indicadores_sociais USING (id_municipio)
JOIN dim_nivel_saneamento USING (id_nivel_saneamento)
JOIN dim_municipio USING (id_municipio)
WHERE chronic AND died
GROUP BY ALL
