WITH stored AS (
    SELECT 'before' AS stage, * FROM classified WHERE dt_carga_etl < '2025-01-01'
    UNION ALL SELECT 'after', * FROM classified
),
view_row AS (
    SELECT 'vw_controle_carga_mensal' AS view_name, stage, count(*) AS counted
    FROM stored GROUP BY stage, date_trunc('month', dt_carga_etl)
    UNION ALL
    SELECT 'vw_mortalidade_cronica_saneamento', stage, count(*)
    FROM stored
    JOIN fato_indicadores_sociais USING (id_municipio)
    JOIN dim_nivel_saneamento USING (id_nivel_saneamento)
    JOIN dim_municipio USING (id_municipio)
    WHERE chronic AND died
    GROUP BY stage, ds_municipio, ds_nivel
)
SELECT view_name, stage, count(counted) AS view_rows, coalesce(sum(counted), 0)::BIGINT AS total
FROM (
    SELECT view_name, unnest(['before', 'after']) AS stage
    FROM (VALUES ('vw_controle_carga_mensal'), ('vw_mortalidade_cronica_saneamento')) names (view_name)
)
LEFT JOIN view_row USING (view_name, stage)
GROUP BY ALL
