WITH keyed (table_name, rule, row_key, value) AS (
    SELECT 'dim_municipio', 'co_ibge_7', id_municipio, co_ibge_7::VARCHAR FROM dim_municipio
    UNION ALL SELECT 'dim_municipio', 'co_ibge_6', id_municipio, co_ibge_6::VARCHAR FROM dim_municipio
    UNION ALL SELECT 'dim_municipio', 'co_mun_res', id_municipio, co_mun_res::VARCHAR FROM dim_municipio
    UNION ALL SELECT 'dim_cid10', 'tp_nivel,co_cid', id_cid, tp_nivel || '/' || co_cid FROM dim_cid10
    UNION ALL SELECT 'dim_estabelecimento_saude', 'co_cnes', id_estabelecimento, co_cnes::VARCHAR
    FROM dim_estabelecimento_saude
    UNION ALL SELECT 'dim_desfecho_internacao', 'co_desfecho', id_desfecho, co_desfecho::VARCHAR
    FROM dim_desfecho_internacao
    UNION ALL SELECT 'dim_nivel_saneamento', 'ds_nivel', id_nivel_saneamento, ds_nivel
    FROM dim_nivel_saneamento
    UNION ALL SELECT 'fato_indicadores_sociais', 'id_municipio,dt_referencia', id_indicador,
                     id_municipio || '/' || dt_referencia
    FROM fato_indicadores_sociais
    UNION ALL SELECT 'dim_investimento_infraestrutura', 'id_municipio,dt_referencia,ds_tipo_investimento',
                     id_investimento, id_municipio || '/' || dt_referencia || '/' || ds_tipo_investimento
    FROM dim_investimento_infraestrutura
    UNION ALL SELECT 'fato_internacoes', 'co_aih', id_internacao, co_aih FROM fato_internacoes
)
SELECT table_name, rule, row_key, min(row_key) OVER holders AS first_row_key, count(*) OVER holders AS copies
FROM keyed
WHERE value IS NOT NULL
WINDOW holders AS (PARTITION BY table_name, rule, value)
QUALIFY copies > 1
