WITH admission_row AS (
    SELECT 'fato_internacoes' AS table_name, id_internacao AS row_key, NULL AS id_internacao,
           id_cid10_categoria, id_municipio, id_paciente, id_estabelecimento, id_desfecho
    FROM fato_internacoes
    UNION ALL
    SELECT DISTINCT 'lote_internacoes', id_evento, if(tp_operacao = 'U', id_internacao, NULL),
           id_cid10_categoria, id_municipio, id_paciente, id_estabelecimento, id_desfecho
    FROM lote_internacoes
),
link (table_name, row_key, column_name, id) AS (
    SELECT * FROM admission_row UNPIVOT (id FOR column_name IN (
        id_internacao, id_cid10_categoria, id_municipio, id_paciente, id_estabelecimento, id_desfecho
    ))
    UNION ALL SELECT 'fato_indicadores_sociais', id_indicador, 'id_municipio', id_municipio
    FROM fato_indicadores_sociais
    UNION ALL SELECT 'fato_indicadores_sociais', id_indicador, 'id_nivel_saneamento', id_nivel_saneamento
    FROM fato_indicadores_sociais
    UNION ALL SELECT 'dim_investimento_infraestrutura', id_investimento, 'id_municipio', id_municipio
    FROM dim_investimento_infraestrutura
    UNION ALL SELECT 'dim_estabelecimento_saude', id_estabelecimento, 'id_municipio', id_municipio
    FROM dim_estabelecimento_saude
    UNION ALL SELECT 'dim_cid10', id_cid, 'id_pai', id_pai FROM dim_cid10
),
parent (column_name, id) AS (
    SELECT 'id_internacao', id_internacao FROM fato_internacoes
    UNION ALL SELECT 'id_cid10_categoria', id_cid FROM dim_cid10
    UNION ALL SELECT 'id_pai', id_cid FROM dim_cid10
    UNION ALL SELECT 'id_municipio', id_municipio FROM dim_municipio
    UNION ALL SELECT 'id_paciente', id_paciente FROM dim_paciente
    UNION ALL SELECT 'id_estabelecimento', id_estabelecimento FROM dim_estabelecimento_saude
    UNION ALL SELECT 'id_desfecho', id_desfecho FROM dim_desfecho_internacao
    UNION ALL SELECT 'id_nivel_saneamento', id_nivel_saneamento FROM dim_nivel_saneamento
)
SELECT table_name, row_key, column_name, id AS missing_id
FROM link ANTI JOIN parent USING (column_name, id)
WHERE id IS NOT NULL
