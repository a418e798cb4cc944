WITH loaded_day AS (
    SELECT dt_internacao AS day FROM loaded_admission UNION ALL SELECT dt_alta FROM loaded_admission
    UNION ALL SELECT dt_referencia FROM loaded_snapshot UNION ALL SELECT dt_referencia FROM loaded_investment
),
counted (table_name, loaded, offered) AS (
    SELECT 'dim_municipio', count(*), (SELECT count(*) FROM dim_municipio) FROM loaded_municipality
    UNION ALL SELECT 'dim_nivel_saneamento', count(*), (SELECT count(*) FROM dim_nivel_saneamento) FROM loaded_band
    UNION ALL SELECT 'dim_desfecho_internacao', count(*), (SELECT count(*) FROM dim_desfecho_internacao)
    FROM loaded_outcome
    UNION ALL SELECT 'dim_paciente', count(*), (SELECT count(*) FROM dim_paciente) FROM loaded_patient
    UNION ALL SELECT 'dim_estabelecimento_saude', count(*), (SELECT count(*) FROM dim_estabelecimento_saude)
    FROM loaded_facility
    UNION ALL SELECT 'fato_indicadores_sociais', count(*), (SELECT count(*) FROM fato_indicadores_sociais)
    FROM loaded_snapshot
    UNION ALL SELECT 'dim_investimento_infraestrutura', count(*),
                     (SELECT count(*) FROM dim_investimento_infraestrutura)
    FROM loaded_investment
    UNION ALL SELECT 'fato_internacoes', count(*), (SELECT count(*) FROM fato_internacoes) FROM loaded_admission
    UNION ALL SELECT 'dim_cid10_' || level, (SELECT count(*) FROM loaded_disease WHERE tp_nivel = level),
                     (SELECT count(*) FROM dim_cid10 WHERE tp_nivel = level)
    FROM (VALUES ('capitulo'), ('grupo'), ('categoria')) levels (level)
    UNION ALL SELECT 'dim_regiao_geografica', count(DISTINCT co_regiao), NULL FROM loaded_municipality
    UNION ALL SELECT 'dim_estado', count(DISTINCT co_uf), NULL FROM loaded_municipality
    UNION ALL SELECT 'dim_regiao_saude', count(DISTINCT (co_uf, co_regiao_saude)), NULL
    FROM loaded_municipality WHERE co_regiao_saude IS NOT NULL
    UNION ALL SELECT 'dim_procedimento', count(DISTINCT co_procedimento), NULL FROM loaded_admission
    UNION ALL SELECT 'dim_tipo_leito', count(DISTINCT co_tipo_leito), NULL FROM loaded_admission
    UNION ALL SELECT 'dim_tempo', coalesce(max(day) - min(day) + 1, 0), NULL FROM loaded_day
    UNION ALL SELECT 'dim_faixa_etaria', 6, NULL
)
SELECT table_name, loaded AS rows_loaded, coalesce(offered - loaded, 0) AS rows_rejected FROM counted
