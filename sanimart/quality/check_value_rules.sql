WITH judged (table_name, row_key, rules) AS (
    SELECT 'fato_internacoes', id_internacao, [
        if(vl_total_internacao < 0, 'vl_total_internacao', NULL),
        if(nu_dias_permanencia < 0, 'nu_dias_permanencia', NULL),
        if(nu_dias_uti < 0, 'nu_dias_uti', NULL)
    ] FROM fato_internacoes
    UNION ALL SELECT 'dim_paciente', id_paciente, [
        if(nu_idade_anos < 0, 'nu_idade_anos', NULL),
        if(upper(rtrim(ds_sexo, ' ')) NOT IN ('M', 'F', 'I'), 'ds_sexo', NULL)
    ] FROM dim_paciente
    UNION ALL SELECT 'dim_investimento_infraestrutura', id_investimento, [
        if(vl_investimento < 0, 'vl_investimento', NULL)
    ] FROM dim_investimento_infraestrutura
    UNION ALL SELECT 'dim_nivel_saneamento', id_nivel_saneamento, [
        if(nu_perc_min < 0, 'nu_perc_min', NULL), if(nu_perc_max > 100, 'nu_perc_max', NULL)
    ] FROM dim_nivel_saneamento
    UNION ALL SELECT 'dim_municipio', id_municipio, [
        if(nu_populacao <= 0, 'nu_populacao', NULL), if(nu_area_km2 <= 0, 'nu_area_km2', NULL)
    ] FROM dim_municipio
    UNION ALL SELECT 'fato_indicadores_sociais', id_indicador, [
        if(nu_populacao <= 0, 'nu_populacao', NULL),
        if(nu_perc_esgoto_tratado NOT BETWEEN 0 AND 100, 'nu_perc_esgoto_tratado', NULL),
        if(nu_perc_agua_tratada NOT BETWEEN 0 AND 100, 'nu_perc_agua_tratada', NULL),
        if(nu_idhm NOT BETWEEN 0 AND 1, 'nu_idhm', NULL),
        if(ds_ano_referencia NOT BETWEEN 2000 AND 2030, 'ds_ano_referencia', NULL)
    ] FROM fato_indicadores_sociais
    UNION ALL SELECT 'dim_desfecho_internacao', id_desfecho, [
        if(fl_obito::INTEGER + fl_alta::INTEGER + fl_transferencia::INTEGER > 1, 'exclusive_flags', NULL)
    ] FROM dim_desfecho_internacao
)
SELECT * FROM (SELECT table_name, row_key, unnest(rules) AS rule FROM judged) WHERE rule IS NOT NULL
