SELECT attribute, value, count(*) AS admissions, sum(vl_total_internacao)::DECIMAL(22, 2) AS total_cost,
       count(*) FILTER (fl_obito) AS deaths, avg(nu_dias_permanencia) AS mean_stay,
       sum(coalesce(nu_dias_uti, 0))::BIGINT AS icu_days
FROM (
    SELECT vl_total_internacao, fl_obito, nu_dias_permanencia, nu_dias_uti,
           id_estabelecimento::VARCHAR AS id_estabelecimento, co_procedimento, co_tipo_leito,
           fl_internacao_eletiva::VARCHAR AS fl_internacao_eletiva, fl_gestante::VARCHAR AS fl_gestante,
           ds_tipo_unidade, ds_natureza_juridica, ds_sexo, ds_raca_cor, ds_escolaridade
    FROM fato_internacoes
    LEFT JOIN dim_estabelecimento_saude USING (id_estabelecimento)
    LEFT JOIN dim_paciente USING (id_paciente)
) UNPIVOT INCLUDE NULLS (value FOR attribute IN (
    id_estabelecimento, co_procedimento, co_tipo_leito, fl_internacao_eletiva, fl_gestante,
    ds_tipo_unidade, ds_natureza_juridica, ds_sexo, ds_raca_cor, ds_escolaridade
))
GROUP BY ALL
