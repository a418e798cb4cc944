SELECT id_internacao, strftime(dt_internacao, '%Y-%m') AS admission_month,
       strftime(dt_alta, '%Y-%m') AS discharge_month, co_procedimento, co_tipo_leito, vl_total_internacao,
       nu_dias_permanencia, a.fl_obito, home.ds_municipio, home.ds_regiao_saude, home.sg_uf, home.ds_regiao,
       co_categoria, co_grupo, co_capitulo, nu_idade_anos, ds_sexo, ds_raca_cor, ds_estabelecimento,
       care.ds_municipio AS care_municipality, ds_desfecho
FROM classified a
LEFT JOIN dim_paciente USING (id_paciente)
LEFT JOIN dim_desfecho_internacao USING (id_desfecho)
LEFT JOIN dim_estabelecimento_saude f USING (id_estabelecimento)
LEFT JOIN dim_municipio home ON home.id_municipio = a.id_municipio
LEFT JOIN dim_municipio care ON care.id_municipio = f.id_municipio
