SELECT id_municipio, year, id_indicador, nu_perc_esgoto_tratado, nu_perc_agua_tratada,
       vl_renda_media_per_capita, nu_idhm, nu_populacao, admissions, total_cost, deaths,
       waterborne_admissions,
       (SELECT coalesce(sum(vl_investimento), 0) FROM dim_investimento_infraestrutura i
        WHERE i.id_municipio = p.id_municipio AND year(i.dt_referencia) = p.year)::DECIMAL(25, 2) AS investment,
       if(nu_populacao > 0, total_cost::DOUBLE / nu_populacao, NULL) AS cost_per_head
FROM panel p
