SELECT id_internacao, id_municipio, year, id_indicador, dt_referencia, id_nivel_saneamento,
       nu_perc_esgoto_tratado, nu_perc_agua_tratada, vl_renda_media_per_capita, nu_idhm, nu_populacao
FROM aligned
