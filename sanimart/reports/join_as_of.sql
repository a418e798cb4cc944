SELECT id_internacao, id_indicador, dt_referencia, nu_perc_esgoto_tratado, vl_renda_media_per_capita,
       (dt_internacao - dt_referencia)::INTEGER AS snapshot_age_days
FROM fato_internacoes a
LEFT JOIN fato_indicadores_sociais s ON s.id_municipio = a.id_municipio AND dt_referencia <= dt_internacao
QUALIFY row_number() OVER (PARTITION BY id_internacao ORDER BY dt_referencia DESC, id_indicador DESC) = 1
