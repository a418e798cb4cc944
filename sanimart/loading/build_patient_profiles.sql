SELECT id_paciente,
       dense_rank() OVER (
           ORDER BY nu_idade_anos, ds_sexo NULLS FIRST, ds_raca_cor NULLS FIRST, ds_escolaridade NULLS FIRST
       ) AS profile_id,
       nu_idade_anos, ds_sexo, ds_raca_cor, ds_escolaridade, youngest || '-' || oldest AS age_band,
       count(*) OVER (PARTITION BY nu_idade_anos, ds_sexo, ds_raca_cor, ds_escolaridade) AS profile_size
FROM (
    SELECT id_paciente, nu_idade_anos, nullif(upper(rtrim(ds_sexo, ' ')), '') AS ds_sexo,
           nullif(rtrim(ds_raca_cor, ' '), '') AS ds_raca_cor,
           nullif(rtrim(ds_escolaridade, ' '), '') AS ds_escolaridade
    FROM dim_paciente
)
LEFT JOIN age_band ON nu_idade_anos BETWEEN youngest AND oldest
