WITH stored AS (
    SELECT * FROM fato_indicadores_sociais
    QUALIFY id_indicador = max(id_indicador) OVER (PARTITION BY id_municipio, dt_referencia)
)
SELECT id_municipio, dt_referencia,
       coalesce(
           s.id_indicador,
           (SELECT coalesce(max(id_indicador), 0) FROM stored)
               + row_number() OVER (PARTITION BY s.id_indicador IS NULL ORDER BY id_municipio, dt_referencia)
       ) AS id_indicador,
       coalesce(p.nu_perc_esgoto_tratado, s.nu_perc_esgoto_tratado) AS nu_perc_esgoto_tratado,
       coalesce(p.nu_perc_agua_tratada, s.nu_perc_agua_tratada) AS nu_perc_agua_tratada,
       coalesce(p.vl_renda_media_per_capita, s.vl_renda_media_per_capita) AS vl_renda_media_per_capita,
       coalesce(p.nu_idhm, s.nu_idhm) AS nu_idhm,
       coalesce(p.nu_populacao, s.nu_populacao) AS nu_populacao,
       CASE
           WHEN s.id_indicador IS NULL THEN 'inserted'
           WHEN coalesce(
               nullif(p.nu_perc_esgoto_tratado, s.nu_perc_esgoto_tratado),
               nullif(p.nu_perc_agua_tratada, s.nu_perc_agua_tratada),
               nullif(p.vl_renda_media_per_capita, s.vl_renda_media_per_capita),
               nullif(p.nu_idhm, s.nu_idhm),
               nullif(p.nu_populacao, s.nu_populacao)
           ) IS NOT NULL THEN 'updated'
           ELSE 'unchanged'
       END AS action
FROM stored s
FULL JOIN published_snapshot p USING (id_municipio, dt_referencia)
