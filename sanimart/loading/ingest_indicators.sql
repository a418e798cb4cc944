SELECT s.*, year(dt_referencia)::SMALLINT AS ds_ano_referencia, (
    SELECT id_nivel_saneamento FROM dim_nivel_saneamento
    WHERE nu_perc_min <= s.nu_perc_esgoto_tratado
      AND (nu_perc_max IS NULL OR s.nu_perc_esgoto_tratado < nu_perc_max
           OR (nu_perc_max = 100 AND s.nu_perc_esgoto_tratado = 100))
    ORDER BY nu_perc_min DESC, id_nivel_saneamento LIMIT 1
) AS id_nivel_saneamento
FROM published_snapshot s
