WITH placed AS (
    SELECT s.*, (
        SELECT b.id_nivel_saneamento FROM dim_nivel_saneamento b
        WHERE nu_perc_min <= s.nu_perc_esgoto_tratado
          AND (nu_perc_max IS NULL OR s.nu_perc_esgoto_tratado < nu_perc_max
               OR (nu_perc_max = 100 AND s.nu_perc_esgoto_tratado = 100))
        ORDER BY nu_perc_min DESC, b.id_nivel_saneamento LIMIT 1
    ) AS correct_band
    FROM fato_indicadores_sociais s
)
SELECT p.id_indicador, p.nu_perc_esgoto_tratado AS coverage, p.id_nivel_saneamento AS stored_band,
       p.correct_band, b.ds_nivel AS correct_label, count(a.id_internacao) AS admissions
FROM placed p
LEFT JOIN dim_nivel_saneamento b ON b.id_nivel_saneamento = p.correct_band
LEFT JOIN fato_internacoes a ON a.id_municipio = p.id_municipio AND year(a.dt_internacao) = year(p.dt_referencia)
WHERE p.id_nivel_saneamento IS DISTINCT FROM p.correct_band
GROUP BY ALL
