SELECT year, sum(nu_populacao)::BIGINT AS population,
       sum(o.waterborne_admissions)::BIGINT AS waterborne_admissions,
       2 * sum(o.waterborne_admissions * rank) / nullif(sum(o.waterborne_admissions), 0) - 1
           AS concentration_index
FROM (
    SELECT a.year, a.nu_populacao, a.waterborne_admissions,
           sum(b.nu_populacao * (sign(a.vl_renda_media_per_capita - b.vl_renda_media_per_capita) + 1.0))
               / 2 / sum(b.nu_populacao) AS rank
    FROM observed a JOIN observed b ON b.year = a.year
    WHERE a.vl_renda_media_per_capita IS NOT NULL AND b.vl_renda_media_per_capita IS NOT NULL
    GROUP BY a.year, a.id_municipio, a.nu_populacao, a.waterborne_admissions
) o
GROUP BY year
