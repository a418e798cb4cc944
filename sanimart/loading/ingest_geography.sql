WITH accepted AS (
    SELECT * FROM dim_municipio m
    WHERE (nu_populacao > 0 AND nu_area_km2 > 0 AND length(rtrim(ds_municipio, ' ')) <= 100) IS NOT false
      AND NOT EXISTS (
          SELECT 1 FROM dim_municipio o
          WHERE o.id_municipio < m.id_municipio
            AND (o.co_ibge_7 = m.co_ibge_7 OR o.co_ibge_6 = m.co_ibge_6 OR o.co_mun_res = m.co_mun_res)
      )
),
macro_region AS (
    SELECT co_regiao, row_number() OVER (ORDER BY co_regiao) AS id_regiao,
           first(ds_regiao ORDER BY id_municipio) AS ds_regiao
    FROM accepted GROUP BY co_regiao
),
state AS (
    SELECT co_uf, row_number() OVER (ORDER BY co_uf) AS id_estado,
           first(ds_estado ORDER BY id_municipio) AS ds_estado,
           first(co_regiao ORDER BY id_municipio) AS co_regiao
    FROM accepted GROUP BY co_uf
),
health_region AS (
    SELECT co_uf, co_regiao_saude, row_number() OVER (ORDER BY co_uf, co_regiao_saude) AS id_regiao_saude,
           first(ds_regiao_saude ORDER BY id_municipio) AS ds_regiao_saude
    FROM accepted WHERE co_regiao_saude IS NOT NULL GROUP BY co_uf, co_regiao_saude
)
SELECT m.id_municipio, rtrim(m.ds_municipio, ' ') AS ds_municipio,
       upper(rtrim(m.ds_municipio, ' ')) AS ds_municipio_upper,
       m.nu_populacao / m.nu_area_km2::DOUBLE AS nu_densidade_demo,
       h.id_regiao_saude, h.ds_regiao_saude, s.id_estado, s.ds_estado, r.id_regiao, r.ds_regiao
FROM accepted m
JOIN state s ON s.co_uf = m.co_uf
JOIN macro_region r ON r.co_regiao = s.co_regiao
LEFT JOIN health_region h ON h.co_uf = m.co_uf AND h.co_regiao_saude = m.co_regiao_saude
