SELECT count(*) AS admissions, min(dt_internacao) AS first_admission, max(dt_internacao) AS last_admission,
       (SELECT count(*) FROM dim_municipio) AS municipalities,
       count(DISTINCT m.id_municipio) AS municipalities_covered,
       municipalities_covered / (SELECT nullif(count(*), 0) FROM dim_municipio) AS covered_share,
       count(*) - count(m.id_municipio) AS unplaced_admissions
FROM fato_internacoes a
LEFT JOIN dim_municipio m ON m.id_municipio = a.id_municipio
