WITH weekly AS (
    SELECT id_municipio, id_cid10_categoria, date_trunc('week', dt_internacao)::DATE AS week_start,
           count(*) AS cases, count(*) FILTER (died) AS deaths
    FROM classified WHERE notifiable GROUP BY ALL
)
SELECT w.*, coalesce(sum(e.cases), 0) / 8 AS baseline
FROM weekly w
LEFT JOIN weekly e
  ON e.id_municipio = w.id_municipio AND e.id_cid10_categoria = w.id_cid10_categoria
 AND w.week_start - e.week_start BETWEEN 7 AND 56
WHERE w.cases >= 3 AND w.week_start - 56 >= (SELECT min(dt_internacao) FROM fato_internacoes)
GROUP BY ALL
HAVING w.cases > 3 * baseline
