SELECT level, id_capitulo, id_grupo, id_categoria, co_cid AS code, admissions, total_cost, deaths
FROM (
    SELECT CASE grouping(id_capitulo, id_grupo, id_categoria)
               WHEN 0 THEN 'category' WHEN 1 THEN 'group' WHEN 3 THEN 'chapter' ELSE 'total'
           END AS level,
           id_capitulo, id_grupo, id_categoria, count(*) AS admissions,
           sum(vl_total_internacao)::DECIMAL(22, 2) AS total_cost, count(*) FILTER (died) AS deaths
    FROM classified
    GROUP BY ROLLUP (id_capitulo, id_grupo, id_categoria)
    HAVING count(*) > 0
)
LEFT JOIN dim_cid10
  ON id_cid = CASE level WHEN 'category' THEN id_categoria WHEN 'group' THEN id_grupo ELSE id_capitulo END
