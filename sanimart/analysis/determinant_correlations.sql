WITH wanted AS (
    SELECT determinant, unnest(['admissions', 'cost', 'deaths']) AS measure
    FROM (VALUES ('sewage'), ('water'), ('income'), ('idhm')) determinants (determinant)
)
SELECT determinant, measure, count(x) AS observations,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1, corr(x, y), NULL)
           AS correlation
FROM (
    SELECT determinant, measure,
           CASE determinant
               WHEN 'sewage' THEN coverage WHEN 'water' THEN nu_perc_agua_tratada
               WHEN 'income' THEN vl_renda_media_per_capita ELSE nu_idhm
           END AS x,
           CASE measure WHEN 'admissions' THEN admissions WHEN 'cost' THEN total_cost ELSE deaths END::DOUBLE
               / nu_populacao AS y
    FROM wanted LEFT JOIN observed ON true
)
GROUP BY determinant, measure
