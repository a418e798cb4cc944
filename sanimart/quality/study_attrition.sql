WITH judged AS (
    SELECT vl_total_internacao, CASE
        WHEN year NOT BETWEEN 2021 AND 2025 THEN 2
        WHEN id_municipio NOT IN (SELECT id_municipio FROM dim_municipio) THEN 3
        WHEN id_categoria IS NULL THEN 4
        WHEN left(upper(trim(co_categoria, ' ')), 3) NOT BETWEEN 'A00' AND 'B99' THEN 5
        WHEN coverage IS NULL THEN 6
        WHEN coverage >= 50 THEN 7
        ELSE 8
    END AS fails_at
    FROM aligned
)
SELECT step, criterion, count(*) FILTER (fails_at = step) AS left_out,
       count(*) FILTER (fails_at > step) AS admissions,
       coalesce(sum(vl_total_internacao) FILTER (fails_at > step), 0)::DECIMAL(22, 2) AS total_cost
FROM (
    VALUES (1, 'stored'), (2, 'in_study_period'), (3, 'known_municipality'), (4, 'known_diagnosis'),
           (5, 'target_disease'), (6, 'known_coverage'), (7, 'low_coverage')
) criteria (step, criterion)
LEFT JOIN judged ON true
GROUP BY step, criterion
