WITH measured AS (
    UNPIVOT (
        SELECT year, co_regiao, co_uf, o.nu_populacao AS people, coverage::DOUBLE AS coverage,
               1e5 * waterborne_admissions / people AS waterborne_rate, total_cost / people AS cost_per_head
        FROM observed o JOIN dim_municipio USING (id_municipio)
        WHERE coverage IS NOT NULL
    ) ON coverage, waterborne_rate, cost_per_head INTO NAME measure VALUE value
),
country AS (SELECT year, measure, weighted_avg(value, people) AS mean FROM measured GROUP BY ALL),
region AS (
    SELECT year, measure, co_regiao, weighted_avg(value, people) AS of_region FROM measured GROUP BY ALL
),
state AS (
    SELECT year, measure, co_regiao, co_uf, weighted_avg(value, people) AS of_state FROM measured GROUP BY ALL
)
SELECT year, measure, count(*) AS municipalities, mean,
       if(min(value) < max(value), weighted_avg((value - mean) ** 2, people), 0) AS variance,
       weighted_avg((of_region - mean) ** 2, people) / nullif(variance, 0) AS between_regions,
       weighted_avg((of_state - of_region) ** 2, people) / nullif(variance, 0) AS between_states,
       weighted_avg((value - of_state) ** 2, people) / nullif(variance, 0) AS within_states
FROM measured NATURAL JOIN country NATURAL JOIN region NATURAL JOIN state
GROUP BY year, measure, mean
