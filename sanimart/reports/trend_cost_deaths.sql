WITH placed AS (
    SELECT *, unnest([
        {'grain': 'month', 'months': 1}, ('quarter', 3), ('semester', 6), ('year', 12)
    ], recursive := true)
    FROM fato_internacoes
),
dated AS (SELECT *, time_bucket(to_months(months), dt_internacao)::DATE AS period_start FROM placed),
period AS (
    SELECT grain,
           unnest(generate_series(min(period_start), max(period_start), to_months(months)))::DATE AS period_start
    FROM dated GROUP BY grain, months
)
SELECT grain, period_start, count(id_internacao) AS admissions,
       coalesce(sum(vl_total_internacao), 0)::DECIMAL(22, 2) AS total_cost, count(*) FILTER (fl_obito) AS deaths
FROM period LEFT JOIN dated USING (grain, period_start)
GROUP BY ALL
