WITH placed AS (
    SELECT co_uf, year, co_procedimento, vl_total_internacao AS cost
    FROM classified JOIN dim_municipio USING (id_municipio)
),
price AS (SELECT co_uf, year, co_procedimento, avg(cost) AS mean FROM placed GROUP BY ALL),
yearly AS (
    SELECT a.co_uf, a.year, count(*) AS admissions, sum(cost)::DECIMAL(22, 2) AS total_cost,
           fsum(coalesce(earlier.mean, same.mean)) AS constant_price_cost
    FROM placed a
    JOIN price same ON (same.co_uf, same.year) = (a.co_uf, a.year)
        AND same.co_procedimento IS NOT DISTINCT FROM a.co_procedimento
    LEFT JOIN price earlier ON earlier.co_uf = a.co_uf AND earlier.year = a.year - 1
        AND earlier.co_procedimento IS NOT DISTINCT FROM a.co_procedimento
    GROUP BY ALL
)
SELECT y.co_uf, y.year, y.admissions, y.total_cost,
       p.admissions AS previous_admissions, p.total_cost AS previous_cost, y.constant_price_cost,
       y.admissions / p.admissions AS volume_index,
       if(p.total_cost > 0, y.constant_price_cost / (p.total_cost * volume_index), NULL) AS mix_index,
       if(y.constant_price_cost > 0, y.total_cost / y.constant_price_cost, NULL) AS price_index
FROM yearly y JOIN yearly p ON p.co_uf = y.co_uf AND p.year = y.year - 1
