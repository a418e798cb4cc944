WITH placed AS (
    SELECT co_uf, date_trunc('month', dt_internacao)::DATE AS month, vl_total_internacao
    FROM fato_internacoes JOIN dim_municipio USING (id_municipio)
),
series AS (
    SELECT co_uf, month, coalesce(sum(vl_total_internacao), 0)::DECIMAL(22, 2) AS total_cost
    FROM (
        SELECT co_uf,
               unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM placed))::DATE
                   AS month
        FROM (SELECT DISTINCT co_uf FROM dim_municipio)
    )
    LEFT JOIN placed USING (co_uf, month)
    GROUP BY ALL
)
SELECT s.*, (s.total_cost - m.total_cost)::DECIMAL(22, 2) AS monthly_change,
       (s.total_cost - y.total_cost)::DECIMAL(22, 2) AS yearly_change,
       (sum(s.total_cost) OVER (PARTITION BY s.co_uf ORDER BY s.month))::DECIMAL(22, 2) AS cumulative_cost
FROM series s
LEFT JOIN series m ON m.co_uf = s.co_uf AND m.month = s.month - INTERVAL 1 MONTH
LEFT JOIN series y ON y.co_uf = s.co_uf AND y.month = s.month - INTERVAL 1 YEAR
