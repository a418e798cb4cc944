WITH span_day AS (
    SELECT month(unnest(generate_series(min(dt_internacao), max(dt_internacao), INTERVAL 1 DAY)))::INTEGER AS month
    FROM fato_internacoes
),
span_month AS (SELECT month, count(*) AS days FROM span_day GROUP BY month)
SELECT co_regiao, month, count(*) FILTER (month(dt_internacao) = month) AS cases, days,
       (cases / days) / (count(*) / (SELECT count(*) FROM span_day)) AS seasonal_index
FROM classified JOIN dim_municipio USING (id_municipio) JOIN span_month ON waterborne
GROUP BY co_regiao, month, days
