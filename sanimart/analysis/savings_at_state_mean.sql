WITH compared AS (
    SELECT *, sum(coverage * nu_populacao) OVER state AS served, sum(nu_populacao) OVER state AS people,
           coverage < 50 AND coverage * people < served AS qualifies
    FROM observed JOIN (SELECT id_municipio, co_uf FROM dim_municipio) USING (id_municipio)
    WHERE coverage IS NOT NULL
    WINDOW state AS (PARTITION BY co_uf, year)
),
fit AS (
    SELECT if(count(DISTINCT coverage) > 1, regr_slope(total_cost::DOUBLE / nu_populacao, coverage), NULL)
        AS slope
    FROM compared
)
SELECT count(id_municipio) AS municipality_years, slope,
       coalesce(sum(
           least(total_cost::DOUBLE, greatest(0, -slope) * (served::DOUBLE / people - coverage) * nu_populacao)
       ) FILTER (slope IS NOT NULL), 0) AS estimated_saving
FROM fit LEFT JOIN compared ON qualifies
GROUP BY slope
