SELECT year, fifth::INTEGER AS fifth, count(*) AS municipalities, sum(nu_populacao)::BIGINT AS population,
       sum(o.waterborne_admissions)::BIGINT AS waterborne_admissions,
       sum(o.chronic_deaths)::BIGINT AS chronic_deaths,
       100000 * sum(o.waterborne_admissions) / population AS waterborne_rate,
       100000 * sum(o.chronic_deaths) / population AS chronic_death_rate
FROM (
    SELECT *, 1 + 5 * coalesce(sum(nu_populacao) OVER poorer, 0) // sum(nu_populacao) OVER (PARTITION BY year)
        AS fifth
    FROM observed
    WHERE vl_renda_media_per_capita IS NOT NULL
    WINDOW poorer AS (
        PARTITION BY year ORDER BY vl_renda_media_per_capita, id_municipio
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
) o
GROUP BY year, fifth
