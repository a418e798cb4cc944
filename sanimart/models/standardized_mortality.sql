SELECT id_municipio, count(*) AS admissions, count(*) FILTER (died) AS observed_deaths,
       sum(rate) AS expected_deaths, observed_deaths / nullif(expected_deaths, 0) AS mortality_ratio
FROM (
    SELECT id_municipio, died, avg(died::INTEGER) OVER (PARTITION BY id_grupo, youngest) AS rate
    FROM classified
    LEFT JOIN dim_paciente USING (id_paciente)
    LEFT JOIN age_band ON nu_idade_anos BETWEEN youngest AND oldest
)
GROUP BY id_municipio
