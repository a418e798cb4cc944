SELECT id_estabelecimento, ds_estabelecimento, count(*) AS admissions,
       count(*) FILTER (died) AS observed_deaths, sum(rate) AS expected_deaths,
       observed_deaths / nullif(expected_deaths, 0) AS mortality_ratio,
       (observed_deaths - expected_deaths) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score,
       CASE WHEN z_score > 3 THEN 'high' WHEN z_score < -3 THEN 'low' END AS signal
FROM (
    SELECT id_estabelecimento, died, avg(died::INTEGER) OVER (PARTITION BY id_grupo, youngest) AS rate
    FROM classified
    LEFT JOIN dim_paciente USING (id_paciente)
    LEFT JOIN age_band ON nu_idade_anos BETWEEN youngest AND oldest
)
JOIN dim_estabelecimento_saude USING (id_estabelecimento)
GROUP BY id_estabelecimento, ds_estabelecimento
