WITH latest AS (
    SELECT id_municipio, nu_ano::INTEGER AS year, youngest, oldest, nu_populacao AS people
    FROM populacao_etaria JOIN age_band ON nu_idade_min = youngest AND nu_idade_max = oldest
    WHERE nu_ano IN (SELECT year FROM classified)
    QUALIFY id_populacao = max(id_populacao) OVER (PARTITION BY id_municipio, nu_ano, youngest)
),
complete AS (
    SELECT * FROM latest QUALIFY count(*) FILTER (people > 0) OVER (PARTITION BY id_municipio, year) = 6
),
cases AS (
    SELECT id_municipio, year, youngest, count(*) AS admitted, count(*) FILTER (waterborne) AS from_water
    FROM classified
    LEFT JOIN (SELECT * FROM dim_paciente JOIN age_band ON nu_idade_anos BETWEEN youngest AND oldest)
        USING (id_paciente)
    GROUP BY ALL
),
banded AS (
    SELECT complete.*, coalesce(admitted, 0) AS admitted, coalesce(from_water, 0) AS from_water,
           sum(people) OVER (PARTITION BY youngest) / sum(people) OVER () AS weight
    FROM complete LEFT JOIN cases USING (id_municipio, year, youngest)
)
SELECT id_municipio, year, sum(people)::BIGINT AS population, sum(admitted)::BIGINT AS admissions,
       coalesce(max(ageless), 0) AS unknown_age, 1e5 * admissions / population AS crude_rate,
       sum(1e5 * weight * admitted / people) AS standardized_rate,
       sum(1e5 * weight * from_water / people) AS waterborne_standardized_rate,
       1e5 * sum(admitted) FILTER (oldest <= 12) / sum(people) FILTER (oldest <= 12) AS pediatric_rate
FROM banded
LEFT JOIN (SELECT id_municipio, year, admitted AS ageless FROM cases WHERE youngest IS NULL)
    USING (id_municipio, year)
GROUP BY id_municipio, year
