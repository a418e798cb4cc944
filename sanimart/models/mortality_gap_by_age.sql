WITH counted AS (
    SELECT youngest || '-' || oldest AS age_band,
           count(*) FILTER (coverage < 50) AS low_admissions,
           count(*) FILTER (coverage < 50 AND died) AS low_deaths,
           count(*) FILTER (coverage > 90) AS high_admissions,
           count(*) FILTER (coverage > 90 AND died) AS high_deaths
    FROM aligned
    LEFT JOIN dim_paciente USING (id_paciente)
    LEFT JOIN age_band ON nu_idade_anos BETWEEN youngest AND oldest
    WHERE chronic AND coverage NOT BETWEEN 50 AND 90
    GROUP BY youngest, oldest
)
SELECT age_band, low_admissions, low_deaths, high_admissions, high_deaths,
       (low_share - high_share) * coalesce((low_rate + high_rate) / 2, low_rate, high_rate)
           AS mix_effect,
       coalesce(low_rate - high_rate, 0) * (low_share + high_share) / 2 AS rate_effect
FROM (
    SELECT *, low_deaths / nullif(low_admissions, 0) AS low_rate,
           high_deaths / nullif(high_admissions, 0) AS high_rate,
           low_admissions / nullif(sum(low_admissions) OVER (), 0) AS low_share,
           high_admissions / nullif(sum(high_admissions) OVER (), 0) AS high_share
    FROM counted
)
