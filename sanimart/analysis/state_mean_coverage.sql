SELECT *, state_mean - coverage AS gap
FROM (
    SELECT id_municipio, year, co_uf, coverage, s.nu_populacao AS population,
           (sum(coverage * s.nu_populacao) OVER state)::DOUBLE / sum(s.nu_populacao) OVER state AS state_mean
    FROM year_snapshot s JOIN dim_municipio USING (id_municipio)
    WHERE coverage IS NOT NULL AND s.nu_populacao > 0
    WINDOW state AS (PARTITION BY co_uf, year)
)
