SELECT count(*) AS observations,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM (
    SELECT 100 - coverage::DOUBLE AS x, avg(nu_dias_permanencia) AS y
    FROM aligned JOIN dim_paciente USING (id_paciente)
    WHERE nu_idade_anos BETWEEN 0 AND 12 AND coverage IS NOT NULL
    GROUP BY id_municipio, year, coverage
)
