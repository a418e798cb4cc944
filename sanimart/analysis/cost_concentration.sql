WITH patient AS (
    SELECT count(*) AS visits, sum(vl_total_internacao) AS cost,
           (100 * row_number() OVER (ORDER BY cost DESC, id_paciente) - 1) // count(*) OVER () + 1 AS percentile
    FROM fato_internacoes
    WHERE id_paciente IS NOT NULL
    GROUP BY id_paciente
)
SELECT percentile::INTEGER AS percentile, count(*) AS patients, sum(visits)::BIGINT AS admissions,
       sum(cost)::DECIMAL(22, 2) AS total_cost, min(cost)::DECIMAL(22, 2) AS lowest_cost,
       (sum(sum(cost)) OVER (ORDER BY percentile))::DOUBLE / nullif(sum(sum(cost)) OVER (), 0)
           AS cumulative_share
FROM patient
GROUP BY percentile
