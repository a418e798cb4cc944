WITH ideal AS (
    SELECT (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2) AS ideal_mean_cost
    FROM (
        SELECT (sum(vl_total_internacao) * 100)::HUGEINT AS cents, count(*) AS n
        FROM aligned WHERE coverage > 90
    )
)
SELECT ideal_mean_cost, count(id_municipio) AS municipality_years,
       if(ideal_mean_cost IS NULL, NULL, sum(greatest(0, total_cost - admissions * ideal_mean_cost)))
           ::DECIMAL(22, 2) AS estimated_saving
FROM ideal LEFT JOIN panel ON coverage < 50 AND admissions > 0
GROUP BY ideal_mean_cost
