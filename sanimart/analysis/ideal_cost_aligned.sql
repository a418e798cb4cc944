SELECT (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2) AS ideal_mean_cost
FROM (SELECT (sum(vl_total_internacao) * 100)::HUGEINT AS cents, count(*) AS n FROM aligned WHERE coverage > 90)
