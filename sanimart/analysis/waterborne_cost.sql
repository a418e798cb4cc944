SELECT count(*) AS admissions, coalesce(sum(vl_total_internacao), 0)::DECIMAL(22, 2) AS total_cost
FROM aligned
WHERE waterborne AND coverage < 50
