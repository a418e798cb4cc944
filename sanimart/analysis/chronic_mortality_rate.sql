SELECT if(coverage < 50, 'low', 'high') AS cohort, count(*) AS admissions, count(*) FILTER (died) AS deaths,
       deaths / admissions AS death_rate
FROM aligned
WHERE chronic AND coverage NOT BETWEEN 50 AND 90
GROUP BY cohort
