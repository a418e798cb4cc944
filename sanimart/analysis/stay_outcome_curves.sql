WITH stay AS (
    SELECT if(coverage < 50, 'low', 'high') AS cohort, nu_dias_permanencia AS day, died,
           NOT died AND fl_alta IS true AS discharged
    FROM aligned LEFT JOIN dim_desfecho_internacao USING (id_desfecho)
    WHERE chronic AND coverage NOT BETWEEN 50 AND 90 AND nu_dias_permanencia >= 0
),
ending AS (
    SELECT cohort, day,
           (SELECT count(*) FROM stay o WHERE o.cohort = s.cohort AND o.day >= s.day) AS at_risk,
           count(*) FILTER (died) AS deaths, count(*) FILTER (discharged) AS discharges
    FROM stay s
    GROUP BY cohort, day
),
survived AS (
    SELECT *, product(1 - (deaths + discharges) / at_risk) OVER days AS in_hospital
    FROM ending
    WINDOW days AS (PARTITION BY cohort ORDER BY day)
)
SELECT * EXCLUDE (before), sum(before * deaths / at_risk) OVER days AS dead,
       sum(before * discharges / at_risk) OVER days AS discharged
FROM (SELECT *, lag(in_hospital, 1, 1) OVER (PARTITION BY cohort ORDER BY day) AS before FROM survived)
WINDOW days AS (PARTITION BY cohort ORDER BY day)
