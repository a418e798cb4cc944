SELECT *,
       (sum(admissions) OVER (PARTITION BY admission_month ORDER BY delay_months NULLS LAST))::BIGINT
           AS loaded_so_far,
       loaded_so_far / sum(admissions) OVER (PARTITION BY admission_month) AS completeness
FROM (
    SELECT date_trunc('month', dt_internacao)::DATE AS admission_month,
           date_diff('month', dt_internacao, dt_carga_etl::DATE)::INTEGER AS delay_months,
           count(*) AS admissions
    FROM fato_internacoes
    GROUP BY ALL
)
