WITH investor AS (
    SELECT id_municipio, ds_municipio, nu_populacao, sum(vl_investimento) AS investment
    FROM dim_municipio JOIN dim_investimento_infraestrutura USING (id_municipio)
    WHERE nu_populacao > 0
    GROUP BY ALL
),
scored AS (
    SELECT *,
           (SELECT sum(investment)::DOUBLE / sum(nu_populacao) FROM investor) AS pooled,
           (SELECT coalesce(sum(vl_total_internacao), 0)::DOUBLE FROM classified a
            WHERE infectious AND a.id_municipio = i.id_municipio) / nu_populacao AS spend_per_capita
    FROM investor i
    WHERE investment > 0
)
SELECT (row_number() OVER (ORDER BY score DESC, id_municipio))::INTEGER AS ranking, *
FROM (
    SELECT id_municipio, ds_municipio, spend_per_capita,
           investment::DOUBLE / nu_populacao / pooled AS investment_index,
           spend_per_capita / investment_index AS score
    FROM scored WHERE pooled > 0
)
QUALIFY ranking <= 10
