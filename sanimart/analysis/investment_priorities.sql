WITH candidate AS (
    SELECT id_municipio, co_uf, nu_perc_esgoto_tratado AS coverage,
           (SELECT coalesce(100 * sum(vl_total_internacao), 0)::DOUBLE FROM classified a
            WHERE waterborne AND a.id_municipio = m.id_municipio) / (100.0 * m.nu_populacao) AS cost_per_head,
           (SELECT coalesce(100 * sum(vl_investimento), 0)::DOUBLE FROM dim_investimento_infraestrutura i
            WHERE i.id_municipio = m.id_municipio) / (100.0 * m.nu_populacao) AS investment_per_head
    FROM dim_municipio m JOIN fato_indicadores_sociais USING (id_municipio)
    WHERE m.nu_populacao > 0 AND nu_perc_esgoto_tratado IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY dt_referencia DESC, id_indicador DESC) = 1
)
SELECT c.*, count(o.id_municipio) AS needier, count(o.id_municipio) = 0 AS shortlisted
FROM candidate c
LEFT JOIN candidate o
  ON o.co_uf = c.co_uf AND o.coverage <= c.coverage AND o.cost_per_head >= c.cost_per_head
 AND o.investment_per_head <= c.investment_per_head
 AND (o.coverage, o.cost_per_head, o.investment_per_head) <> (c.coverage, c.cost_per_head, c.investment_per_head)
GROUP BY ALL
