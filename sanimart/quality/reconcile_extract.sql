WITH current_line AS (
    SELECT * FROM typed_line WHERE ds_fonte = 'hospitalar'
    QUALIFY dt_recebimento = max(dt_recebimento) OVER (PARTITION BY ds_arquivo)
),
e AS (SELECT co_aih, count(*) AS n, sum(vl_total_internacao) AS cost FROM current_line GROUP BY 1),
w AS (
    SELECT trim(co_aih, ' ') AS co_aih, count(*) AS n, sum(vl_total_internacao) AS cost
    FROM fato_internacoes GROUP BY 1
)
SELECT co_aih, coalesce(e.n, 0) AS extract_rows, coalesce(w.n, 0) AS warehouse_rows,
       e.cost::DECIMAL(22, 2) AS extract_cost, w.cost::DECIMAL(22, 2) AS warehouse_cost,
       CASE
           WHEN w.n IS NULL THEN 'only_extract'
           WHEN e.n IS NULL THEN 'only_warehouse'
           WHEN e.n = w.n AND e.cost = w.cost THEN 'equal'
           ELSE 'different'
       END AS status
FROM e FULL JOIN w USING (co_aih)
WHERE regexp_full_match(co_aih, '\d{13}') AND co_aih <> '0000000000000'
