SELECT ds_arquivo, count(DISTINCT dt_recebimento) AS deliveries, max(dt_recebimento) AS current_delivery,
       count(*) FILTER (is_latest) AS current_lines, count(*) FILTER (NOT is_latest) AS replaced_lines,
       coalesce(sum(vl_total_internacao) FILTER (is_latest), 0)::DECIMAL(22, 2) AS current_cost,
       (current_cost - coalesce(sum(vl_total_internacao) FILTER (is_earliest), 0))::DECIMAL(22, 2)
           AS cost_change
FROM (
    SELECT *, dt_recebimento = max(dt_recebimento) OVER (PARTITION BY ds_arquivo) AS is_latest,
           dt_recebimento = min(dt_recebimento) OVER (PARTITION BY ds_arquivo) AS is_earliest
    FROM typed_line
)
GROUP BY ds_arquivo
