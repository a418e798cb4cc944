SELECT id_lote, count(*) AS rows_offered, count(*) FILTER (bad) AS bad_rows,
       min(id_evento) FILTER (bad) AS first_bad_event, bad_rows = 0 AS committed,
       if(bad_rows = 0, count(*), 0) AS rows_written,
       if(bad_rows = 0, sum(vl_total_internacao), 0)::DECIMAL(22, 2) AS cost_written
FROM judged_event
WHERE tp_operacao = 'I'
GROUP BY id_lote
