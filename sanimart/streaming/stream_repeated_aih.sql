WITH inserted AS (
    SELECT DISTINCT id_evento, rtrim(co_aih, ' ') AS co_aih, vl_total_internacao
    FROM lote_internacoes
    WHERE tp_operacao = 'I' AND trim(rtrim(lote_internacoes.co_aih, ' '), '0') <> ''
),
stored AS (SELECT rtrim(co_aih, ' ') AS co_aih, count(*) AS n FROM fato_internacoes GROUP BY 1)
SELECT co_aih, count(*) AS inserted_rows, coalesce(n, 0) AS stored_rows, min(id_evento) AS first_event,
       max(id_evento) AS last_event, coalesce(sum(vl_total_internacao), 0)::DECIMAL(22, 2) AS inserted_cost
FROM inserted LEFT JOIN stored USING (co_aih)
GROUP BY co_aih, n
HAVING inserted_rows + stored_rows >= 2
