WITH usual AS (
    SELECT co_procedimento,
           list_sort(list(vl_total_internacao))[(count(*) + 3) // 4] AS lower_quartile,
           list_sort(list(vl_total_internacao))[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM fato_internacoes
    GROUP BY co_procedimento
    HAVING count(*) >= 20
)
SELECT id_internacao, co_procedimento, vl_total_internacao, lower_quartile, upper_quartile,
       (vl_total_internacao - (upper_quartile + 3 * (upper_quartile - lower_quartile)))::DECIMAL(22, 2) AS excess
FROM fato_internacoes JOIN usual USING (co_procedimento)
WHERE excess > 0
