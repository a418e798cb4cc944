SELECT *, fl_obito IS DISTINCT FROM flag_before AS changed
FROM (
    SELECT a.id_internacao, a.id_desfecho, a.fl_obito AS flag_before,
           if(o.id_desfecho IS NULL, a.fl_obito, o.fl_obito) AS fl_obito
    FROM fato_internacoes a
    LEFT JOIN dim_desfecho_internacao o ON o.id_desfecho = a.id_desfecho
)
