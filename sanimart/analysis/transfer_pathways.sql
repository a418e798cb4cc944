WITH transfer AS (
    SELECT a.*, coalesce(id_paciente IS NOT NULL AND dt_alta >= dt_internacao, false) AS traceable
    FROM fato_internacoes a JOIN dim_desfecho_internacao USING (id_desfecho)
    WHERE fl_transferencia
)
SELECT t.id_internacao, t.id_paciente, t.id_estabelecimento AS from_facility, t.dt_alta AS left_on,
       CASE WHEN NOT traceable THEN 'untraceable'
            WHEN r.id_internacao IS NOT NULL THEN 'arrived'
            WHEN t.dt_alta >= (SELECT max(dt_internacao) FROM fato_internacoes) THEN 'pending'
            ELSE 'not_arrived'
       END AS status,
       r.id_internacao AS receiving_admission, r.id_estabelecimento AS to_facility,
       (r.dt_internacao - t.dt_alta)::INTEGER AS wait_days
FROM transfer t
LEFT JOIN fato_internacoes r
  ON r.id_paciente = if(traceable, t.id_paciente, NULL) AND r.id_internacao <> t.id_internacao
 AND r.dt_internacao BETWEEN t.dt_alta AND t.dt_alta + 1
 AND (r.id_estabelecimento = t.id_estabelecimento) IS NOT true
QUALIFY row_number() OVER (PARTITION BY t.id_internacao ORDER BY r.dt_internacao, r.id_internacao) = 1
