WITH sound AS (
    SELECT * FROM judged_event
    WHERE NOT bad
      AND (id_municipio IS NULL OR id_municipio IN (SELECT id_municipio FROM loaded_municipality))
      AND (id_cid10_categoria IS NULL OR id_cid10_categoria IN (SELECT id_cid FROM loaded_disease))
      AND (id_paciente IS NULL OR id_paciente IN (SELECT id_paciente FROM loaded_patient))
      AND (id_estabelecimento IS NULL OR id_estabelecimento IN (SELECT id_estabelecimento FROM loaded_facility))
      AND (id_desfecho IS NULL OR id_desfecho IN (SELECT id_desfecho FROM loaded_outcome))
),
correction AS (
    SELECT id_internacao, true AS is_updated, arg_max(vl_total_internacao, id_evento) AS new_cost
    FROM sound WHERE tp_operacao = 'U' GROUP BY id_internacao
),
final_admission AS (
    SELECT dt_carga_etl, false AS is_inserted, is_updated, coalesce(new_cost, vl_total_internacao) AS cost
    FROM loaded_admission LEFT JOIN correction USING (id_internacao)
    UNION ALL SELECT dt_recebimento, true, false, vl_total_internacao FROM sound WHERE tp_operacao = 'I'
)
SELECT strftime(dt_carga_etl, '%Y-%m') AS mes_referencia, count(*) AS registros_processados,
       count(*) FILTER (is_inserted) AS inserted, count(*) FILTER (is_updated) AS updated,
       0::BIGINT AS orphans, sum(cost)::DECIMAL(22, 2) AS total_cost
FROM final_admission
GROUP BY mes_referencia
