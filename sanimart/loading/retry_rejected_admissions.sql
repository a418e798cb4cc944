WITH checked AS (
    SELECT DISTINCT id_evento, p.dt_criacao >= '2025-01-01' AS patient_is_late, [
        if(m.id_municipio IS NULL, 'id_municipio', NULL),
        if(dt_internacao IS NULL, 'dt_internacao', NULL),
        if(vl_total_internacao >= 0, NULL, 'vl_total_internacao'),
        if(nu_dias_permanencia >= 0, NULL, 'nu_dias_permanencia'),
        if(nu_dias_uti < 0, 'nu_dias_uti', NULL),
        if(length(rtrim(co_aih, ' ')) > 13, 'co_aih', NULL),
        if(length(rtrim(ds_competencia, ' ')) > 6, 'ds_competencia', NULL),
        if(e.id_cid10_categoria IS DISTINCT FROM c.id_cid, 'id_cid10_categoria', NULL),
        if(e.id_paciente IS DISTINCT FROM p.id_paciente, 'id_paciente', NULL),
        if(e.id_estabelecimento IS DISTINCT FROM f.id_estabelecimento, 'id_estabelecimento', NULL),
        if(e.id_desfecho IS DISTINCT FROM o.id_desfecho, 'id_desfecho', NULL)
    ] AS faults
    FROM lote_internacoes e
    LEFT JOIN dim_municipio m ON m.id_municipio = e.id_municipio
    LEFT JOIN dim_cid10 c ON c.id_cid = e.id_cid10_categoria
    LEFT JOIN dim_paciente p ON p.id_paciente = e.id_paciente
    LEFT JOIN dim_estabelecimento_saude f ON f.id_estabelecimento = e.id_estabelecimento
    LEFT JOIN dim_desfecho_internacao o ON o.id_desfecho = e.id_desfecho
    WHERE tp_operacao = 'I'
),
tried AS (
    SELECT id_evento, list_aggregate(list_sort(faults), 'string_agg', ',') AS open_faults,
           list_aggregate(list_sort(faults || [if(patient_is_late, 'id_paciente', NULL)]), 'string_agg', ',')
               AS first_faults,
           CASE WHEN open_faults IS NOT NULL THEN 'refused'
                WHEN first_faults IS NOT NULL THEN 'loaded_on_retry'
                ELSE 'loaded'
           END AS status
    FROM checked
)
SELECT id_evento, status, first_faults, open_faults,
       if(status = 'refused', NULL, (SELECT coalesce(max(id_internacao), 0) FROM fato_internacoes))
           + row_number() OVER (ORDER BY status, id_evento) AS id_internacao
FROM tried
