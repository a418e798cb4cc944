WITH population AS (
    SELECT id_municipio, try_cast(try_cast(numeral AS DECIMAL(18, 0)) AS INTEGER) AS people
    FROM located_figure
    WHERE variable = 'populacao' AND year(dt_referencia) BETWEEN 2000 AND 2030 AND people IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_municipio ORDER BY dt_referencia DESC, dt_recebimento DESC, id_linha DESC
    ) = 1
),
new_code AS (
    SELECT DISTINCT co_categoria AS code, regexp_full_match(co_categoria, '[A-Z]\d\d') AS well_formed
    FROM typed_line
    WHERE co_categoria IS NOT NULL
      AND co_categoria NOT IN (SELECT upper(trim(co_cid, ' ')) FROM dim_cid10 WHERE tp_nivel = 'categoria')
)
SELECT 'dim_municipio' AS table_name, id_municipio::VARCHAR AS offer,
       CASE WHEN people <= 0 THEN 'rejected' WHEN people = m.nu_populacao THEN 'unchanged' ELSE 'updated' END AS action,
       if(people > 0, people, NULL) AS nu_populacao,
       if(people > 0, people / nullif(nu_area_km2, 0), NULL) AS nu_densidade_demo,
       NULL::BIGINT AS id_cid, NULL::BIGINT AS id_pai
FROM population JOIN dim_municipio m USING (id_municipio)
UNION ALL
SELECT 'dim_cid10', code, 'rejected', NULL, NULL, NULL, NULL FROM new_code WHERE NOT well_formed
UNION ALL
SELECT 'dim_cid10', code, 'inserted', NULL, NULL,
       (SELECT coalesce(max(id_cid), 0) FROM dim_cid10) + row_number() OVER (ORDER BY code),
       (SELECT id_cid FROM dim_cid10
        WHERE tp_nivel = 'grupo' AND code BETWEEN upper(trim(co_cid_inicio, ' ')) AND upper(trim(co_cid_fim, ' '))
        ORDER BY upper(trim(co_cid_inicio, ' ')) DESC, id_cid LIMIT 1)
FROM new_code WHERE well_formed
UNION ALL
SELECT 'dim_desfecho_internacao', id_desfecho::VARCHAR,
       CASE WHEN list_sum([fl_obito, fl_alta, fl_transferencia]::INTEGER[]) > 1 THEN 'rejected'
            WHEN list_count([fl_obito, fl_alta, fl_transferencia]) < 3 THEN 'updated'
            ELSE 'unchanged'
       END, NULL, NULL, NULL, NULL
FROM dim_desfecho_internacao
