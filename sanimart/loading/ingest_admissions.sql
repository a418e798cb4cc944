WITH judged AS (
    SELECT l.*,
           (SELECT min(id_cid) FROM dim_cid10 WHERE tp_nivel = 'categoria' AND co_cid = l.co_categoria)
               AS id_cid10_categoria,
           (SELECT min(id_estabelecimento) FROM dim_estabelecimento_saude f WHERE f.co_cnes = l.co_cnes)
               AS id_estabelecimento,
           (SELECT min(id_desfecho) FROM dim_desfecho_internacao o WHERE o.co_desfecho = l.co_desfecho)
               AS id_desfecho,
           CASE
               WHEN id_municipio IS NULL THEN 'municipality'
               WHEN dt_internacao IS NULL THEN 'date'
               WHEN (vl_total_internacao >= 0) IS NOT true THEN 'cost'
               WHEN (nu_dias_permanencia >= 0) IS NOT true THEN 'stay'
               WHEN nu_idade_anos < 0 OR ds_sexo NOT IN ('M', 'F', 'I') THEN 'patient'
               WHEN length(co_aih) > 13 OR length(co_procedimento) > 10 THEN 'length'
           END AS reject_reason
    FROM typed_line l
    WHERE ds_fonte = 'hospitalar'
)
SELECT j.id_linha, j.reject_reason, s.id_municipio, s.id_cid10_categoria, s.dt_internacao, s.dt_alta,
       s.nu_idade_anos, s.ds_sexo, s.id_estabelecimento, s.co_procedimento, s.id_desfecho,
       s.vl_total_internacao, s.nu_dias_permanencia,
       if(j.reject_reason IS NULL AND s.id_desfecho IS NULL, false, o.fl_obito) AS fl_obito, s.co_aih
FROM judged j
LEFT JOIN judged s ON s.id_linha = j.id_linha AND s.reject_reason IS NULL
LEFT JOIN dim_desfecho_internacao o ON o.id_desfecho = s.id_desfecho
