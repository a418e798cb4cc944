WITH RECURSIVE link AS (
    SELECT a.id_linha AS one, b.id_linha AS other
    FROM typed_line a JOIN typed_line b USING (co_aih)
    WHERE regexp_full_match(co_aih, '\d{13}') AND co_aih <> '0000000000000'
    UNION
    SELECT a.id_linha, b.id_linha
    FROM typed_line a JOIN typed_line b USING (co_cnes, dt_internacao, nu_idade_anos, co_categoria, ds_sexo)
),
reachable AS (
    SELECT id_linha, id_linha AS reached FROM extrato_internacoes
    UNION
    SELECT id_linha, other FROM reachable JOIN link ON one = reached
)
SELECT id_linha, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       count(DISTINCT ds_fonte) OVER (PARTITION BY cluster_id) AS sources
FROM (SELECT id_linha, min(reached) AS cluster_id FROM reachable GROUP BY id_linha)
JOIN extrato_internacoes USING (id_linha)
