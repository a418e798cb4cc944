SELECT id_cid10_categoria, co_procedimento, count(*) AS admissions,
       (sum(count(*)) OVER ())::BIGINT AS total_admissions
FROM fato_internacoes
WHERE id_cid10_categoria IS NOT NULL AND co_procedimento IS NOT NULL
GROUP BY id_cid10_categoria, co_procedimento
QUALIFY 200 * admissions >= total_admissions
