WITH kept AS (
    SELECT *, upper(trim(co_cid, ' ')) AS code, upper(trim(co_cid_inicio, ' ')) AS low,
           upper(trim(co_cid_fim, ' ')) AS high,
           if(tp_nivel = 'categoria', 'grupo', 'capitulo') AS level_above
    FROM dim_cid10
    QUALIFY id_cid = min(id_cid) OVER (PARTITION BY tp_nivel, code)
),
placed AS (
    SELECT k.*, coalesce(
        (SELECT p.id_cid FROM kept p WHERE p.tp_nivel = k.level_above AND p.id_cid = k.id_pai),
        (SELECT p.id_cid FROM kept p
         WHERE p.tp_nivel = k.level_above AND if(k.tp_nivel = 'grupo', k.low, k.code) BETWEEN p.low AND p.high
         ORDER BY p.low DESC, p.id_cid LIMIT 1)
    ) AS parent
    FROM kept k
)
SELECT c.id_cid AS id_categoria, c.code AS co_categoria, g.id_cid AS id_grupo, g.code AS co_grupo,
       h.id_cid AS id_capitulo, h.code AS co_capitulo, c.fl_notificacao_compulsoria,
       g.fl_veiculacao_hidrica, g.fl_doenca_cronica, h.fl_infectocontagioso
FROM placed c
LEFT JOIN placed g ON g.id_cid = c.parent
LEFT JOIN placed h ON h.id_cid = g.parent
WHERE c.tp_nivel = 'categoria'
