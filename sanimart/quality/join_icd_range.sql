WITH coded AS (
    SELECT id_linha, nullif(regexp_extract(co_categoria, '^[A-Z]\d\d$'), '') AS co_categoria FROM typed_line
),
holder AS (
    SELECT co_categoria, tp_nivel, id_cid, fl_veiculacao_hidrica
    FROM (SELECT DISTINCT co_categoria FROM coded)
    JOIN dim_cid10 ON co_categoria BETWEEN upper(trim(co_cid_inicio, ' ')) AND upper(trim(co_cid_fim, ' '))
    QUALIFY row_number() OVER (
        PARTITION BY co_categoria, tp_nivel ORDER BY upper(trim(co_cid_inicio, ' ')) DESC, id_cid
    ) = 1
)
SELECT l.id_linha, l.co_categoria, g.id_cid AS id_grupo, h.id_cid AS id_capitulo,
       g.fl_veiculacao_hidrica AS waterborne
FROM coded l
LEFT JOIN holder g ON g.co_categoria = l.co_categoria AND g.tp_nivel = 'grupo'
LEFT JOIN holder h ON h.co_categoria = l.co_categoria AND h.tp_nivel = 'capitulo'
