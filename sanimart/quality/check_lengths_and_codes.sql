WITH admission AS (
    SELECT 'fato_internacoes' AS table_name, id_internacao AS row_key, * FROM fato_internacoes
    UNION ALL BY NAME SELECT 'lote_internacoes' AS table_name, id_evento AS row_key, * FROM lote_internacoes
),
limited (table_name, row_key, column_name, text, longest) AS (
    SELECT table_name, row_key, unnest(['co_procedimento', 'co_tipo_leito', 'co_aih', 'ds_competencia']),
           unnest([co_procedimento, co_tipo_leito, co_aih, ds_competencia]), unnest([10, 10, 13, 6])
    FROM admission
    UNION ALL
    SELECT 'dim_municipio', id_municipio,
           unnest(['ds_municipio', 'ds_regiao_saude', 'ds_tipo_regiao', 'ds_estado', 'ds_regiao', 'sg_uf', 'sg_regiao']),
           unnest([ds_municipio, ds_regiao_saude, ds_tipo_regiao, ds_estado, ds_regiao, sg_uf, sg_regiao]),
           unnest([100, 150, 50, 50, 20, 2, 2])
    FROM dim_municipio
    UNION ALL
    SELECT 'dim_cid10', id_cid, unnest(['co_cid', 'ds_cid', 'ds_abreviada', 'co_cid_inicio', 'co_cid_fim']),
           unnest([co_cid, ds_cid, ds_abreviada, co_cid_inicio, co_cid_fim]),
           unnest([CASE tp_nivel WHEN 'capitulo' THEN 4 WHEN 'grupo' THEN 8 WHEN 'categoria' THEN 3 END,
                   CASE tp_nivel WHEN 'capitulo' THEN 200 WHEN 'grupo' THEN 300 WHEN 'categoria' THEN 400 END,
                   100, 3, 3])
    FROM dim_cid10
)
SELECT table_name, row_key, column_name, 'length' AS problem FROM limited WHERE length(rtrim(text, ' ')) > longest
UNION SELECT 'dim_cid10', id_cid, 'co_cid_inicio', 'missing' FROM dim_cid10
WHERE tp_nivel IN ('capitulo', 'grupo') AND co_cid_inicio IS NULL
UNION SELECT 'dim_cid10', id_cid, 'co_cid_fim', 'missing' FROM dim_cid10
WHERE tp_nivel IN ('capitulo', 'grupo') AND co_cid_fim IS NULL
UNION SELECT 'dim_cid10', id_cid, 'ds_abreviada', 'missing' FROM dim_cid10
WHERE tp_nivel = 'categoria' AND ds_abreviada IS NULL
UNION SELECT 'dim_municipio', id_municipio, 'sg_uf', 'shared' FROM dim_municipio m
WHERE EXISTS (SELECT 1 FROM dim_municipio o WHERE o.sg_uf = m.sg_uf AND o.co_uf <> m.co_uf)
UNION SELECT 'dim_municipio', id_municipio, 'sg_regiao', 'shared' FROM dim_municipio m
WHERE EXISTS (SELECT 1 FROM dim_municipio o WHERE o.sg_regiao = m.sg_regiao AND o.co_regiao <> m.co_regiao)
