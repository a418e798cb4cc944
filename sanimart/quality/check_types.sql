WITH field AS (
    SELECT id_linha, unnest([
        {'name': 'dt_internacao', 'raw': r.dt_internacao,
         'problem': if(t.dt_internacao IS NULL, 'format', NULL)},
        ('dt_alta', r.dt_alta, if(t.dt_alta IS NULL, 'format', NULL)),
        ('vl_total', r.vl_total,
         if(w.vl_total IS NULL, 'format', if(t.vl_total_internacao IS NULL, 'overflow', NULL))),
        ('nu_idade', r.nu_idade,
         if(w.nu_idade IS NULL, 'format', if(t.nu_idade_anos IS NULL, 'overflow', NULL))),
        ('nu_dias_permanencia', r.nu_dias_permanencia,
         if(w.nu_dias_permanencia IS NULL, 'format', if(t.nu_dias_permanencia IS NULL, 'overflow', NULL))),
        ('co_desfecho', r.co_desfecho,
         if(w.co_desfecho IS NULL, 'format', if(t.co_desfecho IS NULL, 'overflow', NULL))),
        ('co_municipio', r.co_municipio,
         if(w.co_municipio IS NULL, 'format', if(t.co_municipio IS NULL, 'overflow', NULL))),
        ('co_cnes', r.co_cnes, if(w.co_cnes IS NULL, 'format', if(t.co_cnes IS NULL, 'overflow', NULL))),
        ('co_aih', r.co_aih, if(length(t.co_aih) > 13, 'length', NULL)),
        ('co_procedimento', r.co_procedimento, if(length(t.co_procedimento) > 10, 'length', NULL))
    ], recursive := true)
    FROM extrato_internacoes r JOIN well_formed_line w USING (id_linha) JOIN typed_line t USING (id_linha)
)
SELECT id_linha, name AS column_name, problem, raw AS raw_value
FROM field
WHERE problem IS NOT NULL AND trim(raw, ' ') <> ''
