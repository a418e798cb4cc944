SELECT DISTINCT 'lote_internacoes' AS table_name, id_evento AS row_key, column_name
FROM (
    SELECT id_evento, tp_operacao, ls_nulas,
           COLUMNS('^(id_internacao|id_municipio|dt_internacao|vl_total_internacao|nu_dias_permanencia)$') IS NULL
    FROM lote_internacoes
) UNPIVOT (absent FOR column_name IN (
    id_internacao, id_municipio, dt_internacao, vl_total_internacao, nu_dias_permanencia
))
WHERE absent AND CASE tp_operacao
    WHEN 'I' THEN column_name <> 'id_internacao'
    WHEN 'U' THEN column_name = 'id_internacao' OR list_contains(ls_nulas, column_name)
END
UNION ALL
SELECT 'extrato_internacoes', id_linha, column_name
FROM trimmed_line UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    co_municipio, dt_internacao, vl_total, nu_dias_permanencia, nu_idade
))
WHERE value IS NULL
