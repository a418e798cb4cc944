SELECT table_name, key_column, key_value, count(*) AS occurrences
FROM (
    SELECT 'lote_internacoes' AS table_name, 'id_evento' AS key_column, id_evento AS key_value
    FROM lote_internacoes
    UNION ALL SELECT 'extrato_indicadores', 'id_linha', id_linha FROM extrato_indicadores
    UNION ALL SELECT 'lote_internacoes', 'id_internacao', id_internacao
    FROM (SELECT DISTINCT * FROM lote_internacoes) WHERE tp_operacao = 'U'
)
GROUP BY ALL
HAVING count(*) > 1 OR key_value IS NULL
