WITH aged AS (SELECT *, year <= max(year) OVER () - 5 AS old FROM classified)
SELECT 'fato_internacoes' AS table_name, id_internacao AS row_key, NOT old AS in_live, old AS in_archive
FROM aged
UNION ALL
SELECT 'dim_paciente', id_paciente, coalesce(bool_or(NOT old), true), coalesce(bool_or(old), false)
FROM dim_paciente LEFT JOIN aged USING (id_paciente)
GROUP BY id_paciente
