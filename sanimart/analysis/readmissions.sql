SELECT id_municipio, year(dt_alta)::INTEGER AS year, count(*) AS discharges,
       count(*) FILTER (returned) AS readmitted, readmitted / discharges AS readmission_rate
FROM (
    SELECT id_municipio, dt_alta, EXISTS (
        SELECT 1 FROM fato_internacoes later
        WHERE later.id_paciente = a.id_paciente AND later.dt_internacao - a.dt_alta BETWEEN 1 AND 30
    ) AS returned
    FROM classified a
    WHERE chronic AND id_paciente IS NOT NULL AND dt_alta >= dt_internacao AND NOT died
)
GROUP BY id_municipio, year
