SELECT id_municipio, year(dt_internacao)::INTEGER AS year, count(*) AS admissions,
       sum(vl_total_internacao)::DECIMAL(22, 2) AS total_cost,
       sum(nu_dias_permanencia)::BIGINT AS total_stay,
       count(id_evento) AS inserted, count(last_event) AS updated
FROM (SELECT * FROM updated_admission UNION ALL BY NAME SELECT * FROM inserted_admission)
GROUP BY ALL
