WITH stay AS (
    SELECT *, dt_internacao + greatest(nu_dias_permanencia, 0) AS ends_on,
           if(id_paciente IS NULL, id_internacao, NULL) AS alone
    FROM fato_internacoes
),
opening AS (
    SELECT id_paciente, dt_internacao AS opened_on FROM stay s
    WHERE NOT EXISTS (
        SELECT 1 FROM stay e
        WHERE e.id_paciente = s.id_paciente AND e.dt_internacao < s.dt_internacao
          AND s.dt_internacao <= e.ends_on + 1
    )
)
SELECT min(id_internacao) AS episode_id, s.id_paciente, min(dt_internacao) AS started_on,
       max(ends_on) AS ended_on, count(*) AS admissions, count(DISTINCT id_estabelecimento) AS facilities,
       sum(vl_total_internacao)::DECIMAL(22, 2) AS total_cost, bool_or(fl_obito IS true) AS died
FROM stay s
ASOF LEFT JOIN opening o ON o.id_paciente = s.id_paciente AND s.dt_internacao >= o.opened_on
GROUP BY s.id_paciente, opened_on, alone
