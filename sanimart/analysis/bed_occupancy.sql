WITH census AS (
    SELECT id_estabelecimento, day, count(*) AS beds
    FROM (
        SELECT id_estabelecimento, dt_internacao + unnest(range(nu_dias_permanencia))::INTEGER AS day
        FROM fato_internacoes
    )
    GROUP BY ALL
)
SELECT id_estabelecimento, date_trunc('month', day)::DATE AS month, sum(beds)::BIGINT AS bed_days,
       max(beds) AS peak_beds, first(day ORDER BY beds DESC, day) AS peak_day,
       if(nu_leitos_sus > 0, bed_days / (nu_leitos_sus * day(last_day(min(day)))), NULL) AS occupancy
FROM census JOIN dim_estabelecimento_saude USING (id_estabelecimento)
GROUP BY id_estabelecimento, month, nu_leitos_sus
