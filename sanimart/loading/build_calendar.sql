WITH fact_day AS (
    SELECT dt_internacao AS day FROM fato_internacoes
    UNION ALL SELECT dt_alta FROM fato_internacoes
    UNION ALL SELECT dt_referencia FROM fato_indicadores_sociais
    UNION ALL SELECT dt_referencia FROM dim_investimento_infraestrutura
)
SELECT row_number() OVER (ORDER BY day) AS id_tempo, day AS dt_referencia, year(day)::SMALLINT AS nu_ano,
       month(day)::SMALLINT AS nu_mes, quarter(day)::SMALLINT AS nu_trimestre,
       if(month(day) <= 6, 1, 2)::SMALLINT AS nu_semestre,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month(day)] AS ds_mes,
       nu_ano % 4 = 0 AND (nu_ano % 100 <> 0 OR nu_ano % 400 = 0) AS fl_ano_bissexto
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM fact_day)
