SELECT strftime(dt_carga_etl, '%Y-%m') AS mes_referencia, count(*) AS registros_processados,
       max(dt_carga_etl) AS last_loaded_at
FROM fato_internacoes
GROUP BY ALL
