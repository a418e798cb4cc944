SELECT id_linha,
       (SELECT coalesce(max(id_internacao), 0) FROM fato_internacoes)
           + row_number() OVER (ORDER BY ds_arquivo, dt_recebimento, id_linha) AS id_internacao
FROM extrato_internacoes
