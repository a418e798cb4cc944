SELECT id_municipio, dt_referencia, kind AS ds_tipo_investimento,
       sum(amount)::DECIMAL(25, 2) AS vl_investimento, count(*) AS payments
FROM (SELECT *, try_cast(try_cast(numeral AS DECIMAL(38, 2)) AS DECIMAL(15, 2)) AS amount FROM located_figure)
WHERE variable = 'investimento' AND length(kind) BETWEEN 1 AND 80 AND amount >= 0
GROUP BY ALL
