SELECT id_municipio, dt_referencia, value::DECIMAL(5, 2) AS coverage, id_linha, value < 50 AS low_coverage
FROM usable_figure
WHERE variable = 'esgoto_tratado'
QUALIFY row_number() OVER (
    PARTITION BY id_municipio ORDER BY dt_referencia DESC, dt_recebimento DESC, id_linha DESC
) = 1
