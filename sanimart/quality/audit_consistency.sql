WITH judged (table_name, row_key, rules) AS (
    SELECT 'fato_internacoes', id_internacao, [
        if(dt_alta < dt_internacao, 'discharge_before_admission', NULL),
        if(nu_dias_permanencia <> dt_alta - dt_internacao, 'stay_differs_from_dates', NULL),
        if(nu_dias_uti > nu_dias_permanencia, 'icu_above_stay', NULL),
        if(NOT (regexp_full_match(ds_competencia, '\d{6} *') AND ds_competencia[5:6] BETWEEN '01' AND '12'),
           'malformed_billing_month', NULL),
        if(EXISTS (
            SELECT 1 FROM fato_internacoes d
            WHERE d.id_paciente = a.id_paciente AND d.id_internacao <> a.id_internacao
              AND d.fl_obito AND d.dt_alta < a.dt_internacao
        ), 'admitted_after_death', NULL)
    ] FROM fato_internacoes a
    UNION ALL SELECT 'fato_indicadores_sociais', id_indicador, [
        if(ds_ano_referencia <> year(dt_referencia), 'year_differs_from_date', NULL),
        if(count(*) OVER (PARTITION BY id_municipio, year(dt_referencia)) > 1, 'several_in_year', NULL)
    ] FROM fato_indicadores_sociais
    UNION ALL SELECT 'dim_nivel_saneamento', id_nivel_saneamento, ['overlapping_band']
    FROM dim_nivel_saneamento b
    WHERE EXISTS (
        SELECT 1 FROM dim_nivel_saneamento o
        WHERE o.id_nivel_saneamento <> b.id_nivel_saneamento
          AND (greatest(o.nu_perc_min, b.nu_perc_min) < least(o.nu_perc_max, b.nu_perc_max)) IS NOT false
    )
)
SELECT * FROM (SELECT table_name, row_key, unnest(rules) AS rule FROM judged) WHERE rule IS NOT NULL
