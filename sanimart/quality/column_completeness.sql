SELECT year, count(*) AS admissions, column_name, count(*) FILTER (trim(value, ' ') <> '') AS filled,
       filled / admissions AS filled_share
FROM (
    SELECT year(dt_internacao)::INTEGER AS year, COLUMNS(*)::VARCHAR FROM fato_internacoes
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    id_cid10_categoria, dt_alta, id_paciente, id_estabelecimento, co_procedimento, id_desfecho,
    co_tipo_leito, nu_dias_uti, fl_obito, fl_internacao_eletiva, fl_gestante, co_aih,
    ds_competencia, dt_carga_etl
))
GROUP BY year, column_name
