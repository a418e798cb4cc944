WITH
-- Admissions with their year and disease hierarchy.
classified AS (
    SELECT a.*, year(a.dt_internacao)::INTEGER AS year, coalesce(a.fl_obito, false) AS died,
           c.id_cid AS id_categoria, g.id_cid AS id_grupo, h.id_cid AS id_capitulo,
           c.co_cid AS co_categoria, g.co_cid AS co_grupo, h.co_cid AS co_capitulo,
           c.fl_notificacao_compulsoria AS notifiable, g.fl_veiculacao_hidrica AS waterborne,
           g.fl_doenca_cronica AS chronic, h.fl_infectocontagioso AS infectious
    FROM fato_internacoes a
    LEFT JOIN dim_cid10 c ON c.id_cid = a.id_cid10_categoria
    LEFT JOIN dim_cid10 g ON g.id_cid = c.id_pai
    LEFT JOIN dim_cid10 h ON h.id_cid = g.id_pai
),
age_band (youngest, oldest) AS (VALUES (0, 4), (5, 12), (13, 17), (18, 39), (40, 59), (60, 130)),
-- The latest snapshot of each municipality and year.
year_snapshot AS (
    SELECT * EXCLUDE (dt_carga_etl), year(dt_referencia)::INTEGER AS year,
           nu_perc_esgoto_tratado AS coverage
    FROM fato_indicadores_sociais
    QUALIFY row_number() OVER (
        PARTITION BY id_municipio, year(dt_referencia) ORDER BY dt_referencia DESC, id_indicador DESC
    ) = 1
),
-- Every admission with the snapshot of its own year, if there is one.
aligned AS (
    SELECT * FROM classified LEFT JOIN year_snapshot USING (id_municipio, year)
),
-- Each yearly snapshot with the totals of its admissions.
panel AS (
    SELECT s.*, count(a.id_internacao) AS admissions,
           coalesce(sum(a.vl_total_internacao), 0)::DECIMAL(22, 2) AS total_cost,
           count(*) FILTER (a.died) AS deaths,
           count(*) FILTER (a.waterborne) AS waterborne_admissions,
           count(*) FILTER (a.chronic AND a.died) AS chronic_deaths
    FROM year_snapshot s
    LEFT JOIN classified a ON a.id_municipio = s.id_municipio AND a.year = s.year
    GROUP BY ALL
),
-- The rows of the panel that give rates per head.
observed AS (
    SELECT * FROM panel WHERE nu_populacao > 0 AND year IN (SELECT year FROM classified)
),
-- Admissions between known municipalities of residence and of care.
journey AS (
    SELECT a.vl_total_internacao, o.id_municipio AS origin_id, d.id_municipio AS destination_id,
           o.co_uf = d.co_uf AS same_state, o.co_regiao_saude = d.co_regiao_saude AS same_number
    FROM fato_internacoes a
    JOIN dim_estabelecimento_saude f USING (id_estabelecimento)
    JOIN dim_municipio o ON o.id_municipio = a.id_municipio
    JOIN dim_municipio d ON d.id_municipio = f.id_municipio
),
-- The municipality that each official code names.
municipality_code AS (
    SELECT code, id_municipio, matched_on
    FROM (
        SELECT co_ibge_7 AS code, id_municipio, 'co_ibge_7' AS matched_on, 1 AS turn FROM dim_municipio
        UNION ALL SELECT co_ibge_6, id_municipio, 'co_ibge_6', 2 FROM dim_municipio
        UNION ALL SELECT co_mun_res, id_municipio, 'co_mun_res', 3 FROM dim_municipio
    )
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY turn, id_municipio) = 1
),
-- Extract lines without padding, then with numbers and dates of the right form, then typed.
trimmed_line AS (
    SELECT id_linha, ds_fonte, ds_arquivo, dt_recebimento,
           nullif(trim(COLUMNS(* EXCLUDE (id_linha, ds_fonte, ds_arquivo, dt_recebimento)), ' '), '')
    FROM extrato_internacoes
),
well_formed_line AS (
    SELECT * EXCLUDE (co_municipio, nu_idade, nu_dias_permanencia, co_desfecho, co_cnes,
                      dt_internacao, dt_alta, vl_total),
           nullif(regexp_extract(
               COLUMNS('co_municipio|nu_idade|nu_dias_permanencia|co_desfecho|co_cnes'), '^-?[0-9]+$'
           ), ''),
           nullif(CASE WHEN ds_fonte = 'integrado'
               THEN replace(regexp_extract(COLUMNS('dt_internacao|dt_alta'), '^\d{4}-\d\d-\d\d$'), '-', '')
               ELSE regexp_extract(COLUMNS('dt_internacao|dt_alta'), '^\d{8}$')
           END, ''),
           nullif(CASE WHEN ds_fonte = 'integrado'
               THEN regexp_extract(vl_total, '^-?\d+(\.\d+)?$')
               ELSE translate(regexp_extract(vl_total, '^-?(\d+|\d{1,3}(\.\d{3})+)(,\d+)?$'), ',.', '.')
           END, '') AS vl_total
    FROM trimmed_line
),
typed_line AS (
    SELECT id_linha, ds_fonte, ds_arquivo, dt_recebimento, co_aih, co_procedimento, sg_uf,
           m.id_municipio, m.matched_on,
           upper(left(co_cid, 3)) AS co_categoria, upper(left(ds_sexo, 1)) AS ds_sexo,
           if(l.dt_internacao >= '0001', try_strptime(l.dt_internacao, '%Y%m%d')::DATE, NULL) AS dt_internacao,
           if(l.dt_alta >= '0001', try_strptime(l.dt_alta, '%Y%m%d')::DATE, NULL) AS dt_alta,
           try_cast(nu_idade AS SMALLINT) AS nu_idade_anos,
           try_cast(try_cast(vl_total AS DECIMAL(38, 2)) AS DECIMAL(12, 2)) AS vl_total_internacao,
           try_cast(nu_dias_permanencia AS SMALLINT) AS nu_dias_permanencia,
           try_cast(co_desfecho AS SMALLINT) AS co_desfecho,
           try_cast(co_municipio AS INTEGER) AS co_municipio,
           try_cast(co_cnes AS INTEGER) AS co_cnes
    FROM well_formed_line l
    LEFT JOIN municipality_code m ON m.code = try_cast(l.co_municipio AS INTEGER)
),
-- Lines of published figures whose municipality and period are readable, each once.
located_figure AS (
    SELECT DISTINCT id_linha, dt_recebimento, m.id_municipio,
           lower(trim(ds_variavel, ' ')) AS variable, trim(ds_tipo_investimento, ' ') AS kind,
           try_cast(left(trim(ds_periodo, ' ') || '-01-01', 10) AS DATE) AS dt_referencia,
           translate(
               regexp_extract(trim(ds_valor, ' '), '^-?(\d+|\d{1,3}(\.\d{3})+)(,\d+)?$'), ',.', '.'
           ) AS numeral
    FROM extrato_indicadores
    JOIN municipality_code m
      ON m.code = try_cast(regexp_extract(trim(co_municipio, ' '), '^-?\d+$') AS INTEGER)
    WHERE regexp_full_match(trim(ds_periodo, ' '), '\d{4}(-\d\d-\d\d)?') AND year(dt_referencia) > 0
),
usable_figure AS (
    SELECT *, CASE variable
               WHEN 'idhm' THEN try_cast(numeral AS DECIMAL(18, 4))
               WHEN 'populacao' THEN try_cast(numeral AS DECIMAL(18, 0))
               ELSE try_cast(numeral AS DECIMAL(18, 2))
           END AS value
    FROM located_figure
    WHERE year(dt_referencia) BETWEEN 2000 AND 2030 AND CASE
        WHEN variable IN ('esgoto_tratado', 'agua_tratada') THEN value BETWEEN 0 AND 100
        WHEN variable = 'renda_per_capita' THEN abs(value) < 100000000
        WHEN variable = 'idhm' THEN value BETWEEN 0 AND 1
        WHEN variable = 'populacao' THEN value BETWEEN 1 AND 2147483647
    END
),
-- The latest revision of each figure, side by side.
published_snapshot AS (
    SELECT id_municipio, dt_referencia,
           (max(value) FILTER (variable = 'esgoto_tratado'))::DECIMAL(5, 2) AS nu_perc_esgoto_tratado,
           (max(value) FILTER (variable = 'agua_tratada'))::DECIMAL(5, 2) AS nu_perc_agua_tratada,
           (max(value) FILTER (variable = 'renda_per_capita'))::DECIMAL(10, 2) AS vl_renda_media_per_capita,
           (max(value) FILTER (variable = 'idhm'))::DECIMAL(5, 4) AS nu_idhm,
           (max(value) FILTER (variable = 'populacao'))::INTEGER AS nu_populacao
    FROM (
        SELECT * FROM usable_figure
        QUALIFY row_number() OVER (
            PARTITION BY id_municipio, dt_referencia, variable ORDER BY dt_recebimento DESC, id_linha DESC
        ) = 1
    )
    GROUP BY ALL
),
-- Each event once, with whether the values it would write break a rule.
judged_event AS (
    SELECT DISTINCT *, coalesce(
        (id_municipio IS NULL AND (tp_operacao = 'I' OR list_contains(ls_nulas, 'id_municipio')))
        OR (dt_internacao IS NULL AND (tp_operacao = 'I' OR list_contains(ls_nulas, 'dt_internacao')))
        OR (vl_total_internacao IS NULL
            AND (tp_operacao = 'I' OR list_contains(ls_nulas, 'vl_total_internacao')))
        OR (nu_dias_permanencia IS NULL
            AND (tp_operacao = 'I' OR list_contains(ls_nulas, 'nu_dias_permanencia')))
        OR vl_total_internacao < 0 OR nu_dias_permanencia < 0 OR nu_dias_uti < 0
        OR length(rtrim(co_aih, ' ')) > 13 OR length(rtrim(ds_competencia, ' ')) > 6
        OR (id_cid10_categoria IS NOT NULL AND id_cid10_categoria NOT IN (SELECT id_cid FROM dim_cid10))
        OR (id_municipio IS NOT NULL AND id_municipio NOT IN (SELECT id_municipio FROM dim_municipio))
        OR (id_paciente IS NOT NULL AND id_paciente NOT IN (SELECT id_paciente FROM dim_paciente))
        OR (id_estabelecimento IS NOT NULL
            AND id_estabelecimento NOT IN (SELECT id_estabelecimento FROM dim_estabelecimento_saude))
        OR (id_desfecho IS NOT NULL
            AND id_desfecho NOT IN (SELECT id_desfecho FROM dim_desfecho_internacao)),
        false
    ) AS bad
    FROM lote_internacoes
),
-- The rows that sound inserts make.
inserted_admission AS (
    SELECT id_evento,
           (SELECT coalesce(max(id_internacao), 0) FROM fato_internacoes)
               + row_number() OVER (ORDER BY id_evento) AS id_internacao,
           id_cid10_categoria, id_municipio, dt_internacao, dt_alta, id_paciente, id_estabelecimento,
           co_procedimento, e.id_desfecho, co_tipo_leito, vl_total_internacao, nu_dias_permanencia,
           coalesce(nu_dias_uti, if(list_contains(ls_nulas, 'nu_dias_uti'), NULL, 0))::SMALLINT AS nu_dias_uti,
           if(o.id_desfecho IS NOT NULL, o.fl_obito,
              coalesce(e.fl_obito, if(list_contains(ls_nulas, 'fl_obito'), NULL, false))) AS fl_obito,
           coalesce(fl_internacao_eletiva, if(list_contains(ls_nulas, 'fl_internacao_eletiva'), NULL, false))
               AS fl_internacao_eletiva,
           coalesce(fl_gestante, if(list_contains(ls_nulas, 'fl_gestante'), NULL, false)) AS fl_gestante,
           co_aih, ds_competencia, dt_recebimento AS dt_carga_etl
    FROM judged_event e
    LEFT JOIN dim_desfecho_internacao o ON o.id_desfecho = e.id_desfecho
    WHERE tp_operacao = 'I' AND NOT bad
),
-- Stored admissions after their sound updates, replayed one at a time.
updated_admission AS (
    WITH RECURSIVE sound_update AS (
        SELECT *, row_number() OVER (PARTITION BY id_internacao ORDER BY id_evento) AS turn
        FROM judged_event WHERE tp_operacao = 'U' AND NOT bad
    ),
    replay AS (
        SELECT *, 0::BIGINT AS updates_applied, NULL::BIGINT AS last_event FROM fato_internacoes
        UNION ALL
        SELECT s.* REPLACE (if(o.id_desfecho IS NULL, s.fl_obito, o.fl_obito) AS fl_obito)
        FROM (
            SELECT r.id_internacao,
                coalesce(u.id_cid10_categoria, if('id_cid10_categoria' IN ls_nulas, NULL, r.id_cid10_categoria)),
                coalesce(u.id_municipio, r.id_municipio),
                coalesce(u.dt_internacao, r.dt_internacao),
                coalesce(u.dt_alta, if('dt_alta' IN ls_nulas, NULL, r.dt_alta)),
                coalesce(u.id_paciente, if('id_paciente' IN ls_nulas, NULL, r.id_paciente)),
                coalesce(u.id_estabelecimento, if('id_estabelecimento' IN ls_nulas, NULL, r.id_estabelecimento)),
                coalesce(u.co_procedimento, if('co_procedimento' IN ls_nulas, NULL, r.co_procedimento)),
                coalesce(u.id_desfecho, if('id_desfecho' IN ls_nulas, NULL, r.id_desfecho)) AS id_desfecho,
                coalesce(u.co_tipo_leito, if('co_tipo_leito' IN ls_nulas, NULL, r.co_tipo_leito)),
                coalesce(u.vl_total_internacao, r.vl_total_internacao),
                coalesce(u.nu_dias_permanencia, r.nu_dias_permanencia),
                coalesce(u.nu_dias_uti, if('nu_dias_uti' IN ls_nulas, NULL, r.nu_dias_uti)),
                coalesce(u.fl_obito, if('fl_obito' IN ls_nulas, NULL, r.fl_obito)) AS fl_obito,
                coalesce(u.fl_internacao_eletiva,
                         if('fl_internacao_eletiva' IN ls_nulas, NULL, r.fl_internacao_eletiva)),
                coalesce(u.fl_gestante, if('fl_gestante' IN ls_nulas, NULL, r.fl_gestante)),
                coalesce(u.co_aih, if('co_aih' IN ls_nulas, NULL, r.co_aih)),
                coalesce(u.ds_competencia, if('ds_competencia' IN ls_nulas, NULL, r.ds_competencia)),
                r.dt_carga_etl, u.turn, u.id_evento
            FROM replay r
            JOIN sound_update u ON u.id_internacao = r.id_internacao AND u.turn = r.updates_applied + 1
        ) s
        LEFT JOIN dim_desfecho_internacao o ON o.id_desfecho = s.id_desfecho
    )
    SELECT * FROM replay
    QUALIFY updates_applied = max(updates_applied) OVER (PARTITION BY id_internacao)
),
-- The rows of each table that a build loads.
loaded_municipality AS (
    SELECT * FROM dim_municipio m
    WHERE (nu_populacao > 0 AND nu_area_km2 > 0 AND length(rtrim(ds_municipio, ' ')) <= 100) IS NOT false
      AND NOT EXISTS (
          SELECT 1 FROM dim_municipio o
          WHERE o.id_municipio < m.id_municipio
            AND (o.co_ibge_7 = m.co_ibge_7 OR o.co_ibge_6 = m.co_ibge_6 OR o.co_mun_res = m.co_mun_res)
      )
),
sound_disease AS (
    SELECT * FROM dim_cid10
    QUALIFY id_cid = min(id_cid) OVER (PARTITION BY tp_nivel, co_cid)
        AND (length(rtrim(co_cid, ' ')) <= 8 AND length(rtrim(ds_cid, ' ')) <= 400
             AND length(rtrim(ds_abreviada, ' ')) <= 100 AND length(rtrim(co_cid_inicio, ' ')) <= 3
             AND length(rtrim(co_cid_fim, ' ')) <= 3) IS NOT false
),
loaded_disease AS (
    WITH RECURSIVE rooted AS (
        SELECT * FROM sound_disease WHERE id_pai IS NULL
        UNION ALL
        SELECT child.* FROM sound_disease child JOIN rooted ON child.id_pai = rooted.id_cid
    )
    SELECT * FROM rooted
),
loaded_band AS (
    SELECT * FROM dim_nivel_saneamento
    QUALIFY id_nivel_saneamento = min(id_nivel_saneamento) OVER (PARTITION BY ds_nivel)
        AND (nu_perc_min >= 0 AND nu_perc_max <= 100 AND length(rtrim(ds_nivel, ' ')) <= 30
             AND length(rtrim(co_cor_hex, ' ')) <= 7) IS NOT false
),
loaded_outcome AS (
    SELECT * FROM dim_desfecho_internacao
    QUALIFY id_desfecho = min(id_desfecho) OVER (PARTITION BY co_desfecho)
        AND (fl_obito::INTEGER + fl_alta::INTEGER + fl_transferencia::INTEGER <= 1
             AND length(rtrim(ds_desfecho, ' ')) <= 60) IS NOT false
),
loaded_patient AS (
    SELECT * FROM dim_paciente
    WHERE (nu_idade_anos >= 0 AND upper(rtrim(ds_sexo, ' ')) IN ('M', 'F', 'I')
           AND length(rtrim(ds_raca_cor, ' ')) <= 30
           AND length(rtrim(ds_escolaridade, ' ')) <= 50) IS NOT false
),
loaded_facility AS (
    SELECT * FROM dim_estabelecimento_saude
    QUALIFY id_estabelecimento = min(id_estabelecimento) OVER (PARTITION BY co_cnes)
        AND (id_municipio IS NULL OR id_municipio IN (SELECT id_municipio FROM loaded_municipality))
        AND (length(rtrim(ds_estabelecimento, ' ')) <= 200 AND length(rtrim(ds_natureza_juridica, ' ')) <= 80
             AND length(rtrim(ds_tipo_unidade, ' ')) <= 80) IS NOT false
),
loaded_snapshot AS (
    SELECT * FROM fato_indicadores_sociais
    QUALIFY id_indicador = min(id_indicador) OVER (PARTITION BY id_municipio, dt_referencia)
        AND id_municipio IN (SELECT id_municipio FROM loaded_municipality)
        AND (id_nivel_saneamento IS NULL OR id_nivel_saneamento IN (SELECT id_nivel_saneamento FROM loaded_band))
        AND (nu_perc_esgoto_tratado BETWEEN 0 AND 100 AND nu_perc_agua_tratada BETWEEN 0 AND 100
             AND nu_idhm BETWEEN 0 AND 1 AND nu_populacao > 0
             AND ds_ano_referencia BETWEEN 2000 AND 2030) IS NOT false
),
loaded_investment AS (
    SELECT * FROM dim_investimento_infraestrutura
    QUALIFY id_investimento
            = min(id_investimento) OVER (PARTITION BY id_municipio, dt_referencia, ds_tipo_investimento)
        AND id_municipio IN (SELECT id_municipio FROM loaded_municipality)
        AND vl_investimento >= 0 AND length(rtrim(ds_tipo_investimento, ' ')) <= 80
),
loaded_admission AS (
    SELECT * FROM fato_internacoes
    WHERE id_municipio IN (SELECT id_municipio FROM loaded_municipality)
      AND (id_cid10_categoria IS NULL OR id_cid10_categoria IN (SELECT id_cid FROM loaded_disease))
      AND (id_paciente IS NULL OR id_paciente IN (SELECT id_paciente FROM loaded_patient))
      AND (id_estabelecimento IS NULL OR id_estabelecimento IN (SELECT id_estabelecimento FROM loaded_facility))
      AND (id_desfecho IS NULL OR id_desfecho IN (SELECT id_desfecho FROM loaded_outcome))
      AND (vl_total_internacao >= 0 AND nu_dias_permanencia >= 0 AND nu_dias_uti >= 0
           AND length(rtrim(co_aih, ' ')) <= 13 AND length(rtrim(ds_competencia, ' ')) <= 6) IS NOT false
)
