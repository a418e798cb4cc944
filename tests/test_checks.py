"""Test data quality checks and quarantine tables using synthetic rows with known violations."""

from decimal import Decimal

from sanimart import model
from sanimart.loading import extracts, indicators
from sanimart.loading.geography import ingest_geography
from sanimart.loading.validation import BROKEN_RULES, quarantine_table_name
from sanimart.quality import constraints
from sanimart.quality.extracts import link_duplicate_records
from sanimart.sources.warehouse import Warehouse
from tests.datasets import BASE_DIMENSION_ROWS, make_insert_event, update
from tests.support import collect_sorted_rows

HOSPITAL_LINE = {
    "ds_fonte": model.HOSPITAL_SOURCE,
    "co_municipio": "1",
    "dt_internacao": "20240229",
    "nu_idade": "7",
    "vl_total": "1.234,50",
    "nu_dias_permanencia": "2",
}
INTEGRATED_LINE = {
    "ds_fonte": model.INTEGRATED_SOURCE,
    "dt_internacao": "2024-02-29",
    "vl_total": "1.5",
}


def test_reports_type_violations(spark, source):
    lines = [
        HOSPITAL_LINE | {"nu_idade": " -3 ", "vl_total": "1,999", "co_cnes": " "},
        HOSPITAL_LINE | {"dt_internacao": "20230229", "nu_idade": "32768"},
        HOSPITAL_LINE
        | INTEGRATED_LINE
        | {"vl_total": " 1,5", "co_procedimento": "p" * 11},
    ]
    assert collect_sorted_rows(
        constraints.check_types(spark, source(extract=lines))
    ) == [
        (2, "dt_internacao", "format", "20230229"),
        (2, "nu_idade", "overflow", "32768"),
        (3, "co_procedimento", "length", "p" * 11),
        (3, "vl_total", "format", " 1,5"),
    ]


def test_reports_not_null_violations(spark, source):
    null_date_event = make_insert_event(id_evento=1, dt_internacao=None)
    events = [
        null_date_event,
        null_date_event,
        update(None),
        update(1, ls_nulas=["id_municipio", "co_aih"]),
    ]
    source_dir = source(
        events=events, extract=[HOSPITAL_LINE | {"nu_idade": "  ", "vl_total": "?"}]
    )
    assert collect_sorted_rows(constraints.check_not_null(spark, source_dir)) == [
        ("extrato_internacoes", 1, "nu_idade"),
        ("lote_internacoes", 1, "dt_internacao"),
        ("lote_internacoes", 3, "id_internacao"),
        ("lote_internacoes", 4, "id_municipio"),
    ]


def test_reports_primary_key_violations(spark, source):
    duplicate_event = update(5, id_evento=1)
    events = [
        duplicate_event,
        duplicate_event,
        update(6),
        update(6),
        update(None),
        make_insert_event(id_internacao=5),
    ]
    source_dir = source(events=events, figures=[{"id_linha": 9}] * 3)
    assert collect_sorted_rows(constraints.check_primary_key(spark, source_dir)) == [
        ("extrato_indicadores", "id_linha", 9, 3),
        ("lote_internacoes", "id_evento", 1, 2),
        ("lote_internacoes", "id_internacao", None, 1),
        ("lote_internacoes", "id_internacao", 6, 2),
    ]


def test_reports_duplicate_natural_keys(spark, source):
    admissions = [{"co_aih": aih} for aih in ("0", "0 ", None, None, "0")]
    source_dir = source(admissions=admissions, snapshots=[{"id_municipio": 2}, {}, {}])
    assert collect_sorted_rows(constraints.check_unique(spark, source_dir)) == [
        *(
            ("fato_indicadores_sociais", "id_municipio,dt_referencia", key, 2, 2)
            for key in (2, 3)
        ),
        *(("fato_internacoes", "co_aih", key, 1, 2) for key in (1, 5)),
    ]


def test_reports_foreign_key_violations(spark, source):
    events = [update(1), update(7, id_desfecho=8), make_insert_event(id_internacao=7)]
    source_dir = source(
        **BASE_DIMENSION_ROWS,
        admissions=[{"id_paciente": 4, "id_cid10_categoria": 1}],
        events=events,
    )
    assert collect_sorted_rows(constraints.check_foreign_keys(spark, source_dir)) == [
        ("fato_internacoes", 1, "id_paciente", 4),
        ("lote_internacoes", 2, "id_desfecho", 8),
        ("lote_internacoes", 2, "id_internacao", 7),
    ]


def test_reports_value_rule_violations(spark, source):
    conflicting_flags = {"fl_obito": True, "fl_alta": True}
    source_dir = source(
        patients=[{"ds_sexo": "m "}, {"ds_sexo": ""}, {"nu_idade_anos": 0}],
        outcomes=[conflicting_flags, conflicting_flags | {"fl_transferencia": False}],
        snapshots=[
            {"nu_perc_agua_tratada": 100, "nu_idhm": "1.0001", "nu_populacao": 0}
        ],
    )
    assert collect_sorted_rows(constraints.check_value_rules(spark, source_dir)) == [
        ("dim_desfecho_internacao", 2, "exclusive_flags"),
        ("dim_paciente", 2, "ds_sexo"),
        ("fato_indicadores_sociais", 1, "nu_idhm"),
        ("fato_indicadores_sociais", 1, "nu_populacao"),
    ]


def test_reports_length_and_code_violations(spark, source):
    source_dir = source(
        municipalities=[
            {"sg_uf": code, "co_regiao": 1} for code in ("AA", "AA", "aa ")
        ],
        diseases=[
            {"tp_nivel": model.CHAPTER, "co_cid": "XVII", "co_cid_inicio": ""},
            {"tp_nivel": model.CATEGORY, "co_cid": "A091", "ds_abreviada": ""},
        ],
        admissions=[{"co_procedimento": "p" * 10 + " "}],
        events=[make_insert_event(id_evento=4, co_tipo_leito="b" * 11)] * 2,
    )
    assert collect_sorted_rows(
        constraints.check_lengths_and_codes(spark, source_dir)
    ) == [
        ("dim_cid10", 1, "co_cid_fim", "missing"),
        ("dim_cid10", 2, "co_cid", "length"),
        ("dim_municipio", 1, "sg_uf", "shared"),
        ("dim_municipio", 2, "sg_uf", "shared"),
        ("lote_internacoes", 4, "co_tipo_leito", "length"),
    ]


def test_record_linkage_matches_on_aih_and_attributes_but_ignores_placeholders(
    spark, source
):
    record = HOSPITAL_LINE | {"co_cnes": "5", "co_cid": "a09.1", "ds_sexo": "feminino"}
    reformatted = (
        record | INTEGRATED_LINE | {"co_cnes": "005", "co_cid": "A09", "ds_sexo": "F"}
    )
    valid_aih = {"co_aih": "1" * 13}
    placeholder = {"co_aih": "0" * 13}
    lines = [
        HOSPITAL_LINE | valid_aih,
        record | valid_aih,
        reformatted,
        HOSPITAL_LINE | placeholder,
        HOSPITAL_LINE | placeholder,
    ]
    clusters = collect_sorted_rows(link_duplicate_records(spark, source(extract=lines)))
    assert clusters == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 1),
        (5, 5, 1, 1),
    ]


def test_ingest_jobs_quarantine_rejected_rows(spark, source, target):
    indicator = {
        "co_municipio": "1",
        "ds_periodo": "2020",
        "ds_variavel": "idhm",
        "ds_valor": "0,5",
    }
    payment = indicator | {
        "ds_variavel": "investimento",
        "ds_tipo_investimento": "Rede",
    }
    large_payment = payment | {"ds_periodo": "2021", "ds_valor": "9" * 13}
    source_dir = source(
        **BASE_DIMENSION_ROWS | {"municipalities": [{}, {"co_ibge_6": 1}]},
        extract=[HOSPITAL_LINE, HOSPITAL_LINE | {"dt_internacao": "2024-02-29"}],
        figures=[
            indicator,
            indicator | {"ds_periodo": "1999"},
            payment,
            payment | {"ds_valor": "-1"},
        ]
        + [large_payment, large_payment],
    )
    for job in (
        ingest_geography,
        extracts.ingest_integrated,
        indicators.ingest_indicators,
    ):
        job(spark, source_dir, target)
    assert indicators.ingest_investments(spark, source_dir, target).count() == 2

    warehouse = Warehouse(spark, target)
    rejected_df = warehouse.read(quarantine_table_name(model.MUNICIPALITIES))
    assert collect_sorted_rows(rejected_df["id_municipio", BROKEN_RULES]) == [
        (2, ["unique:co_ibge_6"])
    ]
    for table_name, expected in {
        extracts.REJECTED_COMBINED_LINES: (2, "date"),
        indicators.REJECTED_FIGURES: (2, "period"),
        indicators.REJECTED_PAYMENTS: (4, "value"),
    }.items():
        assert collect_sorted_rows(
            warehouse.read(table_name)["id_linha", "reject_reason"]
        ) == [expected]
    assert warehouse.read(
        indicators.REJECTED_TOTALS
    ).first().vl_investimento == 2 * int("9" * 13)
    assert warehouse.investments.schema == model.INVESTMENTS.schema
    assert collect_sorted_rows(warehouse.investments.select("vl_investimento")) == [
        (Decimal("0.50"),)
    ]
