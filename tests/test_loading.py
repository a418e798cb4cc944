"""Tests for warehouse loads: stored rows, quarantine, idempotency and failure recovery."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet

from sanimart import model
from sanimart.definitions import load_sql_definition
from sanimart.loading import events, extracts, indicators
from sanimart.loading.admissions import (
    BATCH_VIOLATIONS,
    merge_admission_changes,
    register_admissions,
    sync_death_flag,
    update_admissions,
    validated_load,
)
from sanimart.loading.build import build_warehouse
from sanimart.loading.dates import build_calendar
from sanimart.loading.diseases import ingest_icd
from sanimart.loading.validation import BROKEN_RULES, quarantine_table_name
from sanimart.reports.mortality import chronic_deaths_by_sanitation
from sanimart.reports.views import register_views
from sanimart.sources import snowflake
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import Warehouse
from tests.datasets import (
    CHRONIC,
    DIED,
    DISCHARGED,
    UNDECIDED,
    BASE_DIMENSION_ROWS,
    make_insert_event,
    update,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, stop_at_load

ADMISSIONS = model.ADMISSIONS.name


def test_inserts_get_defaults_surrogate_keys_and_derived_death_flag(
    spark, source, target
):
    change_events = [
        make_insert_event(),
        make_insert_event(
            ls_nulas=["nu_dias_uti"], id_desfecho=DIED, fl_obito=False, id_internacao=5
        ),
        make_insert_event(
            nu_dias_permanencia=None,
            vl_total_internacao=-1,
            co_aih="1" * 14,
            id_paciente=9,
        ),
        make_insert_event(id_desfecho=UNDECIDED, fl_obito=True),
    ]
    source_dir = source(
        **BASE_DIMENSION_ROWS, admissions=[{"id_internacao": 40}], events=change_events
    )
    for _ in range(2):
        register_admissions(spark, source_dir, target)
        warehouse = Warehouse(spark, target)
        stored_df = warehouse.admissions.select(
            "id_internacao", "nu_dias_uti", "fl_obito"
        )
        assert collect_sorted_rows(stored_df)[1:] == [
            (41, 0, False),
            (42, None, True),
            (43, 0, None),
        ]
        assert collect_sorted_rows(stored_df)[0] == (40, None, None)
        rejected_df = warehouse.read(events.REJECTED_EVENTS)
        ((event_id, violated_rules),) = collect_sorted_rows(
            rejected_df["id_evento", BROKEN_RULES]
        )
        assert event_id == 3
        assert violated_rules == [
            "required:nu_dias_permanencia",
            "check:vl_total_internacao",
            "length:co_aih",
            "link:id_paciente",
        ]


def test_rejected_batch_loads_in_full_after_violation_is_fixed(spark, source, target):
    change_events = [
        make_insert_event(id_lote=1),
        make_insert_event(id_lote=2),
        make_insert_event(id_lote=2, id_paciente=1),
    ]
    source_dir = source(**BASE_DIMENSION_ROWS, events=change_events)
    batch_results_df = validated_load(spark, source_dir, target)
    warehouse = Warehouse(spark, target)
    assert collect_sorted_rows(batch_results_df["id_lote", "first_bad_event"]) == [
        (1, None),
        (2, 3),
    ]
    assert (warehouse.admissions.count(), warehouse.read(BATCH_VIOLATIONS).count()) == (
        1,
        1,
    )

    with warehouse.load() as load:
        load.append(
            model.PATIENTS.name, SourceFolder(spark, source(patients=[{}])).patients
        )
    batch_results_df = validated_load(spark, source_dir, target)
    warehouse = Warehouse(spark, target)
    assert collect_sorted_rows(batch_results_df["id_lote", "rows_written"]) == [
        (1, 1),
        (2, 2),
    ]
    assert (warehouse.admissions.count(), warehouse.read(BATCH_VIOLATIONS).count()) == (
        3,
        0,
    )


def test_death_flag_reflects_updates_applied_in_order(spark, source, target):
    clear_outcome = {"ls_nulas": ["id_desfecho"]}
    cases = {
        1: ([], False),
        2: ([{"co_aih": "1"}], True),
        3: ([{"id_desfecho": DISCHARGED, "fl_obito": True}], False),
        4: ([clear_outcome], False),
        5: ([{"co_aih": "1"}, clear_outcome], True),
        6: ([{"id_desfecho": UNDECIDED}, {"fl_obito": True}, clear_outcome], None),
        7: (
            [
                {"id_desfecho": UNDECIDED},
                clear_outcome,
                {"fl_obito": True},
                clear_outcome,
            ],
            True,
        ),
        8: ([{"co_aih": "1", "ls_nulas": ["id_municipio"]}], False),
    }
    change_events = [
        update(key, **change)
        for key, (changes, _) in cases.items()
        for change in changes
    ]
    existing_rows = [{"id_desfecho": DIED, "fl_obito": False}] * len(cases)
    result_df = update_admissions(
        spark,
        source(**BASE_DIMENSION_ROWS, admissions=existing_rows, events=change_events),
        target,
    )
    death_flags = dict(collect_sorted_rows(result_df["id_internacao", "fl_obito"]))
    assert death_flags == {key: flag for key, (_, flag) in cases.items()}


def test_admission_moved_to_another_year_partition_is_not_duplicated(
    spark, source, target
):
    existing_rows = [{"dt_internacao": f"{year}-06-01"} for year in (2019, 2020)]
    initial_events = [update(1, co_aih="1")]
    update_admissions(
        spark,
        source(**BASE_DIMENSION_ROWS, admissions=existing_rows, events=initial_events),
        target,
    )
    _, unchanged_partition = Warehouse(spark, target).folders(ADMISSIONS)

    update_admissions(
        spark,
        source(events=[*initial_events, update(1, dt_internacao="2021-01-01")]),
        target,
    )
    warehouse = Warehouse(spark, target)
    assert collect_sorted_rows(
        warehouse.read(ADMISSIONS)["id_internacao", "dt_internacao", "co_aih"]
    ) == [
        (1, date(2021, 1, 1), "1"),
        (2, date(2020, 6, 1), None),
    ]
    assert unchanged_partition in warehouse.folders(ADMISSIONS)


def test_interrupted_merge_resumes_with_different_step_count(spark, messy, target):
    with stop_at_load(nth=3):
        merge_admission_changes(spark, messy, target, steps=3)
    assert Warehouse(spark, target).progress(events.MERGE_WATERMARK) < "2026-04-15"

    expected = run_sql(load_sql_definition(merge_admission_changes), messy)
    assert_same_rows(merge_admission_changes(spark, messy, target, steps=1), expected)
    files_before = set(Path(target).rglob("*"))
    assert_same_rows(merge_admission_changes(spark, messy, target), expected)
    assert set(Path(target).rglob("*")) == files_before


def test_sync_death_flag_is_idempotent(spark, messy, target):
    synced_df = sync_death_flag(spark, messy, target)
    warehouse = Warehouse(spark, target)
    flag_columns = ["id_internacao", "fl_obito"]
    assert_same_rows(
        warehouse.admissions.select(flag_columns), synced_df.select(flag_columns)
    )
    original_df = SourceFolder(spark, messy).admissions.drop("fl_obito")
    assert_same_rows(warehouse.admissions.drop("fl_obito"), original_df)

    assert sync_death_flag(spark, messy, target).filter("changed").isEmpty()
    assert Warehouse(spark, target).folders(ADMISSIONS) == warehouse.folders(ADMISSIONS)


def test_extract_ingestion_creates_admissions_and_patients_idempotently(
    spark, source, target
):
    base_line = {
        "ds_fonte": model.HOSPITAL_SOURCE,
        "co_municipio": "001",
        "dt_internacao": "20240229",
        "vl_total": "1.234,50",
        "nu_dias_permanencia": "2",
    }
    lines = [
        base_line | {"nu_idade": "7", "ds_sexo": "feminino"},
        base_line,
        base_line | {"vl_total": " n/a"},
    ]
    source_dir = source(
        **BASE_DIMENSION_ROWS, patients=[{"id_paciente": 10}], extract=lines
    )
    for _ in range(2):
        extracts.ingest_admissions(spark, source_dir, target)
        warehouse = Warehouse(spark, target)
        stored_df = warehouse.admissions.join(warehouse.patients, "id_paciente", "left")
        columns = [
            "id_internacao",
            "id_paciente",
            "ds_sexo",
            "nu_dias_uti",
            "vl_total_internacao",
        ]
        cost = Decimal("1234.50")
        assert collect_sorted_rows(stored_df.select(columns)) == [
            (1, 11, "F", 0, cost),
            (2, None, None, 0, cost),
        ]
        rejected_df = warehouse.read(extracts.REJECTED_LINES)[
            "id_linha", "vl_total", "reject_reason"
        ]
        assert collect_sorted_rows(rejected_df) == [(3, " n/a", "cost")]


def test_stale_or_duplicate_delivery_does_not_overwrite_latest(spark, source, target):
    def make_delivery(file_name: str, received_date: str, *line_ids: int) -> list[dict]:
        return [
            {
                "id_linha": line_id,
                "ds_arquivo": file_name,
                "dt_recebimento": received_date,
            }
            for line_id in line_ids
        ]

    original = make_delivery("a", "2021-01-01", 1, 2)
    other_file = make_delivery("b", "2021-01-01", 3)
    reissued = make_delivery("a", "2022-01-01", 4)
    stale = make_delivery("a", "2020-01-01", 5)
    for lines in (original + other_file + reissued, stale + reissued):
        history_df = extracts.reload_reissued_files(
            spark, source(extract=lines), target
        )
        landing_df = Warehouse(spark, target).read(extracts.LANDING_TABLE)
        assert collect_sorted_rows(landing_df["ds_arquivo", "id_linha"]) == [
            ("a", 4),
            ("b", 3),
        ]
    assert collect_sorted_rows(history_df["deliveries", "replaced_lines"]) == [
        (1, 0),
        (3, 3),
    ]


def test_indicator_upsert_is_idempotent_and_updates_sanitation_band(
    spark, source, target
):
    base_indicator = {
        "co_municipio": "1",
        "ds_periodo": "2020",
        "ds_variavel": "esgoto_tratado",
    }
    source_dir = source(
        **BASE_DIMENSION_ROWS,
        snapshots=[
            {
                "nu_perc_esgoto_tratado": 10,
                "id_nivel_saneamento": 1,
                "nu_populacao": 500,
            }
        ],
        figures=[
            base_indicator | {"ds_valor": "60,0"},
            base_indicator | {"ds_valor": "..."},
        ],
    )
    for expected_action in ("updated", "unchanged"):
        assert (
            indicators.upsert_indicators(spark, source_dir, target).first().action
            == expected_action
        )
        warehouse = Warehouse(spark, target)
        columns = [
            "id_indicador",
            "nu_perc_esgoto_tratado",
            "id_nivel_saneamento",
            "nu_populacao",
        ]
        assert collect_sorted_rows(warehouse.snapshots.select(columns)) == [
            (1, 60, 2, 500)
        ]
        rejected_df = warehouse.read(indicators.REJECTED_FIGURES)
        assert collect_sorted_rows(rejected_df["ds_valor", "reject_reason"]) == [
            ("...", "value")
        ]


def test_csv_ingestion_matches_parquet(spark, messy, tmp_path):
    table_name = model.DISEASES.name
    diseases_table = pyarrow.parquet.read_table(Path(messy) / f"{table_name}.parquet")
    pyarrow.csv.write_csv(
        diseases_table,
        tmp_path / f"{table_name}.csv",
        pyarrow.csv.WriteOptions(delimiter=";"),
    )
    assert_same_rows(
        ingest_icd(spark, str(tmp_path)),
        run_sql(load_sql_definition(ingest_icd), messy),
    )


def test_build_is_atomic_and_idempotent_with_valid_foreign_keys(spark, messy, target):
    def collect_tables() -> dict[str, list[tuple]]:
        warehouse = Warehouse(spark, target)
        return {
            name: collect_sorted_rows(warehouse.read(name))
            for name in warehouse.table_names
        }

    with stop_at_load(nth=1):
        build_warehouse(spark, messy, target)
    assert collect_tables() == {}
    build_warehouse(spark, messy, target)
    built_tables = collect_tables()
    build_warehouse(spark, messy, target)
    assert collect_tables() == built_tables

    session = spark.newSession()
    register_views(Warehouse(session, target))
    joined_count_df = session.sql(
        """SELECT count(*) FROM fato_internacoes a
           JOIN dim_municipio USING (id_municipio) JOIN dim_estado USING (id_estado)
           JOIN dim_regiao_geografica USING (id_regiao)
           JOIN dim_tempo ON id_tempo = id_tempo_internacao AND dt_referencia = dt_internacao
           LEFT JOIN dim_procedimento p USING (id_procedimento)
           LEFT JOIN dim_tipo_leito b USING (id_tipo_leito)
           WHERE p.co_procedimento <=> a.co_procedimento AND b.co_tipo_leito <=> a.co_tipo_leito"""
    )
    assert joined_count_df.first()[0] == len(built_tables[ADMISSIONS]) > 0


def test_built_warehouse_cascades_rejections_and_supports_merges_and_reports(
    spark, source, target
):
    chronic_death = {
        "id_cid10_categoria": CHRONIC,
        "id_desfecho": DIED,
        "fl_obito": True,
    }
    source_dir = source(
        **BASE_DIMENSION_ROWS
        | {"municipalities": [{"ds_municipio": "Açaí "}, {"nu_area_km2": 0}]},
        facilities=[{"id_municipio": 2}],
        snapshots=[{"id_nivel_saneamento": 1}],
        admissions=[
            chronic_death | {"co_procedimento": "B"},
            chronic_death | {"id_estabelecimento": 1},
        ],
        events=[
            make_insert_event(
                **chronic_death, co_procedimento="A", dt_internacao="2019-12-30"
            ),
            update(1, co_procedimento="C", dt_alta="2020-01-03"),
        ],
    )
    build_warehouse(spark, source_dir, target)
    warehouse = Warehouse(spark, target)
    for table, rule in [
        (model.MUNICIPALITIES, "check:nu_area_km2"),
        (model.FACILITIES, "link:id_municipio"),
        (model.ADMISSIONS, "link:id_estabelecimento"),
    ]:
        assert collect_sorted_rows(
            warehouse.read(quarantine_table_name(table)).select(BROKEN_RULES)
        ) == [([rule],)]
    assert (
        warehouse.read(model.MUNICIPALITIES.name).first().ds_municipio_upper == "AÇAÍ"
    )

    merge_admission_changes(spark, source_dir, target)
    build_calendar(spark, target, target)
    warehouse = Warehouse(spark, target)
    procedures_df = warehouse.read(snowflake.PROCEDURES)[
        "id_procedimento", "co_procedimento"
    ]
    calendar_df = warehouse.read(snowflake.CALENDAR)["id_tempo", "dt_referencia"]
    stored_df = warehouse.read(ADMISSIONS)
    assert collect_sorted_rows(procedures_df) == [(1, "B"), (2, "A"), (3, "C")]
    assert collect_sorted_rows(stored_df["id_procedimento", "co_procedimento"]) == [
        (2, "A"),
        (3, "C"),
    ]
    assert collect_sorted_rows(stored_df.select("id_internacao")) == [(1,), (3,)]
    assert len(collect_sorted_rows(calendar_df)) == 5
    assert set(
        collect_sorted_rows(stored_df["id_tempo_internacao", "dt_internacao"])
    ) < set(collect_sorted_rows(calendar_df))
    assert collect_sorted_rows(stored_df["id_tempo_alta", "dt_alta"].dropna()) == [
        (3, date(2020, 1, 3))
    ]
    assert collect_sorted_rows(chronic_deaths_by_sanitation(spark, target)) == [
        ("Açaí", "baixo", 2)
    ]
