"""Tests for warehouse maintenance: reruns, late-arriving rows, dimension changes and archiving."""

from datetime import date

import pytest

from sanimart import model
from sanimart.definitions import load_sql_definition
from sanimart.loading import admissions, events, extracts, indicators
from sanimart.loading.archive import archive_old_admissions
from sanimart.loading.build import build_warehouse
from sanimart.loading.cycle import FOREIGN_KEY_VIOLATIONS, warehouse_load_cycle
from sanimart.loading.dates import build_calendar
from sanimart.loading.dimensions import REJECTED_DIMENSION_CHANGES, upsert_dimensions
from sanimart.loading.facts import compact_table, merge_corrections
from sanimart.loading.inserts import insert_rows
from sanimart.loading.keys import archive_table_name
from sanimart.loading.validation import BROKEN_RULES
from sanimart.plans.geography import MUNICIPALITY_CODE_COLUMNS
from sanimart.quality.constraints import check_foreign_keys
from sanimart.reports.mortality import (
    chronic_deaths_by_sanitation,
    refresh_mortality_report,
)
from sanimart.reports.views import named_views
from sanimart.sources import snowflake
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import Warehouse, open_warehouse
from sanimart.streaming.totals import stream_chronic_mortality, stream_load_control
from tests.datasets import CHRONIC, DIED, BASE_DIMENSION_ROWS, make_insert_event, update
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    stop_at_load,
)

DEATH_ADMISSION = {"id_cid10_categoria": CHRONIC, "fl_obito": True}
SANITATION_LEVEL_ROWS = [{"id_nivel_saneamento": 1}]


@pytest.mark.parametrize(
    ("job", "nth"),
    [
        (admissions.validated_load, 2),
        (admissions.update_admissions, 3),
        (admissions.retry_rejected_admissions, 5),
        (extracts.reload_reissued_files, 2),
        (archive_old_admissions, 2),
    ],
)
def test_rerun_after_interruption_returns_complete_result(
    spark, data_dir, target, job, nth
):
    source_dir = str(data_dir / "sf0.001")
    with stop_at_load(nth):
        job(spark, source_dir, target)
    assert_same_rows(
        job(spark, source_dir, target), run_sql(load_sql_definition(job), source_dir)
    )


def test_batch_validation_results_stay_consistent_with_late_rows(spark, source, target):
    def make_event(event_id: int, batch_id: int, cost: int = 10) -> dict:
        return make_insert_event(
            id_evento=event_id, id_lote=batch_id, vl_total_internacao=cost
        )

    initial_dir = source(
        **BASE_DIMENSION_ROWS,
        events=[
            make_event(1, 1),
            make_event(2, 1),
            make_event(3, 2),
            make_event(4, 3, cost=-1),
        ],
    )
    admissions.validated_load(spark, initial_dir, target)
    late_dir = source(
        events=[
            make_event(2, 1),
            make_event(5, 1, cost=-1),
            make_event(6, 2),
            make_event(7, 3),
        ]
    )
    assert collect_sorted_rows(admissions.validated_load(spark, late_dir, target)) == [
        (1, 3, 1, 5, True, 2, 20),
        (2, 2, 0, None, True, 1, 10),
        (3, 2, 1, 4, False, 0, 0),
    ]
    warehouse = Warehouse(spark, target)
    assert warehouse.admissions.count() == 3
    assert collect_sorted_rows(
        warehouse.read(admissions.BATCH_VIOLATIONS)["id_evento", BROKEN_RULES]
    ) == [
        (4, ["check:vl_total_internacao"]),
        (5, ["check:vl_total_internacao", "late:id_lote"]),
        (6, ["late:id_lote"]),
    ]


def test_retry_loads_rejected_inserts_once_when_patient_arrives(spark, source, target):
    insert_events = [
        make_insert_event(id_paciente=1),
        make_insert_event(),
        make_insert_event(id_paciente=1, nu_dias_uti=-1),
    ]
    source_dir = source(
        **BASE_DIMENSION_ROWS,
        patients=[{"dt_criacao": "2025-01-01"}],
        events=insert_events,
    )
    for _ in range(2):
        assert collect_sorted_rows(
            admissions.retry_rejected_admissions(spark, source_dir, target)
        ) == [
            (1, "loaded_on_retry", "id_paciente", None, 2),
            (2, "loaded", None, None, 1),
            (3, "refused", "id_paciente,nu_dias_uti", "nu_dias_uti", None),
        ]
        warehouse = Warehouse(spark, target)
        assert warehouse.admissions.count() == 2
        assert collect_sorted_rows(
            warehouse.read(events.REJECTED_EVENTS).select("id_evento")
        ) == [(3,)]


def test_table_writers_share_surrogate_key_sequence(spark, source, target):
    def create_indicator_source(*years: int) -> str:
        indicator = {"co_municipio": "1", "ds_variavel": "idhm", "ds_valor": "0,5"}
        return source(
            **BASE_DIMENSION_ROWS,
            figures=[indicator | {"ds_periodo": str(year)} for year in years],
        )

    def insert_and_collect_keys(year: int) -> list[int]:
        warehouse = open_warehouse(
            spark, target, SourceFolder(spark, create_indicator_source())
        )
        snapshot_df = create_df(
            spark, "id_municipio int, dt_referencia date", [(1, date(year, 1, 1))]
        )
        insert_rows(warehouse, model.SNAPSHOTS, snapshot_df)
        return [row[0] for row in collect_sorted_rows(warehouse.snapshots)]

    assert insert_and_collect_keys(2001) == [1]
    indicators.upsert_indicators(spark, create_indicator_source(2002), target)
    assert insert_and_collect_keys(2003) == [1, 2, 3]
    indicators.ingest_indicators(
        spark, create_indicator_source(2004, 2005, 2006, 2007), target
    )
    assert insert_and_collect_keys(2008) == [1, 2, 3, 4, 5]


def test_indicator_upsert_does_not_require_sanitation_level_table(
    spark, messy, tmp_path
):
    for table in (model.INDICATOR_EXTRACT, model.SNAPSHOTS, model.MUNICIPALITIES):
        (tmp_path / f"{table.name}.parquet").symlink_to(f"{messy}/{table.name}.parquet")
    expected = run_sql(load_sql_definition(indicators.upsert_indicators), messy)
    assert_same_rows(indicators.upsert_indicators(spark, str(tmp_path)), expected)


def test_rebuilding_unreferenced_calendar_restarts_keys_at_one(spark, source, target):
    for day in ("2020-01-03", "2020-01-01"):
        calendar_df = build_calendar(
            spark, source(admissions=[{"dt_internacao": day}]), target
        )
    assert [row[:2] for row in collect_sorted_rows(calendar_df)] == [
        (n, date(2020, 1, n)) for n in (1, 2, 3)
    ]


def test_report_refresh_includes_out_of_order_keys_and_corrected_death_flags(
    spark, source, target
):
    initial_admissions = [DEATH_ADMISSION | {"id_internacao": 10}]
    refresh_mortality_report(
        spark,
        source(
            **BASE_DIMENSION_ROWS,
            admissions=initial_admissions,
            snapshots=SANITATION_LEVEL_ROWS,
        ),
        target,
    )
    unflagged_death = DEATH_ADMISSION | {"fl_obito": False, "id_desfecho": DIED}
    source_dir = source(
        **BASE_DIMENSION_ROWS,
        admissions=[*initial_admissions, DEATH_ADMISSION, unflagged_death],
        snapshots=SANITATION_LEVEL_ROWS,
    )
    assert refresh_mortality_report(spark, source_dir, target).first().total_obitos == 2
    admissions.sync_death_flag(spark, source_dir, target)
    refreshed_df = refresh_mortality_report(spark, target, target).drop(
        "total_before", "added"
    )
    assert collect_sorted_rows(refreshed_df) == collect_sorted_rows(
        chronic_deaths_by_sanitation(spark, target)
    )
    assert refreshed_df.first().total_obitos == 3


def test_reissued_file_rewrites_only_its_partition(spark, source, target):
    extract_rows = [
        {"ds_arquivo": f"file {n}", "dt_recebimento": "2021-01-01"} for n in range(40)
    ]
    extracts.reload_reissued_files(spark, source(extract=extract_rows), target)
    partitions_before = set(Warehouse(spark, target).folders(extracts.LANDING_TABLE))
    reissued_row = {
        "id_linha": 99,
        "ds_arquivo": "file 0",
        "dt_recebimento": "2021-02-01",
    }
    extracts.reload_reissued_files(spark, source(extract=[reissued_row]), target)
    assert len(partitions_before) > 10
    assert (
        len(
            partitions_before
            - set(Warehouse(spark, target).folders(extracts.LANDING_TABLE))
        )
        == 1
    )


def test_corrections_merge_after_compaction(spark, source, target):
    source_dir = source(
        **BASE_DIMENSION_ROWS, admissions=[{}, {}], events=[update(2, co_aih="a")]
    )
    source_tables = SourceFolder(spark, source_dir)
    warehouse = open_warehouse(spark, target, source_tables)
    events.apply_updates(warehouse, source_tables.events)
    compact_table(warehouse, model.ADMISSIONS.name)
    merge_corrections(warehouse)
    assert collect_sorted_rows(warehouse.admissions["id_internacao", "co_aih"]) == [
        (1, None),
        (2, "a"),
    ]


def test_built_warehouse_supports_foreign_key_checks_views_and_streaming_totals(
    spark, source, target
):
    session = spark.newSession()
    load_metadata = {"dt_carga_etl": "2020-02-01"}
    change_events = [
        make_insert_event(
            **DEATH_ADMISSION, co_procedimento="A", vl_total_internacao=5
        ),
        update(2, co_aih="a"),
    ]
    existing_admissions = [DEATH_ADMISSION | load_metadata, {"id_paciente": 9}]
    source_dir = source(
        **BASE_DIMENSION_ROWS,
        admissions=existing_admissions,
        snapshots=SANITATION_LEVEL_ROWS,
        events=change_events,
    )
    with stop_at_load(nth=2):
        warehouse_load_cycle(session, source_dir, target)
    monthly_totals = collect_sorted_rows(
        warehouse_load_cycle(session, source_dir, target)
    )
    assert monthly_totals == [("2020-02", 1, 0, 0, 0, 1), ("2026-01", 1, 1, 0, 0, 5)]
    assert session.table(FOREIGN_KEY_VIOLATIONS).isEmpty()
    assert collect_sorted_rows(session.table("vw_controle_carga_mensal")) == [
        row[:2] for row in monthly_totals
    ]
    assert {row.total for row in named_views(session, target, target).collect()} == {2}
    assert [
        row[:2]
        for row in collect_sorted_rows(stream_load_control(session, target, target))
    ] == [row[:2] for row in monthly_totals]

    def apply_event_and_get_totals(handler, event: dict) -> tuple:
        handler(
            Warehouse(session, target),
            SourceFolder(session, source(events=[event])).events,
        )
        totals = stream_chronic_mortality(session, target, target, batches=1).first()
        return totals.admissions, totals.deaths

    assert (
        stream_chronic_mortality(session, target, target, batches=1).first().deaths == 2
    )
    assert apply_event_and_get_totals(
        events.register_inserts, make_insert_event(id_evento=3, **DEATH_ADMISSION)
    ) == (3, 3)
    assert apply_event_and_get_totals(
        events.apply_updates, update(1, id_evento=4, fl_obito=False)
    ) == (3, 2)

    with Warehouse(session, target).load() as txn:
        txn.replace(snowflake.PROCEDURES, txn.read(snowflake.PROCEDURES).limit(0))
    orphan_rows = collect_sorted_rows(check_foreign_keys(session, target))
    assert orphan_rows == [("fato_internacoes", 3, "id_procedimento", 1)]


@pytest.mark.parametrize("built", [False, True])
def test_dimension_upsert_applies_valid_changes_idempotently(
    spark, source, target, built
):
    def make_population_row(municipality_code: int, year: int, value: str) -> dict:
        indicator = {
            "ds_variavel": "Populacao",
            "ds_periodo": str(year),
            "ds_valor": value,
        }
        return indicator | {"co_municipio": str(municipality_code)}

    disease_group = {
        "tp_nivel": model.GROUP,
        "co_cid_inicio": "a00",
        "co_cid_fim": "A09",
    }
    source_dir = source(
        municipalities=[
            {"ds_municipio": "Açaí", "nu_area_km2": 4},
            {"nu_populacao": 7},
        ],
        diseases=[disease_group, {"tp_nivel": model.CATEGORY, "co_cid": "a09 "}],
        outcomes=[{"fl_alta": True}, {"fl_alta": True, "fl_obito": True}],
        figures=[
            make_population_row(1, 2021, "1.000"),
            make_population_row(1, 2020, "5"),
            make_population_row(1, 2022, "X"),
        ]
        + [make_population_row(2, 2020, "0")],
        extract=[{"co_cid": code} for code in ("Z991", " a01.1", "A09", "9", " ")],
    )
    if built:
        build_warehouse(spark, source_dir, target)
    assert collect_sorted_rows(
        upsert_dimensions(spark, source_dir, target).drop("table_name")
    ) == [
        ("1", "updated", None, None, None, None),
        ("1", "updated", 1000, 250.0, None, None),
        *[("2", "rejected", None, None, None, None)] * 2,
        ("9", "rejected", None, None, None, None),
        ("A01", "inserted", None, None, 3, 1),
        ("Z99", "inserted", None, None, 4, None),
    ]
    rerun_df = upsert_dimensions(spark, source_dir, target)
    assert {row.action for row in rerun_df.collect()} == {"unchanged", "rejected"}

    warehouse = Warehouse(spark, target)
    assert (
        warehouse.read(REJECTED_DIMENSION_CHANGES).count() == 3
        and warehouse.diseases.count() == 4
    )
    assert collect_sorted_rows(
        warehouse.outcomes["id_desfecho", "fl_transferencia"]
    ) == [(1, False), (2, None)]
    original_df = warehouse.municipalities.filter("id_municipio = 1")
    copy_df = original_df.withColumns(
        {column: original_df[column] + 50 for column in MUNICIPALITY_CODE_COLUMNS}
    )
    insert_rows(warehouse, model.MUNICIPALITIES, copy_df)
    municipalities_df = warehouse.read(model.MUNICIPALITIES.name)
    actual_df = municipalities_df[
        "id_municipio", "ds_municipio_upper", "nu_populacao", "nu_densidade_demo"
    ]
    assert collect_sorted_rows(actual_df) == [
        (1, "AÇAÍ", 1000, 250.0),
        (2, "X", 7, None),
        (3, "AÇAÍ", 1000, 250.0),
    ]


def test_archiving_preserves_referential_integrity_and_prevents_key_reuse(
    spark, source, target
):
    stays = [
        ("2025-01-01", None),
        ("2021-01-01", 1),
        ("2020-12-31", 1),
        ("2019-01-01", 2),
    ]
    existing_admissions = [
        {"dt_internacao": day, "id_paciente": patient_id} for day, patient_id in stays
    ]
    source_dir = source(
        **BASE_DIMENSION_ROWS,
        admissions=existing_admissions,
        patients=[{}] * 3,
        events=[make_insert_event()],
    )
    for _ in range(2):
        row_locations = collect_sorted_rows(
            archive_old_admissions(spark, source_dir, target)
        )
        assert [row[2:] for row in row_locations[:3]] == [
            (True, True),
            (False, True),
            (True, False),
        ]
        assert [row[2:] for row in row_locations[3:]] == [(True, False)] * 2 + [
            (False, True)
        ] * 2
    archived_df = Warehouse(spark, target).read(archive_table_name(model.ADMISSIONS))
    assert_same_rows(
        archived_df,
        SourceFolder(spark, source_dir).admissions.filter("id_internacao > 2"),
    )
    assert (
        admissions.register_admissions(spark, source_dir, target).first().id_internacao
        == 5
    )
