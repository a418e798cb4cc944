"""Tests for table scan counts and edge-case events during merges. All rows are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from sanimart.loading import events, keys
from sanimart.loading.admissions import merge_admission_changes
from sanimart.loading.cycle import warehouse_load_cycle
from sanimart.loading.validation import BROKEN_RULES
from sanimart.sources import snowflake
from sanimart.sources.warehouse import Warehouse
from tests.datasets import BASE_DIMENSION_ROWS, make_insert_event, update
from tests.support import (
    NO_BROADCAST,
    explain_plan,
    collect_sorted_rows,
    create_isolated_session,
)


@pytest.fixture
def scans(monkeypatch) -> list[set[str]]:
    """Record the input files of each scan in the optimized plan of every Parquet write."""
    scanned_files = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        leaves = writer._df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                scanned_files.append(set(leaf.relation().inputFiles()))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return scanned_files


def spy_on(monkeypatch, module, func_name: str) -> list[tuple]:
    """Patch a module's function to record the first argument and result of each call."""
    calls = []
    original_func = getattr(module, func_name)

    def wrapper(first_arg, *args):
        result = original_func(first_arg, *args)
        calls.append((first_arg, result))
        return result

    monkeypatch.setattr(module, func_name, wrapper)
    return calls


def test_load_cycle_reuses_intermediate_results(
    spark, source, target, scans, monkeypatch
):
    validation_calls = spy_on(monkeypatch, events, "judge_new_events")
    max_key_calls = spy_on(monkeypatch, keys, "highest_key")
    codes = {"co_procedimento": "B", "co_tipo_leito": "1"}
    existing_rows = [codes, codes, codes, {"id_internacao": 9, "id_paciente": 7}]
    duplicate_event = update(2, id_evento=1, co_aih="a")
    change_events = [
        duplicate_event,
        duplicate_event,
        make_insert_event(**codes | {"co_procedimento": "A"}),
        update(None),
        update(9),
    ]
    source_dir = source(
        **BASE_DIMENSION_ROWS, admissions=existing_rows, events=change_events
    )
    warehouse_load_cycle(spark.newSession(), source_dir, target)

    warehouse = Warehouse(spark, target)
    admissions_df = warehouse.read("fato_internacoes")[
        "id_internacao", "co_aih", "id_procedimento"
    ]
    assert collect_sorted_rows(admissions_df) == [
        (1, None, 1),
        (2, "a", 1),
        (3, None, 1),
        (10, None, 2),
    ]
    actions = dict(
        collect_sorted_rows(warehouse.read(events.LEDGER)["id_evento", "action"])
    )
    assert actions == {1: "updated", 3: "inserted", 4: "rejected", 5: "rejected"}
    rejected_rows = collect_sorted_rows(
        warehouse.read(events.REJECTED_EVENTS)["id_evento", BROKEN_RULES]
    )
    assert rejected_rows == [
        (4, ["required:id_internacao"]),
        (5, ["link:id_internacao"]),
    ]

    ((_, validated_df),), ((max_key_input_df, _),) = validation_calls, max_key_calls
    # One scan each for inserts, updates, their ledger entries and rejected events.
    assert scans.count(set(validated_df.inputFiles())) == 4
    assert "GreaterThanOrEqual(id_internacao,2)" in explain_plan(max_key_input_df)
    assert len(warehouse.folders(snowflake.BED_TYPES)) == 1


@pytest.mark.parametrize(("stored", "new_key"), [([], 1), ([-5, -3], -2)])
def test_surrogate_key_sequence_continues_when_no_update_matches(
    spark, source, target, stored, new_key
):
    admissions = [{"id_internacao": key} for key in stored]
    source_dir = source(
        **BASE_DIMENSION_ROWS,
        admissions=admissions,
        events=[make_insert_event(), update(new_key, co_aih="a")],
    )
    merge_admission_changes(spark, source_dir, target)
    actual = collect_sorted_rows(
        Warehouse(spark, target).admissions["id_internacao", "co_aih"]
    )
    assert actual == [(key, None) for key in (*stored, new_key)]


def test_increments_share_scans_of_large_tables(spark, source, target, scans):
    first_day, second_day = ({"dt_recebimento": f"2026-01-0{day}"} for day in (1, 2))
    change_events = [
        update(1, id_evento=2, co_aih="newer", **first_day),
        make_insert_event(id_evento=3, id_paciente=1, id_internacao=8, **first_day),
        update(1, id_evento=1, co_aih="older", id_paciente=1, **second_day),
        update(2, id_evento=2, co_aih="taken id", **second_day),
        update(3, id_evento=4, co_aih="new row", **second_day),
        update(None, id_evento=5, **second_day),
        make_insert_event(id_evento=6, id_paciente=7, **second_day),
        update(2, id_evento=7, co_aih="no time", dt_recebimento=None),
    ]
    source_dir = source(
        **BASE_DIMENSION_ROWS, patients=[{}], admissions=[{}, {}], events=change_events
    )
    merge_admission_changes(
        create_isolated_session(spark, NO_BROADCAST), source_dir, target, steps=2
    )

    warehouse = Warehouse(spark, target)
    admissions_df = warehouse.admissions["id_internacao", "co_aih", "id_paciente"]
    assert collect_sorted_rows(admissions_df) == [
        (1, "newer", 1),
        (2, None, None),
        (3, None, 1),
    ]
    assert collect_sorted_rows(
        warehouse.read(events.REJECTED_EVENTS)["id_evento", BROKEN_RULES]
    ) == [
        (4, ["link:id_internacao"]),
        (5, ["required:id_internacao"]),
        (6, ["link:id_paciente"]),
    ]

    def count_scans(table_name: str) -> int:
        return sum(
            any(file.endswith(f"/{table_name}.parquet") for file in files)
            for files in scans
        )

    assert count_scans("dim_paciente") == 1
    # One scan to find the target rows and one to apply their updates.
    assert count_scans("fato_internacoes") == 2
