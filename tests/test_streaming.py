"""Tests for streaming jobs with restarts, late-arriving files and redelivered events."""

import os
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from sanimart import model
from sanimart.definitions import load_sql_definition
from sanimart.loading.admissions import register_admissions
from sanimart.loading.facts import merge_corrections
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import Warehouse, open_warehouse
from sanimart.streaming.admissions import (
    DUPLICATE_WARNINGS,
    DuplicateAuthorisationTracker,
    stream_admission_updates,
    stream_admissions,
    stream_repeated_aih,
)
from sanimart.streaming.feeds import SHUFFLE_PARTITIONS_SETTING
from sanimart.streaming.totals import (
    stream_chronic_mortality,
    stream_latest_coverage,
    stream_load_control,
    stream_notifiable_windows,
)
from tests.datasets import (
    DIED,
    BASE_DIMENSION_ROWS,
    build_arrow_table,
    make_insert_event,
    update,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    create_isolated_session,
    stop_at_load,
)


def write_feed_file(source_dir: Path, table: model.Table, rows: list[dict]) -> Path:
    """Write the rows to a new Parquet file in the table's feed directory and return its path."""
    feed_dir = source_dir / f"{table.name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    file_path = feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(build_arrow_table(table, rows), file_path)
    return file_path


def test_streamed_inserts_match_batch_load_after_restart(spark, messy, target):
    with stop_at_load(nth=4):
        stream_admissions(spark, messy, target, batches=2)
    rows_before_restart = collect_sorted_rows(Warehouse(spark, target).admissions)

    actual = stream_admissions(spark, messy, target, batches=2).toArrow()
    expected = run_sql(load_sql_definition(register_admissions), messy)
    key = model.ADMISSIONS.key
    assert_same_rows(actual.drop_columns(key), expected.drop_columns(key))
    assert_same_rows(actual.select([key]), expected.select([key]))
    assert set(rows_before_restart) < set(
        collect_sorted_rows(Warehouse(spark, target).admissions)
    )


def test_replaying_committed_batch_is_idempotent(spark, messy, target):
    with stop_at_load(nth=3, after_publishing=True):
        stream_notifiable_windows(spark, messy, target)
    expected = run_sql(load_sql_definition(stream_notifiable_windows), messy)
    assert_same_rows(stream_notifiable_windows(spark, messy, target), expected)


def test_state_store_partitions_are_capped_and_session_conf_is_unchanged(
    spark, messy, target
):
    session = create_isolated_session(spark, {SHUFFLE_PARTITIONS_SETTING: "5000"})
    stream_load_control(session, messy, target, batches=1)
    state_partition_dirs = list(Path(target).glob("_streams/*/state/0/[0-9]*"))
    assert 0 < len(state_partition_dirs) <= spark.sparkContext.defaultParallelism
    assert session.conf.get(SHUFFLE_PARTITIONS_SETTING) == "5000"


def test_rerun_ingests_new_files_regardless_of_modification_time(
    spark, tmp_path, target
):
    def stream_monthly_counts() -> list[tuple]:
        return collect_sorted_rows(
            stream_load_control(spark, str(tmp_path), target).drop("last_loaded_at")
        )

    (tmp_path / f"{model.ADMISSIONS.name}.parquet").mkdir()
    assert stream_monthly_counts() == []
    write_feed_file(
        tmp_path, model.ADMISSIONS, [{"dt_carga_etl": "2025-01-31T23:59:59"}, {}]
    )
    assert stream_monthly_counts() == [(None, 1), ("2025-01", 1)]
    backdated_file = write_feed_file(
        tmp_path, model.ADMISSIONS, [{"dt_carga_etl": "2025-01-01"}]
    )
    old_mtime = datetime(2020, 1, 1).timestamp()
    os.utime(backdated_file, (old_mtime, old_mtime))
    assert stream_monthly_counts() == [(None, 1), ("2025-01", 2)]


def test_late_update_is_applied_in_event_order(spark, source, tmp_path, target):
    source_dir = source(
        **BASE_DIMENSION_ROWS, admissions=[{"id_desfecho": DIED, "fl_obito": False}]
    )
    open_warehouse(spark, target, SourceFolder(spark, source_dir))
    newer_event = update(1, id_evento=2, co_aih="newer", ls_nulas=["id_desfecho"])
    older_event = update(1, id_evento=1, co_aih="older", co_tipo_leito="UTI")

    def stream_updates(*events: dict) -> list[tuple]:
        write_feed_file(tmp_path, model.EVENTS, list(events))
        updated_df = stream_admission_updates(spark, str(tmp_path), target)
        columns = ["co_aih", "co_tipo_leito", "fl_obito"]
        assert_same_rows(
            updated_df[columns], Warehouse(spark, target).admissions[columns]
        )
        return collect_sorted_rows(updated_df.select(*columns, "updates_applied"))

    assert stream_updates(newer_event) == [("newer", None, False, 1)]
    merge_corrections(Warehouse(spark, target))
    assert stream_updates(older_event, newer_event) == [("newer", "UTI", True, 2)]


@pytest.mark.parametrize(
    ("job", "table", "stop"),
    [
        (stream_admissions, model.EVENTS, 2),
        (stream_admission_updates, model.EVENTS, 2),
        (stream_repeated_aih, model.EVENTS, 2),
        (stream_latest_coverage, model.INDICATOR_EXTRACT, 2),
        (stream_load_control, model.ADMISSIONS, 2),
        (stream_chronic_mortality, model.ADMISSIONS, 3),
        (stream_notifiable_windows, model.ADMISSIONS, 3),
    ],
)
def test_rows_appended_to_single_file_are_ingested_across_restarts(
    spark, messy, tmp_path, job, table, stop
):
    source_dir = shutil.copytree(messy, tmp_path / "the source")
    target = str(tmp_path / "target")
    file_path = source_dir / f"{table.name}.parquet"
    full_table = pq.read_table(file_path)
    pq.write_table(full_table[: len(full_table) // 2], file_path)
    job(spark, str(source_dir), target, batches=1)
    pq.write_table(full_table, file_path)
    with stop_at_load(stop):
        job(spark, str(source_dir), target, batches=1)

    actual = job(spark, str(source_dir), target, batches=1).toArrow()
    if job is stream_admissions:
        key = model.ADMISSIONS.key
        expected = run_sql(load_sql_definition(register_admissions), messy)
        assert_same_rows(actual.drop_columns(key), expected.drop_columns(key))
    else:
        assert_same_rows(actual, run_sql(load_sql_definition(job), messy))


def test_new_csv_files_are_staged_once_and_read_in_bounded_batches(
    spark, tmp_path, target
):
    feed_dir = tmp_path / "the source" / f"{model.ADMISSIONS.name}.csv"
    feed_dir.mkdir(parents=True)
    rows = build_arrow_table(model.ADMISSIONS, [{}] * 5)
    options = pyarrow.csv.WriteOptions(delimiter=";")
    for start, end in ((0, 3), (3, 5)):
        pyarrow.csv.write_csv(rows[start:end], feed_dir / f"from {start}.csv", options)
        counts_df = stream_load_control(
            spark, str(feed_dir.parent), target, batches=1, batch_bytes=1
        )
        assert counts_df.first().registros_processados == end
    assert Warehouse(spark, target).read("live_load_control_inbox").count() == 5
    assert len(list(Path(target).glob("_streams/*/commits/[0-9]*"))) == 5


def test_duplicate_tracker_scans_admissions_once(spark, source, target):
    source_dir = source(admissions=[{"co_aih": "1"}, {"co_aih": "2 "}])
    warehouse = open_warehouse(spark, target, SourceFolder(spark, source_dir))
    tracker = DuplicateAuthorisationTracker(warehouse.admissions)
    for event_id, aih_number in enumerate(["1", "2"]):
        batch_dir = source(
            events=[make_insert_event(id_evento=event_id, co_aih=aih_number)]
        )
        tracker.warn(warehouse, SourceFolder(spark, batch_dir).events)
        # Corrupt the file so that a second scan would fail.
        Path(source_dir, f"{model.ADMISSIONS.name}.parquet").write_text("unreadable")
    assert collect_sorted_rows(
        warehouse.read(DUPLICATE_WARNINGS)["co_aih", "stored_rows"]
    ) == [("1", 1), ("2", 1)]
