"""Tests for file readers, scratch storage and atomic table commits."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from sanimart.model import FACILITIES
from sanimart.operators.concurrency import run_concurrently
from sanimart.sources.readers import FileLayout, read_file, text_reader, write_text
from sanimart.sources.scratch import discarding_scratch, materialize
from sanimart.sources.store import MANIFESTS_DIR, TableStore
from tests.support import create_df, collect_sorted_rows, create_isolated_session


def test_csv_reader_applies_column_mapping_and_defaults(spark, tmp_path):
    path = tmp_path / "facilities.csv"
    text = 'NOME|extra|id_estabelecimento|CNES\n"São | José"|x|1|77\n""||2|78\n'
    path.write_text(text, encoding="iso-8859-1")
    layout = FileLayout(
        {"ds_estabelecimento": "NOME", "co_cnes": "CNES"}, "|", "ISO-8859-1"
    )
    facilities_df = read_file(spark, str(path), FACILITIES, layout)
    assert facilities_df.dtypes == [
        (field.name, field.type) for field in FACILITIES.fields
    ]
    assert collect_sorted_rows(facilities_df) == [
        (1, None, 77, "São | José", None, None, None, True),
        (2, None, 78, "", None, None, None, True),
    ]


def test_missing_required_column_raises_with_column_name(spark, tmp_path):
    path = tmp_path / "facilities.csv"
    path.write_text("id_estabelecimento;ds_estabelecimento\n1;a\n")
    with pytest.raises(ValueError, match="co_cnes"):
        read_file(spark, str(path), FACILITIES)


def test_single_line_csv_is_split_into_multiple_partitions(spark, tmp_path):
    path = tmp_path / "facilities.csv"
    path.write_text(
        "id_estabelecimento;co_cnes;ds_estabelecimento\n" + "1;2;a\n" * 1000
    )
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": "1000"}
    )
    df = read_file(session, str(path), FACILITIES, FileLayout(single_line=True))
    partition_sizes = dict(df.groupBy(spark_partition_id()).count().collect())
    assert len(partition_sizes) > 1 and sum(partition_sizes.values()) == 1000


def test_csv_round_trip_preserves_values(spark, target):
    # Synthetic edge cases for null handling, quoting and escaping.
    values = [
        None,
        "",
        " ",
        "007",
        '"',
        '""',
        "a;b",
        "\r",
        "a\r\nb",
        "\\",
        '\\"',
        "\\N",
        "é\t",
        "#",
    ]
    df = create_df(
        spark,
        "id int, a string, b string",
        [(n, value, value) for n, value in enumerate(values)],
    )
    write_text(df.withColumn("year", lit(2020)), target, "year")
    reloaded_df = text_reader(spark).schema(df.schema).csv(target, lineSep="\n")
    assert collect_sorted_rows(reloaded_df.drop("year")) == collect_sorted_rows(df)


def test_scratch_uses_checkpoint_dir_and_cleanup_is_scoped_to_context(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    session = create_isolated_session(
        spark, allow_core_confs | {"spark.checkpoint.dir": str(tmp_path)}
    )
    retained_df = materialize(session.range(3))
    with discarding_scratch():
        materialize(session.range(3))
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1
    assert retained_df.count() == 3


@pytest.fixture
def store(spark, target) -> TableStore:
    """Return a store with a `numbers` table of IDs 0 to 5, partitioned by parity."""
    store = TableStore(spark, target)
    with store.load() as txn:
        txn.replace(
            "numbers", spark.range(6).withColumn("note", lit("old")), col("id") % 2
        )
    return store


def test_failed_load_commits_nothing(spark, store, target):
    with pytest.raises(Exception, match="disk full"), store.load() as txn:
        txn.replace("numbers", spark.range(1))
        txn.record("job", 1)
        txn.append("other", spark.range(1).filter(raise_error("disk full").isNull()))
    for reader in (store, TableStore(spark, target)):
        assert (reader.table_names, reader.progress("job")) == (["numbers"], None)
        assert reader.read("numbers").count() == 6


def test_append_is_thread_safe(spark, store):
    with store.load() as txn:
        run_concurrently(
            *(partial(txn.append, "ids", spark.range(n, n + 1)) for n in range(8))
        )
    assert collect_sorted_rows(store.read("ids")) == [(n,) for n in range(8)]


def test_truncated_manifest_is_skipped(spark, store, target):
    (Path(target) / MANIFESTS_DIR / "0000000002.json").write_text('{"tables": {"numb')
    reopened_store = TableStore(spark, target)
    with reopened_store.load() as txn:
        txn.append("numbers", store.read("numbers"))
    assert TableStore(spark, target).read("numbers").count() == 12


def test_conflicting_writer_is_rejected(spark, store, target):
    with TableStore(spark, target).load() as txn:
        txn.record("job", "first")
    with pytest.raises(FileExistsError), store.load() as txn:
        txn.record("job", "second")


def test_upsert_rewrites_only_affected_partitions(spark, store):
    even_dir, odd_dir = store.folders("numbers")
    before_upsert_df = store.read("numbers")
    with store.load() as txn:
        changes_df = create_df(spark, "id long, note string", [(1, "new"), (7, "new")])
        txn.upsert("numbers", changes_df, ["id"], col("id") % 2)
    assert collect_sorted_rows(store.read("numbers")) == [
        (n, "new" if n in (1, 7) else "old") for n in (*range(6), 7)
    ]
    assert even_dir in store.folders("numbers")
    assert store.superseded_folders() == [odd_dir]
    assert collect_sorted_rows(before_upsert_df) == [(n, "old") for n in range(6)]
