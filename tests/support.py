"""Test helpers for running SQL definitions, comparing results and simulating load failures."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from sanimart.definitions import prepend_shared_ctes
from sanimart.model import TABLES
from sanimart.operators.joins import BROADCAST_LIMIT_SETTING
from sanimart.sources.files import HadoopFiles

NO_BROADCAST = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

Result = DataFrame | pa.Table


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a separate session so that the settings do not leak into other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a JVM-backed DataFrame that can be read without Python workers."""
    column_names = [column.split()[0] for column in schema.split(",")]
    table = pa.table(dict(zip(column_names, zip(*rows, strict=True), strict=True)))
    return spark.createDataFrame(table, schema)


def explain_plan(df: DataFrame) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run the SQL in DuckDB, with each table in the source directory registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(
                str(Path(source_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def query(sql: str, source_dir: str) -> pd.DataFrame:
    """Run SQL that may reference the shared CTEs and return a pandas DataFrame."""
    return run_sql(prepend_shared_ctes(sql), source_dir).to_pandas()


def _to_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: Result) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. Float columns are only used as tiebreakers."""
    table = _to_arrow(result)
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_indices = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    got, want = (
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    )
    assert got == want, f"columns {got}, expected {want}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, want in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert got == want or all(
            map(_values_match, got, want)
        ), f"{got}, expected {want}"


@contextmanager
def stop_at_load(nth: int, after_publishing: bool = False) -> Iterator[None]:
    """Inject a failure into the `nth` load after its rows are written; expect the block to raise."""
    load_counter = count(1)
    create_text = HadoopFiles.create_text

    def create_text_or_fail(files: HadoopFiles, path: str, text: str) -> None:
        should_fail = next(load_counter) == nth
        if after_publishing or not should_fail:
            create_text(files, path, text)
        if should_fail:
            raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(HadoopFiles, "create_text", create_text_or_fail)
        yield
