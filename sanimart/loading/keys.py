"""Generates consecutive, deterministic surrogate keys above the highest key in use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sanimart.loading.validation import quarantine_table_name
from sanimart.model import ADMISSIONS, DISEASES, Table
from sanimart.operators.numbering import highest_key, number_rows
from sanimart.operators.reshaping import union_all
from sanimart.sources.snowflake import DISEASE_COLUMNS, DISEASE_TABLES
from sanimart.sources.store import Load, key_counter_name
from sanimart.sources.tables import SourceFolder


def with_surrogate_keys(
    load: Load, rows: DataFrame, order_by: Sequence[str], *tables: Table
) -> DataFrame:
    """Add each table's next surrogate keys to the rows. All loads allocate their keys here."""
    numbered, row_count = number_rows(rows, order_by, "_position")
    for table in tables:
        offset = last_key(load, table)
        numbered = numbered.withColumn(table.key, col("_position") + offset)
        load.record(key_counter_name(table.name), offset + row_count)
    return numbered.drop("_position")


def last_key(load: Load, table: Table, known_key: int | None = None) -> int:
    """Return the highest key in use, recording it after the first lookup to avoid further scans.

    Rejected and archived rows keep their keys because they may be restored. `known_key` is any key
    that is in use; Parquet predicate pushdown can then skip the rows below it.
    """
    counter_name = key_counter_name(table.name)
    if load.progress(counter_name) is None:
        keys = get_used_keys(load, table)
        if known_key is not None:
            keys = keys.filter(col(table.key) >= known_key)
        load.record(counter_name, highest_key(keys, table.key) if keys else 0)
    return load.progress(counter_name)


def get_used_keys(load: Load, table: Table) -> DataFrame | None:
    """Return the keys of live, rejected and archived rows, or None if none of those tables exist."""
    key_columns = dict.fromkeys(
        (table.name, quarantine_table_name(table), archive_table_name(table)), table.key
    )
    if table is DISEASES:
        for level, name in DISEASE_TABLES.items():
            key_columns[name] = DISEASE_COLUMNS[level][table.key]
    key_dfs = [
        load.read(name).select(col(column).alias(table.key))
        for name, column in key_columns.items()
        if load.has(name)
    ]
    return union_all(key_dfs) if key_dfs else None


def archive_table_name(table: Table) -> str:
    """Return the name of the table that stores rows archived from `table`."""
    return f"archived_{table.name}"


def assign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the admission key each extract line would get, numbered by file, delivery and line."""
    tables = SourceFolder(spark, source)
    order_by = ["ds_arquivo", "dt_recebimento", "id_linha"]
    max_key = highest_key(tables.admissions, ADMISSIONS.key)
    numbered = number_rows(
        tables.extract.select(order_by), order_by, ADMISSIONS.key, after=max_key
    )
    return numbered.rows.select("id_linha", ADMISSIONS.key)
