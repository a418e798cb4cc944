"""Writes new and corrected rows to warehouse tables. Admissions are partitioned by year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from sanimart.loading.code_lists import LOOKUP_TABLES, with_lookup_keys
from sanimart.loading.dates import (
    DATE_KEYS,
    get_date_range,
    extend_calendar,
    with_calendar_keys,
)
from sanimart.loading.keys import get_used_keys
from sanimart.loading.patients import with_age_band
from sanimart.model import ADMISSIONS, PATIENTS, Table
from sanimart.operators.joins import without
from sanimart.plans.measures import admission_year
from sanimart.sources import snowflake
from sanimart.sources.scratch import discarding_scratch, materialize
from sanimart.sources.store import Load, key_counter_name
from sanimart.sources.warehouse import PENDING_CORRECTIONS, Warehouse

CORRECTIONS_MERGED = "corrections_folded"
STALE_PARTITIONS = "folders_with_corrected_admissions"


def summarize_codes_and_dates(admissions: DataFrame) -> DataFrame:
    """Aggregate admissions to their distinct code combinations and date ranges in one pass."""
    return materialize(
        admissions.groupBy(*(lookup.code for lookup in LOOKUP_TABLES)).agg(
            F.min(least("dt_internacao", "dt_alta")).alias("dt_internacao"),
            F.max(greatest("dt_internacao", "dt_alta")).alias("dt_alta"),
        )
    )


def to_storage_layout(load: Load, table: Table, rows: DataFrame) -> DataFrame:
    """Convert a table's new rows to the warehouse's storage layout.

    In the 18-table layout, this adds foreign keys to the derived dimensions and extends those
    dimensions as needed.
    """
    if not load.has(snowflake.AGE_BANDS):
        return rows
    if table.name not in DATE_KEYS:
        return with_age_band(rows) if table is PATIENTS else rows
    dimension_source = rows
    if table is ADMISSIONS:
        dimension_source = summarize_codes_and_dates(rows)
        rows = with_lookup_keys(load, rows, dimension_source)
    extend_calendar(load, get_date_range([(table, dimension_source)]))
    return with_calendar_keys(load, table, rows)


def append_admissions(load: Load, rows: DataFrame) -> None:
    admissions = to_storage_layout(load, ADMISSIONS, rows.select(ADMISSIONS.columns))
    load.append(ADMISSIONS.name, admissions, admission_year())


@discarding_scratch()
def add_missing_rows(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Append rows with preassigned keys, skipping keys already stored, rejected or archived."""
    with warehouse.load() as load:
        missing = materialize(without(rows, get_used_keys(load, table)))
        if not missing.isEmpty():
            partition = admission_year() if table is ADMISSIONS else None
            load.append(table.name, to_storage_layout(load, table, missing), partition)
            load.record(key_counter_name(table.name), None)


def stage_corrections(load: Load, corrected: DataFrame, partitions: list[str]) -> None:
    """Upsert corrections for merge-on-read, marking `partitions` stale without rewriting them."""
    load.upsert(
        PENDING_CORRECTIONS,
        to_storage_layout(load, ADMISSIONS, corrected),
        [ADMISSIONS.key],
    )
    load.record(
        STALE_PARTITIONS,
        sorted({*(load.progress(STALE_PARTITIONS) or ()), *partitions}),
    )


def merge_corrections(warehouse: Warehouse) -> None:
    """Merge pending corrections into their year partitions, so each admission is stored once.

    Readers see the same rows as before, without the cost of the merge-on-read join.
    """
    if not warehouse.has(PENDING_CORRECTIONS):
        return
    corrected = warehouse.read(PENDING_CORRECTIONS)
    table_name = ADMISSIONS.name
    keys = corrected.select(ADMISSIONS.key)
    year = admission_year()
    stale_partitions = warehouse.progress(STALE_PARTITIONS)
    with warehouse.load() as load:
        if stale_partitions is not None and set(stale_partitions) <= set(
            warehouse.folders(table_name)
        ):
            load.rewrite_folders(
                table_name, stale_partitions, lambda rows: without(rows, keys), year
            )
        else:
            # The table was compacted after the corrections were staged, so find the rows by key.
            load.drop_rows(table_name, keys, year)
        load.append(table_name, corrected, year)
        load.drop(PENDING_CORRECTIONS)
        load.record(STALE_PARTITIONS, None)
        load.record(CORRECTIONS_MERGED, True)


def compact_table(warehouse: Warehouse, table_name: str) -> None:
    """Rewrite a table to compact the small files left by many incremental loads."""
    rows = warehouse.read(table_name)
    with warehouse.load() as load:
        if table_name == ADMISSIONS.name:
            load.replace(table_name, rows, admission_year())
        else:
            load.replace(table_name, rows.hint("rebalance"))


def get_possibly_corrected_admissions(warehouse: Warehouse) -> DataFrame:
    """Return the smallest set of admissions guaranteed to include every corrected one."""
    if warehouse.progress(CORRECTIONS_MERGED) or not warehouse.has(PENDING_CORRECTIONS):
        return warehouse.admissions
    return warehouse.read(PENDING_CORRECTIONS).select(ADMISSIONS.columns)
