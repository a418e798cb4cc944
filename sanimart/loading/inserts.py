"""Inserts rows into any warehouse table, enforcing its declared rules like database constraints."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, monotonically_increasing_id

from sanimart.functions.dates import timestamp_ntz_literal
from sanimart.loading.corrections import with_synced_death_flag
from sanimart.loading.facts import append_admissions, to_storage_layout
from sanimart.loading.geography import (
    derived_municipality_columns,
    build_municipality_rows,
    with_hierarchy_keys,
)
from sanimart.loading.keys import with_surrogate_keys
from sanimart.loading.validation import (
    BROKEN_RULES,
    filter_valid_rows,
    validate_rows,
    quarantine_table_name,
    rejected,
)
from sanimart.model import ADMISSIONS, DISEASES, MUNICIPALITIES, Table
from sanimart.operators.joins import lookup_join
from sanimart.plans import rules
from sanimart.sources.readers import with_declared_columns
from sanimart.sources.scratch import discarding_scratch, materialize
from sanimart.sources.snowflake import DISEASE_TABLES, extract_disease_level
from sanimart.sources.store import Load
from sanimart.sources.warehouse import Warehouse


class RuleViolationError(ValueError):
    """Raised when a batch fails validation. `counts` holds the number of violating rows per rule."""

    def __init__(self, table: Table, counts: dict[str, int]):
        super().__init__(
            f"Nothing was inserted into {table.name}; rows per broken rule: {counts}"
        )
        self.counts = counts


@discarding_scratch()
def insert_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame, set_aside: bool = False
) -> None:
    """Append rows, assigning surrogate keys and filling missing columns with defaults.

    If any row violates a rule, nothing is written and `RuleViolationError` is raised. With
    `set_aside`, invalid rows are quarantined in `rejected_<table>` and the rest are loaded. Unlike
    events, these rows have no unique id, so inserts are not idempotent: repeating one creates
    duplicates unless a natural key prevents it. In a built warehouse, a new municipality must
    reference an existing state and health region.
    """
    with warehouse.load() as load:
        validated = materialize(
            _validate_new_rows(
                load, table, _fill_missing_columns(rows, table, load.started_at)
            )
        )
        if set_aside:
            quarantined = rejected(validated).withColumn(
                table.key, lit(None).cast("bigint")
            )
            load.append(quarantine_table_name(table), quarantined)
        else:
            counts = (
                validated.select(explode(BROKEN_RULES).alias("rule"))
                .groupBy("rule")
                .count()
            )
            if violation_counts := dict(counts.collect()):
                raise RuleViolationError(table, violation_counts)

        keyed = with_surrogate_keys(
            load, filter_valid_rows(validated), [table.key], table
        )
        if table is ADMISSIONS:
            append_admissions(load, with_synced_death_flag(keyed, warehouse.outcomes))
        else:
            append_rows(load, table, keyed)


def append_rows(load: Load, table: Table, rows: DataFrame) -> None:
    """Append valid, keyed rows, converting them from the declared schema to the storage layout."""
    if table is DISEASES and load.store.splits(table):
        for level, name in DISEASE_TABLES.items():
            timestamped = extract_disease_level(rows, level).withColumn(
                "dt_criacao", timestamp_ntz_literal(load.started_at)
            )
            load.append(name, timestamped)
    elif load.store.splits(table):
        load.append(table.name, build_municipality_rows(load, rows, load.started_at))
    else:
        derived_columns = (
            derived_municipality_columns() if table is MUNICIPALITIES else {}
        )
        load.append(
            table.name,
            to_storage_layout(load, table, rows.withColumns(derived_columns)),
        )


def _fill_missing_columns(rows: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Add the table's missing columns. The key is a placeholder that only records row order."""
    timestamp_columns = {
        field.name for field in table.fields if field.type == "timestamp_ntz"
    }
    timestamped = rows.withColumns(
        {
            name: timestamp_ntz_literal(now)
            for name in timestamp_columns.difference(rows.columns)
        }
    )
    ordered = timestamped.withColumn(table.key, monotonically_increasing_id())
    return materialize(with_declared_columns(ordered, table))


def _validate_new_rows(load: Load, table: Table, rows: DataFrame) -> DataFrame:
    """Validate rows against the standard rules, the column types and the stored natural keys."""
    warehouse = load.store
    casts = {field.name: col(field.name).try_cast(field.type) for field in table.fields}
    cast_failures = {
        f"_unfit_{name}": col(name).isNotNull() & casts[name].isNull() for name in casts
    }
    flagged = rows.withColumns(casts | cast_failures)

    key_conflicts = {}
    for index, key in enumerate(table.natural_keys):
        flag_column = f"_taken_{index}"
        existing_keys = (
            warehouse.declared(table)
            .select(*key, lit(True).alias(flag_column))
            .distinct()
        )
        flagged = lookup_join(flagged, existing_keys, key, spread_by=table.key)
        key_conflicts[",".join(key)] = col(flag_column)

    type_violations = dict(zip(casts, map(col, cast_failures), strict=True))
    level_violations = (
        {"tp_nivel": ~col("tp_nivel").isin(*DISEASE_TABLES)}
        if table is DISEASES
        else {}
    )
    if table is MUNICIPALITIES and warehouse.splits(table):
        flagged = with_hierarchy_keys(load, flagged)
        for code, key in (
            ("co_uf", "id_estado"),
            ("co_regiao_saude", "id_regiao_saude"),
        ):
            level_violations[code] = col(code).isNotNull() & col(key).isNull()
    parent_keys = rules.get_parent_keys(table, warehouse)
    validated = validate_rows(
        flagged,
        table,
        parent_keys,
        type=type_violations,
        taken=key_conflicts,
        level=level_violations,
    )
    return validated.select(*table.columns, BROKEN_RULES)
