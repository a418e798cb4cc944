"""Translate the constraints in `sanimart.model` into predicates that are true for violating rows."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    expr,
    length,
    lit,
    rtrim,
    upper,
)

from sanimart.model import INSERT, TABLES, UPDATE, Field, Table
from sanimart.operators.joins import is_broadcastable, lookup_join, find_missing_keys
from sanimart.sources.scratch import materialize
from sanimart.sources.tables import Tables

Violations = dict[str, Column]


class MissingKeys(NamedTuple):
    """Foreign key values not found in a large parent table, used in place of that table."""

    values: DataFrame


ParentKeys = Mapping[str, DataFrame | MissingKeys]


def _field_conditions(field: Field, value: Column) -> list[Column]:
    conditions = []
    if field.minimum is not None:
        conditions.append(value >= field.minimum)
    if field.maximum is not None:
        conditions.append(value <= field.maximum)
    if field.positive:
        conditions.append(value > 0)
    if field.one_of:
        conditions.append(upper(rtrim(value)).isin(*field.one_of))
    return conditions


def is_allowed(field: Field, value: Column) -> Column:
    """Return whether the value satisfies the field's range and domain constraints."""
    allowed = lit(True)
    for condition in _field_conditions(field, value):
        allowed &= condition
    return allowed


def value_violations(table: Table) -> Violations:
    """Return range, domain and row check violations, keyed by column or check name. Nulls pass."""
    violations = {
        field.name: ~is_allowed(field, col(field.name))
        for field in table.fields
        if _field_conditions(field, col(field.name))
    }
    return violations | {name: ~expr(check) for name, check in table.row_checks.items()}


def length_violations(table: Table) -> Violations:
    """Return maximum length violations by column name, ignoring trailing spaces."""
    return {
        field.name: length(rtrim(field.name)) > field.max_length
        for field in table.fields
        if field.max_length
    }


def null_violations(table: Table) -> Violations:
    return {
        field.name: col(field.name).isNull() for field in table.fields if field.required
    }


def is_explicit_null(column: str) -> Column:
    """Return whether an event explicitly sets the column to null, rather than omitting it."""
    return col(column).isNull() & array_contains("ls_nulas", column).eqNullSafe(True)


def event_null_violations(fields: Iterable[Field]) -> Violations:
    """Return violations for required columns that an insert omits or an update sets to null."""
    operation = col("tp_operacao")
    return {
        field.name: ((operation == INSERT) & col(field.name).isNull())
        | ((operation == UPDATE) & is_explicit_null(field.name))
        for field in fields
        if field.required
    }


def prefix_violations(**violations_by_kind: Violations) -> Violations:
    """The breaches of several kinds, under names such as `length:co_aih`."""
    return {
        f"{kind}:{name}": predicate
        for kind, violations in violations_by_kind.items()
        for name, predicate in violations.items()
    }


def get_parent_keys(table: Table, tables: Tables) -> dict[str, DataFrame]:
    """Map each foreign key column to the primary keys of the table it references."""
    return {
        field.name: tables.declared(TABLES[field.parent]).select(
            TABLES[field.parent].key
        )
        for field in table.fields
        if field.parent
    }


def resolve_large_parents(df: DataFrame, parents: ParentKeys) -> ParentKeys:
    """Replace each parent too large to broadcast with the foreign key values of `df` that it lacks.

    Any subset of `df` can be validated against the result without rescanning a large parent.
    """
    resolved = dict(parents)
    for column, parent in parents.items():
        if not isinstance(parent, MissingKeys) and not is_broadcastable(parent):
            resolved[column] = MissingKeys(
                materialize(find_missing_keys(df, parent.toDF(column)))
            )
    return resolved


def check_links(
    df: DataFrame, row_id: str, parents: ParentKeys
) -> tuple[DataFrame, Violations]:
    """Return `df` with helper columns, and a violation predicate for each foreign key column.

    Small parents are broadcast. Large parents are checked against only the distinct foreign key
    values, and the missing ones are joined back. `df` is shuffled only if many are missing.
    """
    checked, violations = df, {}
    for column, parent in resolve_large_parents(df, parents).items():
        marker_col = f"_mark_{column}"
        if isinstance(parent, MissingKeys):
            keys = parent.values
            violations[column] = col(marker_col).isNotNull()
        else:
            keys = parent.toDF(column)
            violations[column] = col(column).isNotNull() & col(marker_col).isNull()
        checked = lookup_join(
            checked, keys.withColumn(marker_col, lit(True)), column, spread_by=row_id
        )
    return checked, violations


def find_duplicate_keys(df: DataFrame, key: Sequence[str], row_id: str) -> DataFrame:
    """Return the duplicated non-null values of a natural key, with `first_row_key` and `copies`."""
    return (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.min(row_id).alias("first_row_key"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def check_natural_keys(df: DataFrame, table: Table) -> tuple[DataFrame, Violations]:
    """Return `df` with helper columns, and a uniqueness violation predicate for each natural key.

    A row is a violation if a row with a lower id has the same key value.
    """
    checked, violations = df, {}
    for index, key in enumerate(table.natural_keys):
        first_id_col = f"_first_holder_{index}"
        duplicates = find_duplicate_keys(df, key, table.key)
        first_ids = duplicates.select(*key, col("first_row_key").alias(first_id_col))
        checked = lookup_join(checked, first_ids, key, spread_by=table.key)
        violations[",".join(key)] = col(table.key) > col(first_id_col)
    return checked, violations
