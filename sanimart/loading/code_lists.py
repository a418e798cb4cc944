"""Procedure and bed type lookup dimensions, derived from the codes found in admissions."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from sanimart.operators.concurrency import run_concurrently
from sanimart.operators.joins import broadcast_if_small, without
from sanimart.operators.numbering import highest_key, number_rows
from sanimart.sources.snowflake import BED_TYPES, PROCEDURES
from sanimart.sources.store import Load


class LookupTable(NamedTuple):
    """A lookup dimension. `defaults` holds SQL expressions for columns missing from the sources."""

    table: str
    key: str
    code: str
    defaults: tuple[str, ...]


LOOKUP_TABLES = (
    LookupTable(
        PROCEDURES,
        key="id_procedimento",
        code="co_procedimento",
        defaults=(
            "co_procedimento AS ds_procedimento",
            "CAST(NULL AS decimal(10,2)) AS vl_referencia_sus",
            "false AS fl_alto_custo",
        ),
    ),
    LookupTable(
        BED_TYPES,
        key="id_tipo_leito",
        code="co_tipo_leito",
        defaults=("co_tipo_leito AS ds_tipo_leito", "false AS fl_critico"),
    ),
)


def with_lookup_keys(load: Load, admissions: DataFrame, codes: DataFrame) -> DataFrame:
    """Appends new `codes` to the lookup tables, then adds procedure and bed type keys to admissions."""
    run_concurrently(
        *(partial(_append_new_codes, load, lookup, codes) for lookup in LOOKUP_TABLES)
    )
    for table, key, code, _ in LOOKUP_TABLES:
        lookup_keys = broadcast_if_small(load.read(table).select(code, key))
        admissions = admissions.join(lookup_keys, code, "left").select(
            *admissions.columns, key
        )
    return admissions


def _append_new_codes(load: Load, code_list: LookupTable, codes: DataFrame) -> None:
    table, key, code, defaults = code_list
    new_codes = codes.select(code).dropna().distinct()
    max_key = 0
    if load.has(table):
        existing = load.read(table)
        new_codes = without(new_codes, existing.select(code))
        if new_codes.isEmpty():
            return
        max_key = highest_key(existing, key)
    keyed = number_rows(new_codes, [code], key, after=max_key).rows
    load.append(table, keyed.selectExpr(key, code, *defaults))
