"""Helpers for building small source folders. All test data is synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sanimart import model

TABLE_ALIASES = {
    "municipalities": model.MUNICIPALITIES,
    "diseases": model.DISEASES,
    "bands": model.BANDS,
    "outcomes": model.OUTCOMES,
    "facilities": model.FACILITIES,
    "patients": model.PATIENTS,
    "snapshots": model.SNAPSHOTS,
    "investments": model.INVESTMENTS,
    "admissions": model.ADMISSIONS,
    "events": model.EVENTS,
    "extract": model.EXTRACT,
    "figures": model.INDICATOR_EXTRACT,
    "populations": model.AGE_POPULATIONS,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
DEFAULT_VALUES = {
    "string": "x",
    "date": "2020-01-01",
    "timestamp_ntz": "2026-01-01",
    "array<string>": [],
}
PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}

# Minimal dimension rows for hand-written test cases, with their disease category and outcome IDs.
WATERBORNE, CHRONIC = 4, 5
DISCHARGED, DIED, UNDECIDED = 1, 2, 3
BASE_DIMENSION_ROWS = {
    "municipalities": [{}],
    "diseases": [
        {"tp_nivel": model.CHAPTER, "co_cid": "I", "fl_infectocontagioso": True},
        {
            "tp_nivel": model.GROUP,
            "co_cid": "A00-A09",
            "id_pai": 1,
            "fl_veiculacao_hidrica": True,
        },
        {"tp_nivel": model.GROUP, "co_cid": "I10-I15", "fl_doenca_cronica": True},
        {"tp_nivel": model.CATEGORY, "co_cid": "A09", "id_pai": 2},
        {"tp_nivel": model.CATEGORY, "co_cid": "I10", "id_pai": 3},
    ],
    "bands": [
        {"ds_nivel": "baixo", "nu_perc_min": 0, "nu_perc_max": 50},
        {"ds_nivel": "alto", "nu_perc_min": 50, "nu_perc_max": 100},
    ],
    "outcomes": [
        {"fl_obito": False, "fl_alta": True},
        {"fl_obito": True},
        {"fl_obito": None},
    ],
}


def make_insert_event(**columns) -> dict:
    return {"tp_operacao": model.INSERT, **columns}


def update(admission_id: int, **columns) -> dict:
    return {"tp_operacao": model.UPDATE, "id_internacao": admission_id, **columns}


def _build_arrow_array(field: model.Field, values: list) -> pa.Array:
    if field.type.startswith("decimal"):
        precision, scale = map(int, field.type.strip("decimal()").split(","))
        decimals = [None if value is None else Decimal(value) for value in values]
        return pa.array(decimals, pa.decimal128(precision, scale))
    parse = PARSERS.get(field.type, str)
    parsed = [parse(value) if isinstance(value, str) else value for value in values]
    return pa.array(parsed, ARROW_TYPES[field.type])


def build_arrow_table(table: model.Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the table's schema.

    Omitted required numeric fields default to the 1-based row number, or to 1 for foreign keys.
    """

    def get_value(row: dict, row_number: int, field: model.Field):
        if field.name in row:
            return row[field.name]
        is_optional = field in model.RAW_ADMISSION_FIELDS or (
            row.get("tp_operacao") == model.UPDATE and field in model.ADMISSION_FIELDS
        )
        if not field.required or is_optional:
            return None
        return DEFAULT_VALUES.get(field.type, 1 if field.parent else row_number)

    assert all(
        set(row) <= set(table.columns) for row in rows
    ), f"unknown column for {table.name}"
    columns = [
        _build_arrow_array(
            field,
            [
                get_value(row, row_number, field)
                for row_number, row in enumerate(rows, 1)
            ],
        )
        for field in table.fields
    ]
    return pa.table(columns, names=table.columns)


def write_source(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all tables to a source folder and return its path. Omitted tables are written empty."""
    assert set(rows_by_table) <= set(TABLE_ALIASES)
    folder.mkdir(parents=True, exist_ok=True)
    for alias, table in TABLE_ALIASES.items():
        pq.write_table(
            build_arrow_table(table, rows_by_table.get(alias, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)
