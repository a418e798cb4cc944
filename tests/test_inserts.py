"""Tests for direct inserts into warehouse tables."""

import pytest

from sanimart.loading.facts import compact_table
from sanimart.loading.inserts import RuleViolationError, insert_rows
from sanimart.loading.validation import BROKEN_RULES, quarantine_table_name
from sanimart.model import ADMISSIONS, FACILITIES
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import Warehouse, open_warehouse
from tests.datasets import CHRONIC, DIED, BASE_DIMENSION_ROWS
from tests.support import create_df, collect_sorted_rows

FACILITY_COLUMNS = (
    "co_cnes string, ds_estabelecimento string, id_municipio int, nu_leitos_sus int"
)
NEW_FACILITIES = [
    ("8", "sound", 1, 10),
    ("7", "code is stored", None, 10),
    ("8", "code came above", None, 10),
    ("9", "nowhere, and too many beds", 99, 40_000),
    ("10", "sound too", None, None),
]


@pytest.fixture
def warehouse(spark, source, target) -> Warehouse:
    source_dir = source(
        **BASE_DIMENSION_ROWS, facilities=[{"id_estabelecimento": 5, "co_cnes": 7}]
    )
    return open_warehouse(spark, target, SourceFolder(spark, source_dir))


def test_batch_with_one_invalid_row_is_rejected(spark, warehouse):
    with pytest.raises(RuleViolationError) as exc_info:
        insert_rows(
            warehouse,
            FACILITIES,
            create_df(spark, FACILITY_COLUMNS, NEW_FACILITIES[:2]),
        )
    assert exc_info.value.counts == {"taken:co_cnes": 1}
    assert warehouse.facilities.count() == 1


def test_invalid_rows_can_be_quarantined(spark, warehouse):
    new_facilities_df = create_df(spark, FACILITY_COLUMNS, NEW_FACILITIES)
    insert_rows(warehouse, FACILITIES, new_facilities_df, set_aside=True)
    stored_df = warehouse.facilities["id_estabelecimento", "co_cnes", "fl_ativo"]
    assert collect_sorted_rows(stored_df) == [(5, 7, None), (6, 8, True), (7, 10, True)]
    assert collect_sorted_rows(
        warehouse.read(quarantine_table_name(FACILITIES))["co_cnes", BROKEN_RULES]
    ) == [
        (7, ["taken:co_cnes"]),
        (8, ["unique:co_cnes"]),
        (9, ["link:id_municipio", "type:nu_leitos_sus"]),
    ]


def test_admission_insert_requires_date_and_length_of_stay_and_sets_load_timestamp(
    spark, warehouse
):
    schema = "id_cid10_categoria int, id_municipio int, vl_total_internacao int, id_desfecho int"
    incomplete_df = create_df(spark, schema, [(CHRONIC, 1, 100, DIED)])
    with pytest.raises(RuleViolationError) as exc_info:
        insert_rows(warehouse, ADMISSIONS, incomplete_df)
    assert set(exc_info.value.counts) == {
        "required:dt_internacao",
        "required:nu_dias_permanencia",
    }

    complete_df = incomplete_df.selectExpr(
        "*", "'2020-01-01' AS dt_internacao", "3 AS nu_dias_permanencia"
    )
    insert_rows(warehouse, ADMISSIONS, complete_df)
    (stored_row,) = warehouse.admissions.collect()
    assert (stored_row.id_internacao, stored_row.fl_obito, stored_row.nu_dias_uti) == (
        1,
        True,
        0,
    )
    assert stored_row.dt_carga_etl is not None


def test_compaction_merges_small_appends_by_year(spark, warehouse):
    schema = "id_municipio int, vl_total_internacao int, nu_dias_permanencia int"
    admission_df = create_df(spark, schema, [(1, 1, 1)]).selectExpr(
        "*", "'2020-01-01' AS dt_internacao"
    )
    for _ in range(2):
        insert_rows(warehouse, ADMISSIONS, admission_df)
    rows_before = collect_sorted_rows(warehouse.admissions)
    compact_table(warehouse, ADMISSIONS.name)
    assert len(warehouse.folders(ADMISSIONS.name)) == 1
    assert collect_sorted_rows(warehouse.admissions) == rows_before
