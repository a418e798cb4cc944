"""Spark SQL temporary views over the warehouse tables and standard reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sanimart.functions.dates import timestamp_ntz_literal
from sanimart.loading.facts import add_missing_rows, append_admissions
from sanimart.model import ADMISSIONS
from sanimart.operators.reshaping import union_all
from sanimart.reports.load_control import monthly_load_control
from sanimart.reports.mortality import chronic_deaths_by_sanitation
from sanimart.sources.warehouse import Warehouse, open_tables, open_warehouse

# View name -> (report function, count column).
VIEWS = {
    "vw_mortalidade_cronica_saneamento": (chronic_deaths_by_sanitation, "total_obitos"),
    "vw_controle_carga_mensal": (monthly_load_control, "registros_processados"),
}


def register_views(warehouse: Warehouse) -> None:
    """Register every table and report as a temp view, and re-register them after each load.

    A view's file list is fixed when it is created, so it would otherwise miss rows loaded later.
    """

    def register() -> None:
        for name in warehouse.table_names:
            warehouse.current(name).createOrReplaceTempView(name)
        for name, (build_report, _) in VIEWS.items():
            build_report(warehouse.spark, warehouse).createOrReplaceTempView(name)

    register()
    warehouse.after_each_load(register)


def named_views(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Register the target's views and return their stats before and after loading missing admissions.

    A target with no admissions is first seeded with those that the source loaded before `cutoff`.
    """
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, target)
    is_before_cutoff = (col("dt_carga_etl") < timestamp_ntz_literal(cutoff)).eqNullSafe(
        True
    )
    is_initial_load = not warehouse.holds(ADMISSIONS)
    if is_initial_load:
        with warehouse.load() as load:
            append_admissions(load, tables.admissions.filter(is_before_cutoff))
    warehouse = open_warehouse(spark, warehouse.root, tables)
    register_views(warehouse)
    stats_before_df = _collect_view_stats(spark, "before")

    if is_initial_load:
        with warehouse.load() as load:
            append_admissions(load, tables.admissions.filter(~is_before_cutoff))
    else:
        add_missing_rows(warehouse, ADMISSIONS, tables.admissions)
    return stats_before_df.unionByName(_collect_view_stats(spark, "after"))


def _collect_view_stats(spark: SparkSession, stage: str) -> DataFrame:
    return union_all(
        spark.sql(
            f"SELECT '{name}' AS view_name, '{stage}' AS stage, count(*) AS view_rows,"
            f" coalesce(sum({count_col}), 0) AS total FROM {name}"
        )
        for name, (_, count_col) in VIEWS.items()
    )
