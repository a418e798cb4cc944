"""Chronic-disease mortality reports by municipality and sanitation level."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from sanimart.functions.dates import timestamp_ntz_literal
from sanimart.operators.joins import broadcast_if_small
from sanimart.plans.diseases import filter_by_disease_flag
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import admission_year
from sanimart.plans.snapshots import (
    MUNICIPALITY_YEAR,
    with_band_label,
    yearly_band_labels,
)
from sanimart.sources.tables import Tables
from sanimart.sources.warehouse import Warehouse, open_tables, open_warehouse

REPORT = "mortality_report"
REPORT_KEY = ["ds_municipio", "ds_nivel"]


def chronic_deaths(tables: Tables) -> DataFrame:
    """Return the chronic-disease admissions that ended in death."""
    return filter_by_disease_flag(
        tables.admissions.filter("fl_obito"), tables.diseases, "chronic"
    )


def chronic_deaths_by_sanitation(
    spark: SparkSession, source: str | Tables
) -> DataFrame:
    """Count chronic-disease deaths by municipality name and sanitation band, once per snapshot.

    The join fans out: each death is counted for every snapshot of its municipality that has a band,
    regardless of date. Municipalities with the same name are grouped together. Use
    `chronic_deaths_aligned` to count each death once.
    """
    tables = open_tables(spark, source)
    return _count_death_snapshot_pairs(chronic_deaths(tables), tables.snapshots, tables)


def _count_death_snapshot_pairs(
    deaths_df: DataFrame, snapshots_df: DataFrame, tables: Tables
) -> DataFrame:
    """Count (death, snapshot) pairs, pre-aggregating by municipality to avoid a many-to-many join."""
    banded_df = with_band_label(
        snapshots_df.select("id_municipio", "id_nivel_saneamento"), tables.bands
    )
    labels_df = with_municipality(banded_df, tables.municipalities, "ds_municipio")
    joined_df = (
        deaths_df.groupBy("id_municipio")
        .count()
        .join(broadcast_if_small(labels_df), "id_municipio")
    )
    return joined_df.groupBy(REPORT_KEY).agg(F.sum("count").alias("total_obitos"))


def chronic_deaths_aligned(spark: SparkSession, source: str) -> DataFrame:
    """Count each chronic-disease death once, by municipality and the band of its admission year."""
    tables = open_tables(spark, source)
    band_totals_df = (
        chronic_deaths(tables)
        .groupBy("id_municipio", admission_year())
        .count()
        .join(
            broadcast_if_small(yearly_band_labels(tables.snapshots, tables.bands)),
            MUNICIPALITY_YEAR,
        )
        .groupBy("id_municipio", "ds_nivel")
        .agg(F.sum("count").alias("total_obitos"))
    )
    report_df = with_municipality(band_totals_df, tables.municipalities, "ds_municipio")
    return report_df.select("id_municipio", *REPORT_KEY, "total_obitos")


def refresh_mortality_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_cutoff: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Refresh the stored `chronic_deaths_by_sanitation` report and return its totals and deltas.

    If the target has no stored report, it is first initialized as of `first_cutoff`.
    """
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, target)
    if not warehouse.has(REPORT):
        refresh_stored_report(warehouse, tables, first_cutoff.isoformat())
    previous_df = warehouse.read(REPORT).withColumnRenamed(
        "total_obitos", "total_before"
    )
    refresh_stored_report(warehouse, tables)

    total_before = zeroifnull("total_before")
    return (
        warehouse.read(REPORT)
        .join(previous_df, REPORT_KEY, "left")
        .select(
            *REPORT_KEY,
            total_before.alias("total_before"),
            (col("total_obitos") - total_before).alias("added"),
            "total_obitos",
        )
    )


def _loaded_before(cutoff: str | None) -> Column:
    """Build a filter for rows loaded before `cutoff`, if given. Null load times always match."""
    if cutoff is None:
        return lit(True)
    loaded_at = col("dt_carga_etl")
    return loaded_at.isNull() | (
        loaded_at < timestamp_ntz_literal(datetime.fromisoformat(cutoff))
    )


def refresh_stored_report(
    warehouse: Warehouse, tables: Tables, cutoff: str | None = None
) -> None:
    """Recompute and overwrite the stored report from the rows loaded before `cutoff`.

    The full refresh takes one column-pruned scan with the death flag filter pushed down. It picks up
    late-arriving admissions regardless of their keys, as well as corrections to rows already counted.
    """
    load_filter = _loaded_before(cutoff)
    deaths_df = chronic_deaths(tables).filter(load_filter)
    snapshots_df = tables.snapshots.filter(load_filter)
    with warehouse.load() as load:
        load.replace(
            REPORT, _count_death_snapshot_pairs(deaths_df, snapshots_df, tables)
        )
