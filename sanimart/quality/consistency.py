"""Warnings for inconsistencies that no declared constraint covers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    lead,
    lit,
    row_number,
    rtrim,
    sequence,
    when,
    year,
    zeroifnull,
)

from sanimart.functions.text import full_match
from sanimart.model import ADMISSIONS, BANDS, SNAPSHOTS
from sanimart.operators.joins import lookup_join, broadcast_if_small
from sanimart.operators.reshaping import union_all
from sanimart.plans.measures import municipality_year_totals
from sanimart.plans.snapshots import COVERAGE, MUNICIPALITY_YEAR, with_computed_band
from sanimart.quality.findings import report_violations
from sanimart.sources.scratch import materialize
from sanimart.sources.warehouse import open_tables

BILLING_MONTH_PATTERN = "[0-9]{4}(0[1-9]|1[0-2])"


def audit_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per consistency warning for each admission, snapshot and band."""
    tables = open_tables(spark, source)
    return union_all(
        [
            _admission_warnings(tables.admissions),
            _admissions_after_death(tables.admissions),
            _snapshot_warnings(tables.snapshots),
            _band_warnings(tables.bands),
        ]
    )


def _admission_warnings(admissions: DataFrame) -> DataFrame:
    admission_date = col("dt_internacao")
    discharge_date = col("dt_alta")
    length_of_stay = col("nu_dias_permanencia")
    warnings = {
        "discharge_before_admission": discharge_date < admission_date,
        "stay_differs_from_dates": length_of_stay
        != datediff(discharge_date, admission_date),
        "icu_above_stay": col("nu_dias_uti") > length_of_stay,
        "malformed_billing_month": ~full_match(
            rtrim("ds_competencia"), BILLING_MONTH_PATTERN
        ),
    }
    return report_violations(admissions, ADMISSIONS, warnings)


def _admissions_after_death(admissions: DataFrame) -> DataFrame:
    deaths = materialize(_first_two_deaths(admissions))
    joined = lookup_join(
        admissions, deaths, "id_paciente", spread_by=ADMISSIONS.key, how="inner"
    )
    is_first_death = col(ADMISSIONS.key) == col("first_death_id")
    other_death_date = when(is_first_death, col("second_death")).otherwise(
        col("first_death")
    )
    is_after_death = col("dt_internacao") > other_death_date
    return report_violations(
        joined, ADMISSIONS, {"admitted_after_death": is_after_death}
    )


def _first_two_deaths(admissions: DataFrame) -> DataFrame:
    """Return each patient's two earliest recorded death dates.

    The admission that records the first death is checked against the second. Deaths are
    pre-aggregated by day, so even the key shared by unidentified patients has few rows to sort.
    """
    death_date = col("first_death")
    patient_window = Window.partitionBy("id_paciente").orderBy(death_date)
    second_death = when(col("deaths") > 1, death_date).otherwise(
        lead(death_date).over(patient_window)
    )
    return (
        admissions.filter("fl_obito")
        .dropna(subset=["id_paciente", "dt_alta"])
        .groupBy("id_paciente", col("dt_alta").alias("first_death"))
        .agg(count("*").alias("deaths"), F.min("id_internacao").alias("first_death_id"))
        .withColumns(
            {
                "second_death": second_death,
                "position": row_number().over(patient_window),
            }
        )
        .filter(col("position") == 1)
        .drop("deaths", "position")
    )


def _snapshot_warnings(snapshots: DataFrame) -> DataFrame:
    with_year = snapshots.withColumn("year", year("dt_referencia"))
    counts = with_year.groupBy(MUNICIPALITY_YEAR).count()
    warnings = {
        "year_differs_from_date": col("ds_ano_referencia") != col("year"),
        "several_in_year": col("count") > 1,
    }
    return report_violations(
        lookup_join(with_year, counts, MUNICIPALITY_YEAR, "id_indicador"),
        SNAPSHOTS,
        warnings,
    )


def _band_warnings(bands: DataFrame) -> DataFrame:
    """Report bands that overlap the next band or any earlier one within a ten-point bucket."""
    low = col("nu_perc_min")
    high = coalesce("nu_perc_max", lit(1000))
    buckets = sequence(floor(low / 10).cast("int"), floor(high / 10).cast("int"))
    bucket_window = Window.partitionBy("span").orderBy(low, BANDS.key)
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    overlaps = (F.max(high).over(preceding_window) > low) | (
        lead(low).over(bucket_window) < high
    )
    bucketed = bands.filter(low < high).withColumn("span", explode(buckets))
    flagged = bucketed.withColumn("overlaps", overlaps)
    return report_violations(
        flagged, BANDS, {"overlapping_band": col("overlaps")}
    ).distinct()


def join_coverage_band(spark: SparkSession, source: str) -> DataFrame:
    """Return snapshots whose reported band differs from the band computed from their coverage.

    `admissions` shows the impact of each mismatch: the admission count for that municipality-year.
    """
    tables = open_tables(spark, source)
    labels = tables.bands.select(BANDS.key, "ds_nivel").toDF(
        "correct_band", "correct_label"
    )
    return (
        with_computed_band(tables.snapshots, tables.bands, "correct_band")
        .filter(~col("id_nivel_saneamento").eqNullSafe(col("correct_band")))
        .join(broadcast_if_small(labels), "correct_band", "left")
        .withColumn("year", year("dt_referencia"))
        .join(municipality_year_totals(tables.admissions), MUNICIPALITY_YEAR, "left")
        .select(
            "id_indicador",
            col(COVERAGE).alias("coverage"),
            col("id_nivel_saneamento").alias("stored_band"),
            "correct_band",
            "correct_label",
            zeroifnull("admissions").alias("admissions"),
        )
    )
