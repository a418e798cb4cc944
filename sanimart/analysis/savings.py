"""Estimates of hospital cost savings from improving coverage in low-coverage municipalities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from sanimart.analysis.coverage import with_state_mean
from sanimart.functions.numbers import mean_to_cents, per_capita, slope
from sanimart.model import HIGH_COVERAGE, LOW_COVERAGE
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.reshaping import overall
from sanimart.plans.measures import (
    admission_count,
    municipality_year_totals,
    money_or_zero,
    total_cost,
)
from sanimart.plans.panel import observations
from sanimart.plans.snapshots import COVERAGE, POPULATION, with_year_coverage
from sanimart.sources.scratch import materialize
from sanimart.sources.tables import Tables
from sanimart.sources.warehouse import open_tables

# Prefix of the user-facing message that reports the baseline cost.
BASELINE_MESSAGE = "A economia projetada é baseada na média ideal de: "


def _ideal_mean_cost() -> Column:
    return mean_to_cents(F.sum("total_cost"), F.sum("admissions")).alias(
        "ideal_mean_cost"
    )


def _cost_totals_with_coverage(tables: Tables) -> DataFrame:
    return with_year_coverage(
        municipality_year_totals(tables.admissions), tables.snapshots
    )


def ideal_cost_baseline(
    spark: SparkSession, source: str, above: float = HIGH_COVERAGE
) -> DataFrame:
    """Return one row with the mean admission cost in high-coverage municipalities and a message.

    Each admission is weighted by the number of snapshots of its municipality with coverage over
    `above`, regardless of date. `ideal_cost_aligned` uses the admission year's coverage instead.
    """
    tables = open_tables(spark, source)
    high_coverage = tables.snapshots.filter(col(COVERAGE) > above).select(
        "id_municipio"
    )
    message = concat(lit(BASELINE_MESSAGE), col("ideal_mean_cost").cast("string"))
    return (
        tables.admissions.groupBy("id_municipio")
        .agg(admission_count(), total_cost())
        .join(broadcast_if_small(high_coverage), "id_municipio")
        .agg(_ideal_mean_cost())
        .withColumn("message", message)
    )


def ideal_cost_aligned(
    spark: SparkSession, source: str, above: float = HIGH_COVERAGE
) -> DataFrame:
    """Return one row with the mean admission cost in high-coverage municipality-years."""
    cost_totals = _cost_totals_with_coverage(open_tables(spark, source))
    return cost_totals.filter(col(COVERAGE) > above).agg(_ideal_mean_cost())


def savings_at_ideal_cost(
    spark: SparkSession,
    source: str,
    below: float = LOW_COVERAGE,
    above: float = HIGH_COVERAGE,
) -> DataFrame:
    """Return one row with low-coverage municipality-years' cost above the high-coverage mean."""
    cost_totals = materialize(_cost_totals_with_coverage(open_tables(spark, source)))
    ideal_cost = overall(cost_totals.filter(col(COVERAGE) > above), _ideal_mean_cost())
    excess = greatest(col("total_cost") - col("admissions") * ideal_cost, lit(0))
    return (
        cost_totals.filter(col(COVERAGE) < below)
        .select(excess.alias("excess"))
        .agg(
            count("*").alias("municipality_years"),
            money_or_zero(F.sum("excess")).alias("saving"),
        )
        .select(
            ideal_cost.alias("ideal_mean_cost"),
            "municipality_years",
            when(ideal_cost.isNotNull(), col("saving")).alias("estimated_saving"),
        )
    )


def savings_at_state_mean(
    spark: SparkSession, source: str, below: float = LOW_COVERAGE
) -> DataFrame:
    """Return one row with the savings if low-coverage municipalities reached their state mean.

    Per-capita cost is regressed on coverage over all municipality-years. For each one under both
    `below` and its state mean, the saving is the fitted per-capita reduction over its coverage gap
    times its population, capped at its total cost. This measures an association; see
    `investment_causal_effect` for a causal estimate.
    """
    tables = open_tables(spark, source)
    cost = col("total_cost")
    coverage = col(COVERAGE)
    population = col(POPULATION)
    panel = observations(tables.snapshots, municipality_year_totals(tables.admissions))
    panel_with_gap = with_state_mean(panel, tables.municipalities)
    panel = materialize(panel_with_gap.select(cost, coverage, population, "gap"))

    fitted_slope = overall(panel, slope(per_capita(cost, population), coverage))
    saving_per_point = greatest(-fitted_slope, lit(0.0))
    saving = least(cost.cast("double"), saving_per_point * col("gap") * population)
    return (
        panel.filter((coverage < below) & (col("gap") > 0))
        .select(when(fitted_slope.isNotNull(), saving).alias("saving"))
        .agg(count("*").alias("municipality_years"), F.sum("saving").alias("saving"))
        .select(
            "municipality_years",
            fitted_slope.alias("slope"),
            zeroifnull("saving").alias("estimated_saving"),
        )
    )
