"""Estimate the effect of sewage investment using staggered difference-in-differences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    lower,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
    trim,
    var_pop,
    when,
    xxhash64,
)

from sanimart.functions.numbers import per_capita, safe_divide
from sanimart.model import LOW_COVERAGE
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.reshaping import overall
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import MONEY_TOTAL_TYPE
from sanimart.plans.panel import health_totals, with_totals, yearly_investment
from sanimart.plans.snapshots import (
    COVERAGE,
    MUNICIPALITY_YEAR,
    SNAPSHOT_ORDER,
    POPULATION,
)
from sanimart.sources.scratch import materialize
from sanimart.sources.tables import Tables
from sanimart.sources.warehouse import open_tables

# Lowercase investment types that count as sewage collection or treatment works.
SEWAGE_WORKS = ("rede de esgoto", "estação de tratamento")
OUTCOMES = {"admissions": "waterborne_admissions", "cost": "waterborne_cost"}
STRATUM = ("co_regiao", "started_low")
JACKKNIFE_GROUPS = 40
FULL_SAMPLE = -1


def investment_causal_effect(
    spark: SparkSession,
    source: str,
    min_per_head: float = 100.0,
    kinds: Sequence[str] = SEWAGE_WORKS,
    placebo_years: int = 3,
) -> DataFrame:
    """Estimate waterborne admissions and costs avoided by sewage works, by years since the works.

    A municipality is treated from the first year it invests at least `min_per_head` per capita in
    the given `kinds`. Its controls are never-treated municipalities in the same region whose
    baseline coverage is on the same side of 50%. The counterfactual scales its pre-treatment
    outcomes by the controls' relative change; `avoided` is expected minus observed. Standard errors
    come from a delete-a-group jackknife over municipalities.

    The estimate is causal only under the parallel trends assumption. Rows flagged `placebo` cover
    pre-treatment years, where the effect should be near 0. Municipalities treated in or before the
    first year of admissions data have no pre-treatment period and are excluded.
    """
    tables = open_tables(spark, source)
    yearly_df = materialize(
        health_totals(tables).select(*MUNICIPALITY_YEAR, *OUTCOMES.values())
    )
    effects_df = estimate_effects_by_year(
        _build_study_groups(tables, min_per_head, kinds), yearly_df
    )
    result_df = effects_df.filter(col("years_since_works") >= -placebo_years)
    return result_df.withColumn(
        "observed_cost", col("observed_cost").cast(MONEY_TOTAL_TYPE)
    )


def _build_study_groups(
    tables: Tables, min_per_head: float, kinds: Sequence[str]
) -> DataFrame:
    """Return each municipality of known population with its stratum and `works_year`, if treated."""
    populated_df = tables.municipalities.filter(col(POPULATION) > 0)
    sewage_df = tables.investments.filter(
        lower(trim("ds_tipo_investimento")).isin(*kinds)
    )
    treated_df = (
        with_municipality(yearly_investment(sewage_df), populated_df, POPULATION)
        .filter(per_capita(col("investment"), col(POPULATION)) >= min_per_head)
        .groupBy("id_municipio")
        .agg(F.min("year").alias("works_year"))
    )
    baseline_df = (
        tables.snapshots.filter(col(COVERAGE).isNotNull())
        .groupBy("id_municipio")
        .agg(
            (min_by(COVERAGE, struct(*SNAPSHOT_ORDER)) < LOW_COVERAGE).alias(
                "started_low"
            )
        )
    )
    return (
        populated_df.join(broadcast_if_small(treated_df), "id_municipio", "left")
        .join(broadcast_if_small(baseline_df), "id_municipio", "left")
        .select("id_municipio", *STRATUM, "works_year")
    )


def estimate_effects_by_year(groups_df: DataFrame, yearly_df: DataFrame) -> DataFrame:
    """Return observed, expected and avoided outcomes by `years_since_works`, with standard errors."""
    replicates_df = _compare_with_controls(
        _build_jackknife_replicates(groups_df, yearly_df)
    )
    is_full_sample = col("left_out") == FULL_SAMPLE

    def point_estimate(value: Column) -> Column:
        return F.max(when(is_full_sample, value))

    def standard_error(value: Column) -> Column:
        return sqrt((JACKKNIFE_GROUPS - 1) * var_pop(when(~is_full_sample, value)))

    agg_exprs = []
    for name in OUTCOMES:
        observed = col(f"observed_{name}")
        expected = col(f"expected_{name}")
        agg_exprs += [
            point_estimate(observed).alias(f"observed_{name}"),
            point_estimate(expected).alias(f"expected_{name}"),
            point_estimate(expected - observed).alias(f"avoided_{name}"),
            standard_error(expected - observed).alias(f"avoided_{name}_se"),
        ]
    return replicates_df.groupBy("years_since_works").agg(
        (col("years_since_works") < 0).alias("placebo"),
        point_estimate(col("municipalities")).alias("municipalities"),
        *agg_exprs,
    )


def _build_jackknife_replicates(
    groups_df: DataFrame, yearly_df: DataFrame
) -> DataFrame:
    """Sum outcomes by stratum, treatment year and year, for the full sample and each replicate."""
    years = overall(yearly_df, sequence(F.min("year"), F.max("year")))
    grid_df = groups_df.withColumn("years", years).withColumn("year", explode("years"))
    return (
        with_totals(grid_df, yearly_df, MUNICIPALITY_YEAR)
        .withColumn("left_out", explode(lit([FULL_SAMPLE, *range(JACKKNIFE_GROUPS)])))
        .filter(
            pmod(xxhash64("id_municipio"), lit(JACKKNIFE_GROUPS)) != col("left_out")
        )
        .groupBy("left_out", *STRATUM, "works_year", "year")
        .agg(
            count("*").alias("municipalities"),
            *(F.sum(column).alias(name) for name, column in OUTCOMES.items()),
        )
    )


def _compare_with_controls(replicates_df: DataFrame) -> DataFrame:
    """Return the treated group's observed and expected outcomes by replicate and relative year."""
    year = col("year")
    works_year = col("works_year")
    stratum_window = Window.partitionBy("left_out", *STRATUM).orderBy(year)
    cohort_window = Window.partitionBy("left_out", *STRATUM, works_year)

    control_cols, expected_cols = {}, {}
    for name in OUTCOMES:
        control_total = F.sum(when(works_year.isNull(), col(name)))
        current_col = f"peer_{name}"
        prior_col = f"earlier_peer_{name}"
        control_cols[current_col] = control_total.over(
            stratum_window.rangeBetween(0, 0)
        )
        control_cols[prior_col] = control_total.over(
            stratum_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        treated_pre = F.sum(when(year < works_year, col(name))).over(cohort_window)
        control_pre = F.max(when(year == works_year, col(prior_col))).over(
            cohort_window
        )
        expected_cols[f"expected_{name}"] = safe_divide(treated_pre, control_pre) * col(
            current_col
        )
    return (
        replicates_df.withColumns(control_cols)
        .withColumns(expected_cols)
        .dropna(subset=list(expected_cols))
        .groupBy("left_out", (year - works_year).alias("years_since_works"))
        .agg(
            *(F.sum(name).alias(name) for name in ("municipalities", *expected_cols)),
            *(F.sum(name).alias(f"observed_{name}") for name in OUTCOMES),
        )
    )
