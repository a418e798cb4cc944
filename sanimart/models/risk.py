"""Scorecard model for inpatient mortality risk.

Each level of each risk factor, such as a disease group or a bed type, is encoded as its weight of
evidence (WoE): the difference between its log odds of death and those of all admissions. A logistic
regression on the WoE values sets the relative weight of each factor. The result is a small points
table that clinicians can interpret, and scoring takes only a few broadcast lookups and a sum.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    when,
    zeroifnull,
)

from sanimart.functions.demographics import normalize_sex, is_plausible_age
from sanimart.models.glm import BINOMIAL, INTERCEPT, fit_glm
from sanimart.operators.joins import broadcast_if_small
from sanimart.plans.diseases import with_disease
from sanimart.plans.measures import (
    admission_count,
    admission_year,
    admitted_before,
    is_true,
    sum_measures,
)
from sanimart.plans.patients import with_patient
from sanimart.plans.snapshots import coverage_cohort, with_year_coverage
from sanimart.sources.scratch import materialize
from sanimart.sources.store import Load
from sanimart.sources.tables import Tables
from sanimart.sources.warehouse import Warehouse, open_tables, open_warehouse

SCORECARD = "death_risk_scorecard"

# Pseudo-count used to smooth each level's mortality rate towards the overall rate.
PRIOR_ADMISSIONS = 200
# Round the coefficients so that reruns are reproducible regardless of task completion order.
COEFFICIENT_DIGITS = 6
MAX_LOG_ODDS = 14.0


def death_risk_model(
    spark: SparkSession, source: str, target: str | None = None, from_year: int = 2025
) -> DataFrame:
    """Train the mortality model on admissions before `from_year` and score those from then on.

    The scorecard is written to the target and read back for scoring.
    """
    tables = open_tables(spark, source)
    is_training = admitted_before(from_year)
    warehouse = open_warehouse(spark, target)
    with warehouse.load() as load:
        fit_scorecard(
            load, extract_risk_factors(tables.admissions.filter(is_training), tables)
        )
    return score_risk(
        warehouse, extract_risk_factors(tables.admissions.filter(~is_training), tables)
    )


def _risk_factor_columns() -> dict[str, Column]:
    age = col("nu_idade_anos")
    return {
        "age": when(is_plausible_age(age), least(age - age % 5, lit(95))),
        "sex": normalize_sex("ds_sexo"),
        "disease_group": col("id_grupo"),
        "chronic_disease": col("chronic"),
        "bed_type": col("co_tipo_leito"),
        "icu_doublings": floor(log2("nu_dias_uti")),
        "elective": is_true("fl_internacao_eletiva"),
        "pregnant": is_true("fl_gestante"),
        "coverage": coverage_cohort(),
    }


def extract_risk_factors(admissions: DataFrame, tables: Tables) -> DataFrame:
    """Return each admission's id, its `died` label and one column per risk factor."""
    df = with_patient(
        admissions, tables.patients, "nu_idade_anos", "ds_sexo", among=tables.admissions
    )
    df = with_disease(df, tables.diseases, "id_grupo", "chronic")
    df = with_year_coverage(
        df.withColumn("year", admission_year()), tables.snapshots, "left"
    )
    factor_cols = (expr.alias(name) for name, expr in _risk_factor_columns().items())
    return df.select("id_internacao", is_true("fl_obito").alias("died"), *factor_cols)


def _cast_factors_to_levels(df: DataFrame) -> DataFrame:
    """Cast the factors to strings to match the scorecard, treating null as a separate level."""
    levels = {
        name: coalesce(col(name).cast("string"), lit("none"))
        for name in _risk_factor_columns()
    }
    return df.withColumns(levels)


def _map_levels_to_points(df: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Replace each factor's level with its scorecard points. Unseen levels score zero."""
    for name in _risk_factor_columns():
        points = scorecard.filter(col("factor") == name).select(
            col("level").alias(name), "points"
        )
        df = df.join(broadcast_if_small(points), name, "left")
        df = df.withColumn(name, zeroifnull("points")).drop("points")
    return df


def fit_scorecard(load: Load, admissions: DataFrame) -> None:
    """Fit the scorecard, write the points for each level and record the intercept (log odds)."""
    factors = list(_risk_factor_columns())
    deaths = col("deaths")
    count = col("admissions")
    counts_df = admissions.groupBy(factors).agg(
        admission_count(), count_if("died").alias("deaths")
    )
    level_counts = materialize(_cast_factors_to_levels(counts_df))
    totals = level_counts.agg(*sum_measures("admissions", "deaths")).first()
    base_rate = (totals.deaths + 0.5) / (totals.admissions + 1)
    base_log_odds = math.log(base_rate / (1 - base_rate))

    smoothed_rate = (F.sum(deaths) + PRIOR_ADMISSIONS * base_rate) / (
        F.sum(count) + PRIOR_ADMISSIONS
    )
    woe_df = materialize(
        level_counts.unpivot(["admissions", "deaths"], factors, "factor", "level")
        .groupBy("factor", "level")
        .agg((log(smoothed_rate / (1 - smoothed_rate)) - base_log_odds).alias("points"))
    )
    train_df = _map_levels_to_points(level_counts, woe_df).withColumns(
        {"label": deaths / count, "weight": count}
    )
    coefficients = fit_glm(train_df, factors, BINOMIAL).coefficients

    def get_coefficient(term: str, default: float = 0.0) -> float:
        return round(coefficients.get(term, default), COEFFICIENT_DIGITS)

    scale = coalesce(
        *(when(col("factor") == name, get_coefficient(name)) for name in factors)
    )
    load.replace(SCORECARD, woe_df.withColumn("points", scale * col("points")))
    load.record(SCORECARD, get_coefficient(INTERCEPT, base_log_odds))


def score_risk(warehouse: Warehouse, admissions: DataFrame) -> DataFrame:
    """Score the output of `extract_risk_factors` with the stored scorecard.

    The resulting `risk` is strictly between 0 and 1.
    """
    log_odds = sum(map(col, _risk_factor_columns()), lit(warehouse.progress(SCORECARD)))
    clipped_log_odds = least(greatest(log_odds, lit(-MAX_LOG_ODDS)), lit(MAX_LOG_ODDS))
    risk = (1 / (1 + exp(-clipped_log_odds))).alias("risk")
    scored_df = _map_levels_to_points(
        _cast_factors_to_levels(admissions), warehouse.read(SCORECARD)
    )
    return scored_df.select("id_internacao", "died", risk)
