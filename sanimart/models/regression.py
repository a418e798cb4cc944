"""Regressions of deaths and waterborne admissions on sanitation, adjusted for confounders."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    exp,
    lit,
    log,
    struct,
    when,
)

from sanimart.functions.demographics import normalize_sex, is_plausible_age
from sanimart.functions.numbers import per_100k, slope
from sanimart.model import LOW_COVERAGE
from sanimart.models.glm import BINOMIAL, INTERCEPT, POISSON, GlmFit, fit_glm
from sanimart.plans.diseases import filter_by_disease_flag
from sanimart.plans.measures import admission_year
from sanimart.plans.panel import health_totals, observations
from sanimart.plans.patients import with_patient
from sanimart.plans.snapshots import (
    COVERAGE,
    INCOME,
    POPULATION,
    WATER,
    with_year_coverage,
)
from sanimart.sources.scratch import materialize
from sanimart.sources.warehouse import open_tables

# Coverage is collinear with the fixed effects if less than this share of its variance remains.
COLLINEARITY_TOLERANCE = 1e-10


def _indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def adjusted_death_odds(
    spark: SparkSession, source: str, below: float = LOW_COVERAGE
) -> DataFrame:
    """Estimate odds ratios of death in chronic-disease admissions for low coverage and confounders.

    Admissions with identical covariates and outcome are aggregated into one weighted row. This
    preserves the logistic regression likelihood and reduces the input to a few thousand rows.
    """
    tables = open_tables(spark, source)
    valid_patients_df = tables.patients.filter(is_plausible_age(col("nu_idade_anos")))
    chronic_df = filter_by_disease_flag(tables.admissions, tables.diseases, "chronic")
    with_coverage_df = with_year_coverage(
        chronic_df.withColumn("year", admission_year()), tables.snapshots
    )
    enriched_df = with_patient(
        with_coverage_df,
        valid_patients_df,
        "nu_idade_anos",
        "ds_sexo",
        how="inner",
        among=tables.admissions,
    )
    terms = {
        "low_coverage": _indicator(col(COVERAGE) < below),
        "age_decades": col("nu_idade_anos") / 10,
        "male": _indicator(normalize_sex("ds_sexo") == "M"),
        "icu": _indicator(col("nu_dias_uti") > 0),
        "elective": _indicator(col("fl_internacao_eletiva")),
    }
    train_df = (
        enriched_df.withColumns({**terms, "label": _indicator(col("fl_obito"))})
        .groupBy(*terms, "label")
        .agg(count("*").alias("weight"))
    )
    return _exponentiate_coefficients(
        spark, fit_glm(train_df, list(terms), BINOMIAL), list(terms), "odds_ratio"
    )


def waterborne_rate_model(
    spark: SparkSession, source: str, base_year: int = 2022
) -> DataFrame:
    """Estimate rate ratios of waterborne admissions by Poisson regression over municipality-years.

    Ratios are per ten percentage points of sewage or water coverage, per unit of log income and per
    year. The intercept is the per capita rate at zero coverage and an income of 1,000 in `base_year`.
    """
    tables = open_tables(spark, source)
    terms = {
        "sewage": col(COVERAGE).cast("double") / 10,
        "water": col(WATER).cast("double") / 10,
        "log_income": log(col(INCOME).cast("double") / 1000),
        "year": col("year") - base_year,
    }
    train_df = (
        observations(tables.snapshots, health_totals(tables))
        .dropna(subset=[COVERAGE, WATER])
        .filter(col(INCOME) > 0)
        .select(
            *(term.alias(name) for name, term in terms.items()),
            col("waterborne_admissions").alias("label"),
            POPULATION,
            lit(1).alias("weight"),
        )
    )
    fit = fit_glm(train_df, list(terms), POISSON, exposure=POPULATION)
    return _exponentiate_coefficients(spark, fit, list(terms), "rate_ratio")


def _exponentiate_coefficients(
    spark: SparkSession, fit: GlmFit, terms: list[str], output_col: str
) -> DataFrame:
    """Return one row per term with its exponentiated coefficient, or null if it has none."""
    term_structs = [
        struct(
            lit(term).alias("term"),
            exp(lit(fit.coefficients.get(term))).alias(output_col),
            lit(fit.observations).cast("bigint").alias("observations"),
        )
        for term in (INTERCEPT, *terms)
    ]
    return spark.tvf.inline(array(*term_structs))


def coverage_fixed_effects(spark: SparkSession, source: str) -> DataFrame:
    """Return one row with the fixed-effects slope of waterborne admissions per 100,000 on coverage.

    `slope` includes municipality and year fixed effects, which absorb time-invariant differences
    between municipalities and nationwide shocks. `pooled_slope` omits both, for comparison.
    """
    tables = open_tables(spark, source)
    panel_df = materialize(
        observations(tables.snapshots, health_totals(tables))
        .filter(col(COVERAGE).isNotNull())
        .select(
            "id_municipio",
            "year",
            col(COVERAGE).cast("double").alias("x"),
            per_100k("waterborne_admissions", POPULATION).alias("y"),
        )
    )
    return panel_df.agg(
        count("*").alias("observations"),
        count_distinct("id_municipio").alias("municipalities"),
        count_distinct("year").alias("years"),
        lit(fit_two_way_fixed_effects(panel_df)).cast("double").alias("slope"),
        slope(col("y"), col("x")).alias("pooled_slope"),
    )


def fit_two_way_fixed_effects(panel_df: DataFrame) -> float | None:
    """Return the exact least-squares slope of `y` on `x` with municipality and year fixed effects.

    Demeaning by municipality absorbs the many municipality effects, even in an unbalanced panel.
    The few year effects remain as dummy columns, and Spark aggregates their normal equations, one
    row per year. Solving these partials the year effects out of `x` and `y` (Frisch-Waugh-Lovell).
    """
    years = sorted(row.year for row in panel_df.select("year").distinct().collect())
    if not years:
        return None
    municipality_window = Window.partitionBy("id_municipio")

    def demean(value: Column) -> Column:
        is_constant = F.min(value).over(municipality_window) == F.max(value).over(
            municipality_window
        )
        return when(is_constant, 0.0).otherwise(
            value - avg(value).over(municipality_window)
        )

    year_dummies = {
        f"in_{year}": demean(_indicator(col("year") == year)) for year in years
    }
    x, y = col("x"), col("y")
    yearly_sums_df = (
        panel_df.withColumns({"x": demean(x), "y": demean(y), **year_dummies})
        .groupBy("year")
        .agg(*(F.sum(value) for value in (x * x, x * y, x, y, *year_dummies)))
    )
    normal_equations = np.array(sorted(yearly_sums_df.collect()))[:, 1:]
    xx, xy, x_by_year, y_by_year = normal_equations[:, :4].T
    year_effects_on_x = np.linalg.lstsq(
        normal_equations[:, 4:], x_by_year, rcond=1e-12
    )[0]
    residual_ss = xx.sum() - year_effects_on_x @ x_by_year
    if residual_ss <= COLLINEARITY_TOLERANCE * xx.sum():
        return None
    return float((xy.sum() - year_effects_on_x @ y_by_year) / residual_ss)
