"""Compare in-hospital mortality while accounting for case mix and random variation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    percentile,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from sanimart.analysis.sanitation import build_chronic_cohorts
from sanimart.functions.demographics import age_band_id, age_band_label
from sanimart.functions.numbers import safe_divide
from sanimart.functions.text import first_matching_label
from sanimart.model import HIGH_COVERAGE, LOW_COVERAGE
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.numbering import number_rows
from sanimart.operators.reshaping import overall
from sanimart.plans.diseases import filter_by_disease_flag, with_disease
from sanimart.plans.measures import (
    admission_count,
    admission_year,
    death_count,
    sum_measures,
)
from sanimart.plans.patients import with_patient
from sanimart.plans.snapshots import with_cohort
from sanimart.sources.scratch import materialize
from sanimart.sources.tables import Tables
from sanimart.sources.warehouse import open_tables


def _compute_observed_and_expected_deaths(tables: Tables, group_col: str) -> DataFrame:
    """Return observed and expected deaths by `group_col`, with the binomial `variance`.

    Uses indirect standardization: each admission's probability of death is the national mortality
    rate for its disease group and age band.
    """
    age_band = age_band_id(col("nu_idade_anos")).alias("age_band")
    with_age_df = with_patient(tables.admissions, tables.patients, age_band)
    stratum_window = Window.partitionBy("id_grupo", "age_band")
    rate = col("rate")
    admissions = col("admissions")
    return (
        with_disease(with_age_df, tables.diseases, "id_grupo")
        .groupBy(group_col, "id_grupo", "age_band")
        .agg(admission_count(), death_count())
        .withColumn(
            "rate",
            F.sum("deaths").over(stratum_window)
            / F.sum(admissions).over(stratum_window),
        )
        .groupBy(group_col)
        .agg(
            *sum_measures("admissions"),
            F.sum("deaths").alias("observed_deaths"),
            F.sum(admissions * rate).alias("expected_deaths"),
            F.sum(admissions * rate * (1 - rate)).alias("variance"),
        )
        .withColumn(
            "mortality_ratio",
            safe_divide(col("observed_deaths"), col("expected_deaths")),
        )
    )


def standardized_mortality(spark: SparkSession, source: str) -> DataFrame:
    """Return each municipality's standardized mortality ratio, adjusted for age and disease."""
    return _compute_observed_and_expected_deaths(
        open_tables(spark, source), "id_municipio"
    ).drop("variance")


def facility_mortality_signals(
    spark: SparkSession, source: str, limit: float = 3.0
) -> DataFrame:
    """Return observed and expected deaths by facility, flagging those outside the control limits.

    A municipality's excess deaths may be due to its hospital rather than its sanitation. `z_score`
    is the excess in standard deviations; `signal` is 'high' above `limit` and 'low' below `-limit`.
    """
    tables = open_tables(spark, source)
    facility_names_df = tables.facilities.select(
        "id_estabelecimento", "ds_estabelecimento"
    )
    excess_deaths = col("observed_deaths") - col("expected_deaths")
    signal_conditions = {"high": col("z_score") > limit, "low": col("z_score") < -limit}
    return (
        broadcast_if_small(facility_names_df)
        .join(
            _compute_observed_and_expected_deaths(tables, "id_estabelecimento"),
            "id_estabelecimento",
        )
        .withColumn("z_score", safe_divide(excess_deaths, sqrt("variance")))
        .withColumn("signal", first_matching_label(signal_conditions))
        .drop("variance")
    )


def _cohort_counts() -> list[Column]:
    """Return aggregates for `low_admissions`, `low_deaths`, `high_admissions` and `high_deaths`."""

    def sum_for_cohort(cohort: str, measure: str) -> Column:
        cohort_value = when(col("cohort") == cohort, col(measure)).otherwise(0)
        return F.sum(cohort_value).alias(f"{cohort}_{measure}")

    return [
        sum_for_cohort(cohort, name)
        for cohort in ("low", "high")
        for name in ("admissions", "deaths")
    ]


def bootstrap_mortality_gap(
    spark: SparkSession, source: str, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Return one row with the chronic death rate gap (low minus high coverage) and its 95% CI.

    Admissions within a municipality are not independent, so this is a cluster bootstrap over
    municipalities, each pre-aggregated to four counts. Sampling is hash-based, so the confidence
    interval is deterministic.
    """
    cohorts_df = build_chronic_cohorts(
        open_tables(spark, source), LOW_COVERAGE, HIGH_COVERAGE
    )
    counts_df = cohorts_df.groupBy("id_municipio").agg(*_cohort_counts())
    units_df, num_units = number_rows(counts_df, ["id_municipio"], "unit")

    def death_rate(cohort: str) -> Column:
        return safe_divide(F.sum(f"{cohort}_deaths"), F.sum(f"{cohort}_admissions"))

    gap = (death_rate("low") - death_rate("high")).alias("gap")
    samples_df = spark.range(resamples * num_units).select(
        floor(col("id") / num_units).alias("resample"),
        (pmod(xxhash64(lit(seed), "id"), lit(num_units)) + 1).alias("unit"),
    )
    gaps_df = (
        samples_df.join(broadcast_if_small(units_df), "unit")
        .groupBy("resample")
        .agg(gap)
    )
    return gaps_df.agg(percentile("gap", [0.025, 0.975]).alias("bounds")).select(
        lit(num_units).cast("bigint").alias("municipalities"),
        overall(units_df, gap).alias("gap"),
        col("bounds")[0].alias("lower_bound"),
        col("bounds")[1].alias("upper_bound"),
    )


def mortality_gap_by_age(spark: SparkSession, source: str) -> DataFrame:
    """Decompose the gap in chronic death rates between low and high coverage by age band.

    `mix_effect` is the part due to the cohorts' different age distributions, and `rate_effect` the
    part due to different age-specific death rates (Kitagawa, 1955). Summed over all rows, they equal
    the total gap. An age band present in only one cohort is attributed to `mix_effect`.
    """
    tables = open_tables(spark, source)
    chronic_df = filter_by_disease_flag(tables.admissions, tables.diseases, "chronic")
    cohorts_df = with_cohort(
        chronic_df.withColumn("year", admission_year()), tables.snapshots
    )
    age_band = age_band_label(col("nu_idade_anos")).alias("age_band")
    age_bands_df = materialize(
        with_patient(
            cohorts_df, tables.patients, "nu_idade_anos", among=tables.admissions
        )
        .withColumns(
            {"admissions": lit(1), "deaths": when(col("fl_obito"), 1).otherwise(0)}
        )
        .groupBy(age_band)
        .agg(*_cohort_counts())
    )

    def share(cohort: str) -> Column:
        admissions = col(f"{cohort}_admissions")
        return safe_divide(admissions, overall(age_bands_df, F.sum(admissions)))

    def coalesce_rates(*cohorts: str) -> Column:
        rates = (
            safe_divide(col(f"{name}_deaths"), col(f"{name}_admissions"))
            for name in cohorts
        )
        return coalesce(*rates)

    low_rate = coalesce_rates("low", "high")
    high_rate = coalesce_rates("high", "low")
    return age_bands_df.withColumns(
        {
            "mix_effect": (share("low") - share("high")) * (low_rate + high_rate) / 2,
            "rate_effect": (low_rate - high_rate) * (share("low") + share("high")) / 2,
        }
    )
