"""Sewage coverage analysis: gaps to the state mean and imputation of missing years."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, last, struct, when

from sanimart.functions.numbers import safe_divide
from sanimart.functions.text import first_matching_label
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import municipality_year_totals
from sanimart.plans.snapshots import (
    COVERAGE,
    MUNICIPALITY_YEAR,
    POPULATION,
    yearly_snapshots,
)
from sanimart.sources.warehouse import open_tables


def with_state_mean(snapshots: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add `state_mean` and `gap` to yearly snapshots with non-null coverage and positive population.

    The mean is population-weighted. The gap is computed from exact sums, so it is exactly 0 for a
    municipality at the mean, and positive for one below it.
    """
    coverage = col(COVERAGE)
    population = col(POPULATION)
    state_year_window = Window.partitionBy("co_uf", "year")
    weighted_sum = F.sum(coverage * population).over(state_year_window)
    state_population = F.sum(population).over(state_year_window)
    valid_snapshots = snapshots.filter(coverage.isNotNull() & (population > 0))
    return with_municipality(valid_snapshots, municipalities, "co_uf").withColumns(
        {
            "state_mean": safe_divide(weighted_sum, state_population),
            "gap": safe_divide(
                weighted_sum - coverage * state_population, state_population
            ),
        }
    )


def state_mean_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Compare each municipality's yearly sewage coverage with its state's population-weighted mean."""
    tables = open_tables(spark, source)
    return with_state_mean(
        yearly_snapshots(tables.snapshots), tables.municipalities
    ).select(
        *MUNICIPALITY_YEAR,
        "co_uf",
        col(COVERAGE).alias("coverage"),
        col(POPULATION).alias("population"),
        "state_mean",
        "gap",
    )


def fill_indicator_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return sewage coverage and its imputation `method` for each municipality-year with admissions.

    Missing values are linearly interpolated between the nearest observed years, or forward- or
    back-filled when there are observations on only one side.
    """
    tables = open_tables(spark, source)
    known_coverage = (
        yearly_snapshots(tables.snapshots).select(*MUNICIPALITY_YEAR, COVERAGE).dropna()
    )
    observed = col(COVERAGE).cast("double")
    data_point = when(observed.isNotNull(), struct("year", observed.alias("value")))
    municipality_window = Window.partitionBy("id_municipio")
    nearest_points = {
        "before": last(data_point, ignorenulls=True).over(
            municipality_window.orderBy("year")
        ),
        "after": last(data_point, ignorenulls=True).over(
            municipality_window.orderBy(desc("year"))
        ),
    }

    before, after = col("before"), col("after")
    interpolation_weight = safe_divide(
        col("year") - before.year, after.year - before.year
    )
    estimates = {
        "observed": observed,
        "interpolated": before.value
        + (after.value - before.value) * interpolation_weight,
        "carried": coalesce(before.value, after.value),
    }
    method_conditions = {name: value.isNotNull() for name, value in estimates.items()}
    return (
        municipality_year_totals(tables.admissions)
        .join(known_coverage, MUNICIPALITY_YEAR, "full")
        .withColumns(nearest_points)
        .filter(col("admissions").isNotNull())
        .select(
            *MUNICIPALITY_YEAR,
            "admissions",
            coalesce(*estimates.values()).alias("coverage"),
            first_matching_label(method_conditions, otherwise="none").alias("method"),
        )
    )
