"""Standard admission measures: admission count, total cost and death count."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, zeroifnull

MONEY_TOTAL_TYPE = "decimal(22,2)"
LAST_STUDY_YEAR, STUDY_YEARS = 2025, 5


def admission_year() -> Column:
    return F.year("dt_internacao").alias("year")


def admitted_before(year: int) -> Column:
    """Compare the date column directly so predicate pushdown can skip other years' Parquet files."""
    return col("dt_internacao") < date(year, 1, 1)


def in_study_period(
    last_year: int = LAST_STUDY_YEAR, years: int = STUDY_YEARS
) -> Column:
    """Return whether the admission falls in the `years` calendar years ending with `last_year`."""
    return ~admitted_before(last_year - years + 1) & admitted_before(last_year + 1)


def is_true(flag: str) -> Column:
    """Return the boolean column, treating null as false."""
    return coalesce(flag, lit(False))


def money_or_zero(amount: Column | str) -> Column:
    """Cast a monetary total to `MONEY_TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def admission_count() -> Column:
    return count("*").alias("admissions")


def total_cost() -> Column:
    return F.sum("vl_total_internacao").alias("total_cost")


def death_count() -> Column:
    return count_if("fl_obito").alias("deaths")


def standard_aggregates() -> list[Column]:
    """Return the `admissions`, `total_cost` and `deaths` aggregate expressions."""
    return [admission_count(), total_cost(), death_count()]


def sum_measures(*measures: str) -> list[Column]:
    """Return expressions that sum pre-aggregated measures, keeping their names and defaulting to 0."""
    return [
        (
            money_or_zero(F.sum(name))
            if name.endswith("cost")
            else zeroifnull(F.sum(name))
        ).alias(name)
        for name in measures or ("admissions", "total_cost", "deaths")
    ]


def municipality_year_totals(admissions: DataFrame) -> DataFrame:
    """Aggregate the standard measures by `id_municipio` of residence and `year` of admission.

    Most analyses start here: map-side aggregation reduces even the largest city to one row per year.
    """
    return admissions.groupBy("id_municipio", admission_year()).agg(
        *standard_aggregates()
    )
