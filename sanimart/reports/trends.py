"""Gap-filled time series of cost and deaths."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, inline, lag, lit, struct

from sanimart.functions.dates import explode_months, month_start
from sanimart.operators.reshaping import overall
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import (
    MONEY_TOTAL_TYPE,
    sum_measures,
    total_cost,
    standard_aggregates,
)
from sanimart.plans.panel import with_totals
from sanimart.sources.scratch import materialize
from sanimart.sources.tables import Tables
from sanimart.sources.warehouse import open_tables

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "semester": 6, "year": 12}


def trend_cost_deaths(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate admissions, cost and deaths by month, quarter, semester and year of admission."""
    admissions_df = open_tables(spark, source).admissions
    daily_df = materialize(
        admissions_df.groupBy("dt_internacao").agg(*standard_aggregates())
    )
    range_df = daily_df.agg(
        F.min("dt_internacao").alias("first"), F.max("dt_internacao").alias("last")
    )
    month_spine_df = range_df.select(
        explode_months(col("first"), col("last")).alias("dt_internacao")
    )

    month = month_start("dt_internacao")
    periods = [
        struct(
            lit(grain).alias("grain"),
            add_months(month, -((F.month(month) - 1) % num_months)).alias(
                "period_start"
            ),
        )
        for grain, num_months in MONTHS_PER_PERIOD.items()
    ]
    return (
        daily_df.unionByName(month_spine_df, allowMissingColumns=True)
        .select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(*sum_measures())
    )


def state_monthly_cost(tables: Tables) -> DataFrame:
    """Return `total_cost` for each `co_uf` and `month` that has admissions.

    Admissions with no matching municipality get a null `co_uf`.
    """
    joined_df = with_municipality(
        tables.admissions, tables.municipalities, "co_uf", how="left"
    )
    return joined_df.groupBy("co_uf", month_start("dt_internacao").alias("month")).agg(
        total_cost()
    )


def trend_change_and_cumulative(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly cost per state with month-over-month change, year-over-year change and running total."""
    tables = open_tables(spark, source)
    costs_df = materialize(state_monthly_cost(tables).filter(col("co_uf").isNotNull()))
    month_range = overall(
        costs_df, struct(F.min("month").alias("first"), F.max("month").alias("last"))
    )
    state_months_df = (
        tables.municipalities.select("co_uf")
        .distinct()
        .withColumn("span", month_range)
        .select(
            "co_uf", explode_months(col("span.first"), col("span.last")).alias("month")
        )
    )
    cost = col("total_cost")
    state_window = Window.partitionBy("co_uf").orderBy("month")
    return with_totals(state_months_df, costs_df, ["co_uf", "month"]).withColumns(
        {
            "monthly_change": (cost - lag(cost, 1).over(state_window)).cast(
                MONEY_TOTAL_TYPE
            ),
            "yearly_change": (cost - lag(cost, 12).over(state_window)).cast(
                MONEY_TOTAL_TYPE
            ),
            "cumulative_cost": F.sum(cost).over(state_window).cast(MONEY_TOTAL_TYPE),
        }
    )
