"""Forecast hospital spending by state."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    median,
    month,
    nullifzero,
    when,
    zeroifnull,
)

from sanimart.functions.dates import explode_months, month_index
from sanimart.functions.numbers import safe_divide
from sanimart.operators.reshaping import overall
from sanimart.plans.panel import with_totals
from sanimart.reports.trends import state_monthly_cost
from sanimart.sources.scratch import materialize
from sanimart.sources.warehouse import open_tables


def forecast_state_cost(
    spark: SparkSession, source: str, year: int = 2025, half_life_months: float = 24
) -> DataFrame:
    """Forecast each state's monthly spending in `year` from prior months, alongside the actuals.

    State-level series are noisy, so seasonality and trend are estimated per region. The regional
    forecast is allocated by each state's median share, which is robust to outliers such as an
    epidemic. All prior months are used; trend weights decay with a half-life of `half_life_months`.
    """
    tables = open_tables(spark, source)
    costs_df = materialize(state_monthly_cost(tables))
    january = lit(date(year, 1, 1))
    december = lit(date(year, 12, 1))
    state_months_df = (
        tables.municipalities.groupBy("co_uf")
        .agg(F.min("co_regiao").alias("co_regiao"))
        .withColumn("first", least(overall(costs_df, F.min("month")), january))
        .withColumn("month", explode_months(col("first"), december))
        .withColumn("t", month_index("month") - month_index(january))
    )
    series_df = with_totals(state_months_df, costs_df, ["co_uf", "month"])
    historical_cost = when(col("t") < 0, col("total_cost"))
    return (
        _with_forecast(
            _with_seasonal_index(series_df.withColumn("history", historical_cost)),
            half_life_months,
        )
        .filter(col("t") >= 0)
        .select(
            "co_uf", "month", col("total_cost").alias("actual_cost"), "forecast_cost"
        )
    )


def _with_seasonal_index(series_df: DataFrame) -> DataFrame:
    """Add `regional` cost and `season`, the month's median ratio to the 12-month moving average."""
    region_month_window = Window.partitionBy("co_regiao", "t")
    rolling_window = Window.partitionBy("co_uf").orderBy("t").rowsBetween(-6, 5)
    calendar_month_window = Window.partitionBy("co_uf", month("month"))
    moving_avg = when(
        count("regional").over(rolling_window) == 12,
        avg("regional").over(rolling_window),
    )
    median_ratio = nullifzero(median("relative").over(calendar_month_window))
    return (
        series_df.withColumn(
            "regional", F.sum("history").over(region_month_window).cast("double")
        )
        .withColumn("relative", safe_divide(col("regional"), moving_avg))
        .withColumn("season", coalesce(median_ratio, lit(1.0)))
    )


def _with_forecast(series_df: DataFrame, half_life: float) -> DataFrame:
    """Add `forecast_cost`, the product of regional linear trend, seasonal index and state share."""
    state_window = Window.partitionBy("co_uf")
    t = col("t")
    level = col("regional") / col("season")
    weight = when(t < 0, 2 ** (t / half_life))

    def weighted_avg(value: Column) -> Column:
        return F.sum(weight * value).over(state_window) / F.sum(weight).over(
            state_window
        )

    slope = safe_divide(
        weighted_avg(t * level) - weighted_avg(t) * weighted_avg(level),
        weighted_avg(t * t) - weighted_avg(t) ** 2,
    )
    trend = weighted_avg(level) + zeroifnull(slope) * (t - weighted_avg(t))
    state_share = median(safe_divide(col("history"), col("regional"))).over(
        state_window
    )
    forecast = F.round(trend * col("season") * state_share, 2)
    return series_df.withColumn("forecast_cost", greatest(forecast, lit(0.0)))
