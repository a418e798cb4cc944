"""Disease surveillance: seasonality and weekly outbreak detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from sanimart.functions.dates import explode_days, week_start
from sanimart.operators.reshaping import overall
from sanimart.plans.diseases import filter_by_disease_flag
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import death_count
from sanimart.sources.warehouse import open_tables


def waterborne_seasonality(spark: SparkSession, source: str) -> DataFrame:
    """Count waterborne admissions by region and calendar month, adjusting for days per month.

    `seasonal_index` is the month's daily case rate divided by the region's overall daily rate.
    """
    tables = open_tables(spark, source)
    admit_date = col("dt_internacao")
    bounds = tables.admissions.agg(
        F.min(admit_date).alias("first"), F.max(admit_date).alias("last")
    )
    date_spine = bounds.select(explode_days("first", "last").alias("dt_internacao"))
    month = F.month(admit_date).alias("month")

    # Explode each count across all twelve months so that months with no cases are zero-filled.
    cases = filter_by_disease_flag(tables.admissions, tables.diseases, "waterborne")
    month_cases = when(col("month") == col("admitted_in"), col("count")).otherwise(0)
    region_window = Window.partitionBy("co_regiao")
    region_daily_rate = F.sum("cases").over(region_window) / F.sum("days").over(
        region_window
    )
    return (
        with_municipality(cases, tables.municipalities, "co_regiao")
        .groupBy("co_regiao", month.alias("admitted_in"))
        .count()
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .groupBy("co_regiao", "month")
        .agg(F.sum(month_cases).alias("cases"))
        .join(date_spine.groupBy(month).agg(count("*").alias("days")), "month")
        .select("co_regiao", "month", "cases", "days")
        .withColumn("seasonal_index", col("cases") / col("days") / region_daily_rate)
    )


def outbreak_weeks(
    spark: SparkSession,
    source: str,
    baseline_weeks: int = 8,
    factor: float = 3,
    min_cases: int = 3,
) -> DataFrame:
    """Find weeks when a notifiable disease exceeds `factor` times its baseline in a municipality.

    The baseline is the rolling mean of the preceding calendar weeks, counting weeks with no cases
    as 0. Weeks too close to the start of the data to have a full baseline window are excluded.
    """
    tables = open_tables(spark, source)
    series_keys = ["id_municipio", "id_cid10_categoria"]
    baseline_days = 7 * baseline_weeks
    series_window = Window.partitionBy(*series_keys).orderBy(unix_date("week_start"))
    baseline_window = series_window.rangeBetween(-baseline_days, -1)
    min_week_start = overall(
        tables.admissions, date_add(F.min("dt_internacao"), baseline_days)
    )
    cases = col("cases")
    return (
        filter_by_disease_flag(tables.admissions, tables.diseases, "notifiable")
        .groupBy(*series_keys, week_start("dt_internacao").alias("week_start"))
        .agg(count("*").alias("cases"), death_count())
        .withColumn(
            "baseline", zeroifnull(F.sum(cases).over(baseline_window)) / baseline_weeks
        )
        .filter(col("week_start") >= min_week_start)
        .filter((cases >= min_cases) & (cases > factor * col("baseline")))
    )
