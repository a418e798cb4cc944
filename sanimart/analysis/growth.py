"""Decomposition of year-over-year growth in hospital spending."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from sanimart.functions.numbers import to_cents
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import (
    admission_count,
    admission_year,
    sum_measures,
    total_cost,
)
from sanimart.sources.warehouse import open_tables


def cost_growth_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each state's year-over-year spending growth into volume, procedure mix and price.

    `constant_price_cost` values a year's admissions at each procedure's prior-year mean cost,
    falling back to the current year for new procedures. The product of the indices is the growth
    factor. An index is null unless its denominator is positive.
    """
    tables = open_tables(spark, source)

    def prior_year_value(column: str, *partition_cols: str) -> Column:
        return F.max(column).over(
            Window.partitionBy(*partition_cols).orderBy("year").rangeBetween(-1, -1)
        )

    def index_ratio(value: Column, base: Column) -> Column:
        return when(base > 0, value.cast("double") / base)

    admissions = col("admissions")
    cost = col("total_cost")
    prior_cost, prior_admissions = (
        prior_year_value(name, "co_uf", "co_procedimento")
        for name in ("total_cost", "admissions")
    )
    repriced_cents = coalesce(
        to_cents(prior_cost).cast("double") * admissions / prior_admissions,
        to_cents(cost),
    )
    constant_price_cost = col("constant_price_cost")
    volume_index = admissions / col("previous_admissions")
    return (
        with_municipality(tables.admissions, tables.municipalities, "co_uf")
        .groupBy("co_uf", "co_procedimento", admission_year())
        .agg(admission_count(), total_cost())
        .withColumn("repriced", repriced_cents)
        .groupBy("co_uf", "year")
        .agg(
            *sum_measures("admissions", "total_cost"),
            F.sum("repriced").alias("repriced")
        )
        .withColumn("previous_admissions", prior_year_value("admissions", "co_uf"))
        .withColumn("previous_cost", prior_year_value("total_cost", "co_uf"))
        .dropna(subset="previous_admissions")
        .withColumn("constant_price_cost", col("repriced") / 100)
        .withColumn("volume_index", volume_index)
        .withColumn(
            "mix_index",
            index_ratio(constant_price_cost, col("previous_cost") * volume_index),
        )
        .withColumn("price_index", index_ratio(cost, constant_price_cost))
        .drop("repriced")
    )
