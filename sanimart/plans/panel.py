"""Municipality-year panel data: social indicators joined to the same year's hospital totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, year, zeroifnull

from sanimart.plans.diseases import with_disease
from sanimart.plans.measures import admission_year, standard_aggregates
from sanimart.plans.snapshots import MUNICIPALITY_YEAR, POPULATION, yearly_snapshots
from sanimart.sources.tables import Tables


def health_totals(tables: Tables) -> DataFrame:
    """Aggregate the standard, waterborne and chronic disease measures by municipality and `year`."""
    classified = with_disease(
        tables.admissions, tables.diseases, "waterborne", "chronic"
    )
    return classified.groupBy("id_municipio", admission_year()).agg(
        *standard_aggregates(),
        count_if("waterborne").alias("waterborne_admissions"),
        F.sum(when(col("waterborne"), col("vl_total_internacao"))).alias(
            "waterborne_cost"
        ),
        count_if(col("chronic") & col("fl_obito")).alias("chronic_deaths"),
    )


def yearly_investment(investments: DataFrame) -> DataFrame:
    """Return the total `investment` per municipality and `year`."""
    by_year = investments.groupBy("id_municipio", year("dt_referencia").alias("year"))
    return by_year.agg(F.sum("vl_investimento").alias("investment"))


def total_investment(investments: DataFrame) -> DataFrame:
    """Return the total `investment` per municipality."""
    return investments.groupBy("id_municipio").agg(
        F.sum("vl_investimento").alias("investment")
    )


def with_totals(df: DataFrame, measures: DataFrame, on: list[str]) -> DataFrame:
    """Left join `measures` to `df`, filling missing measures with 0."""
    return df.join(measures, on, "left").withColumns(_zero_fill_columns(measures, on))


def _zero_fill_columns(measures: DataFrame, join_keys: list[str]) -> dict[str, Column]:
    return {
        name: zeroifnull(name) for name in measures.columns if name not in join_keys
    }


def observations(snapshots: DataFrame, measures: DataFrame) -> DataFrame:
    """Join each municipality-year's snapshot to its admission measures, for computing rates.

    Municipalities without admissions are kept with zeros; those of unknown population are dropped.
    Years with no admissions anywhere are also dropped, as their hospital data is missing, not zero.
    """
    return (
        yearly_snapshots(snapshots)
        .join(measures, MUNICIPALITY_YEAR, "full")
        .withColumns(_zero_fill_columns(measures, MUNICIPALITY_YEAR))
        .withColumn("_in_year", F.sum("admissions").over(Window.partitionBy("year")))
        .filter((col("_in_year") > 0) & (col(POPULATION) > 0))
        .drop("_in_year")
    )
