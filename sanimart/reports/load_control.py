"""ETL monitoring reports: monthly load volume and load delay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from sanimart.functions.dates import month_index, month_start, year_month
from sanimart.plans.measures import admission_count
from sanimart.sources.tables import Tables
from sanimart.sources.warehouse import open_tables


def loads_by_month(admissions_df: DataFrame) -> DataFrame:
    """Return the row count and latest load time per load month, for batch or streaming input."""
    return (
        admissions_df.groupBy(month_start("dt_carga_etl").alias("mes_referencia"))
        .agg(
            count("*").alias("registros_processados"),
            F.max("dt_carga_etl").alias("last_loaded_at"),
        )
        .withColumn("mes_referencia", year_month("mes_referencia"))
    )


def monthly_load_control(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Count admissions per load month. Rows with no load time are grouped under a null month."""
    return loads_by_month(open_tables(spark, source).admissions).drop("last_loaded_at")


def load_delay(spark: SparkSession, source: str) -> DataFrame:
    """Compute each admission month's completeness by load delay, to show when its data is complete."""
    month_window = Window.partitionBy("admission_month")
    running_total = F.sum("admissions").over(
        month_window.orderBy(asc_nulls_last("delay_months"))
    )
    delay_months = month_index("dt_carga_etl") - month_index("dt_internacao")
    admission_month = month_start("dt_internacao")
    admissions_df = open_tables(spark, source).admissions
    return (
        admissions_df.groupBy(
            admission_month.alias("admission_month"), delay_months.alias("delay_months")
        )
        .agg(admission_count())
        .withColumn("loaded_so_far", running_total)
        .withColumn(
            "completeness",
            col("loaded_so_far") / F.sum("admissions").over(month_window),
        )
    )
