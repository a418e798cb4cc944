"""Hospital billing audits: cost outliers, cost concentration and stratified sampling."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit

from sanimart.functions.numbers import ceil_div, safe_divide
from sanimart.operators.joins import lookup_join
from sanimart.operators.numbering import number_rows
from sanimart.operators.quantiles import exact_quantiles
from sanimart.operators.sampling import stratified_sample
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import (
    MONEY_TOTAL_TYPE,
    admission_count,
    admission_year,
    sum_measures,
    total_cost,
)
from sanimart.sources.scratch import materialize
from sanimart.sources.warehouse import open_tables

COST = "vl_total_internacao"
QUARTILES = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}


def cost_outliers(
    spark: SparkSession, source: str, min_admissions: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return admissions whose cost is a high outlier for their procedure.

    The threshold is Q3 + `iqr_multiplier` * IQR, computed from exact quartiles.
    """
    admissions = open_tables(spark, source).admissions
    quartiles = exact_quantiles(
        admissions, "co_procedimento", COST, QUARTILES, bucket_width=100
    )
    baselines = materialize(quartiles.filter(col("size") >= min_admissions))
    q1, q3 = (col(name) for name in QUARTILES)
    excess = (col(COST) - q3 - iqr_multiplier * (q3 - q1)).cast(MONEY_TOTAL_TYPE)
    return (
        lookup_join(
            admissions,
            baselines,
            "co_procedimento",
            spread_by="id_internacao",
            how="inner",
        )
        .select(
            "id_internacao", "co_procedimento", COST, *QUARTILES, excess.alias("excess")
        )
        .filter(col("excess") > 0)
    )


def cost_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Return spending and its cumulative share per patient percentile, ranked by descending cost."""
    patient_totals = (
        open_tables(spark, source)
        .admissions.filter(col("id_paciente").isNotNull())
        .groupBy("id_paciente")
        .agg(admission_count(), total_cost())
    )
    ranked, patient_count = number_rows(
        patient_totals, [desc("total_cost"), "id_paciente"], "position"
    )
    percentile = ceil_div(100 * col("position"), lit(max(patient_count, 1))).cast("int")
    percentiles = ranked.groupBy(percentile.alias("percentile")).agg(
        count("*").alias("patients"),
        *sum_measures("admissions", "total_cost"),
        F.min("total_cost").alias("lowest_cost"),
    )
    # Unpartitioned windows are safe here because there are at most 100 rows.
    running_window = Window.orderBy("percentile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = safe_divide(
        F.sum("total_cost").over(running_window), F.sum("total_cost").over(full_window)
    )
    return percentiles.withColumn("cumulative_share", share)


def audit_sample(
    spark: SparkSession, source: str, size: int = 30, seed: int = 0
) -> DataFrame:
    """Return a reproducible admission sample stratified by state and year, with sampling weights."""
    tables = open_tables(spark, source)
    admissions_with_state = with_municipality(
        tables.admissions, tables.municipalities, "co_uf", how="left"
    )
    sampling_frame = admissions_with_state.select(
        "id_internacao", "co_uf", admission_year(), COST
    )
    sample = stratified_sample(
        sampling_frame, ["co_uf", "year"], "id_internacao", size, seed
    )
    return sample.withColumn(
        "weight", col("stratum_size") / least("stratum_size", lit(size))
    )
