"""Fast aggregates over large admission tables, accurate enough for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from sanimart.operators.reshaping import overall
from sanimart.plans.diseases import with_disease
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import admission_count, admission_year, sum_measures
from sanimart.sources.scratch import materialize
from sanimart.sources.warehouse import open_tables, publish

PATIENT_SKETCHES = "patient_sketches"

# 2^13 registers give a standard error of about 1% in 8 KiB.
SKETCH_REGISTER_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2500


def approx_distinct_patients(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch of patients per state and year, and estimate distinct counts."""
    tables = open_tables(spark, source)
    identified_admissions = tables.admissions.filter(col("id_paciente").isNotNull())
    sketch = hll_sketch_agg("id_paciente", SKETCH_REGISTER_BITS).alias("sketch")
    sketches = (
        with_municipality(identified_admissions, tables.municipalities, "co_uf")
        .groupBy("co_uf", admission_year())
        .agg(admission_count(), sketch)
    )
    return estimate_patients_from_sketches(publish(sketches, PATIENT_SKETCHES, target))


def estimate_patients_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients over a state and year cube, without scanning admissions."""
    level = lit(["state_year", "state", "year", "total"])[grouping_id().cast("int")]
    patient_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.cube("co_uf", "year")
        .agg(
            level.alias("level"),
            *sum_measures("admissions"),
            patient_count.alias("patients"),
        )
        .select("level", "co_uf", "year", "admissions", "patients")
    )


def approx_cost_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate percentiles of cost and length of stay per disease chapter and year."""
    tables = open_tables(spark, source)
    percentile_specs = {
        "cost": ("vl_total_internacao", (50, 90, 99)),
        "stay": ("nu_dias_permanencia", (50, 90)),
    }
    agg_exprs = []
    for name, (column, percents) in percentile_specs.items():
        probabilities = [percent / 100 for percent in percents]
        values = percentile_approx(column, probabilities, QUANTILE_ACCURACY)
        agg_exprs += [
            values[i].alias(f"{name}_p{percent}") for i, percent in enumerate(percents)
        ]
    with_chapter = with_disease(tables.admissions, tables.diseases, "id_capitulo")
    return with_chapter.groupBy("id_capitulo", admission_year()).agg(
        admission_count(), *agg_exprs
    )


def frequent_treatments(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Return the diagnosis-procedure pairs that make up at least `min_share` of admissions.

    Counts are exact. The code lists bound the cardinality of the pairs, so map-side aggregation is
    effective and partial counts merge in parallel. A frequency sketch would merge in a single task.
    """
    group_cols = ["id_cid10_categoria", "co_procedimento"]
    treatments = open_tables(spark, source).admissions.dropna(subset=group_cols)
    counts = materialize(treatments.groupBy(group_cols).agg(admission_count()))
    with_total = counts.withColumn(
        "total_admissions", overall(counts, F.sum("admissions"))
    )
    return with_total.filter(col("admissions") / col("total_admissions") >= min_share)
