"""Data profiling for admissions: volume, target diseases and breakdowns by attribute."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from sanimart.functions.numbers import safe_divide
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.reshaping import overall, union_all
from sanimart.plans.diseases import (
    FIRST_TARGET_CODE,
    LAST_TARGET_CODE,
    filter_by_code_range,
)
from sanimart.plans.measures import admission_count, sum_measures, standard_aggregates
from sanimart.sources.scratch import materialize
from sanimart.sources.warehouse import open_tables

ADMISSION_ATTRIBUTES = (
    "co_procedimento",
    "co_tipo_leito",
    "fl_internacao_eletiva",
    "fl_gestante",
)
FACILITY_ATTRIBUTES = ("id_estabelecimento", "ds_tipo_unidade", "ds_natureza_juridica")
PATIENT_ATTRIBUTES = ("ds_sexo", "ds_raca_cor", "ds_escolaridade")


def profile_volume_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return a one-row summary of admission count, date range and municipality coverage."""
    tables = open_tables(spark, source)
    municipality_stats_df = tables.admissions.groupBy("id_municipio").agg(
        admission_count(),
        F.min("dt_internacao").alias("first"),
        F.max("dt_internacao").alias("last"),
    )
    municipalities_df = tables.municipalities.select(
        "id_municipio", lit(True).alias("listed")
    )
    covered_count = count_if(col("listed") & col("admissions").isNotNull())
    unmatched_count = F.sum(when(col("listed").isNull(), col("admissions")))
    return municipality_stats_df.join(municipalities_df, "id_municipio", "full").agg(
        *sum_measures("admissions"),
        F.min("first").alias("first_admission"),
        F.max("last").alias("last_admission"),
        count("listed").alias("municipalities"),
        covered_count.alias("municipalities_covered"),
        safe_divide(covered_count, count("listed")).alias("covered_share"),
        zeroifnull(unmatched_count).alias("unplaced_admissions"),
    )


def profile_target_diseases(
    spark: SparkSession,
    source: str,
    first: str = FIRST_TARGET_CODE,
    last: str = LAST_TARGET_CODE,
) -> DataFrame:
    """Aggregate admissions, cost and deaths by disease category, for codes `first` to `last`."""
    tables = open_tables(spark, source)
    category_totals_df = tables.admissions.groupBy("id_cid10_categoria").agg(
        *standard_aggregates()
    )
    in_range_df = filter_by_code_range(category_totals_df, tables.diseases, first, last)
    code_totals_df = materialize(
        in_range_df.groupBy("co_categoria").agg(*sum_measures())
    )
    share = col("admissions") / overall(code_totals_df, F.sum("admissions"))
    return code_totals_df.withColumn("admission_share", share)


def admission_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate admissions, cost, deaths, mean stay and ICU days separately by each of ten attributes.

    Admissions are pre-aggregated by facility and by patient before the dimension joins, so each
    join key appears once regardless of how many admissions it has.
    """
    tables = open_tables(spark, source)
    agg_exprs: list[Column] = [
        *standard_aggregates(),
        F.sum("nu_dias_permanencia").alias("stay_days"),
        F.sum("nu_dias_uti").alias("icu_days"),
    ]

    def agg_and_join(dim_df: DataFrame, key: str) -> DataFrame:
        return (
            tables.admissions.groupBy(key)
            .agg(*agg_exprs)
            .join(broadcast_if_small(dim_df), key, "left")
        )

    admission_totals_df = tables.admissions.groupBy(*ADMISSION_ATTRIBUTES).agg(
        *agg_exprs
    )
    breakdown_dfs = [
        _aggregate_by_each_attribute(admission_totals_df, ADMISSION_ATTRIBUTES),
        _aggregate_by_each_attribute(
            agg_and_join(tables.facilities, "id_estabelecimento"), FACILITY_ATTRIBUTES
        ),
        _aggregate_by_each_attribute(
            agg_and_join(tables.patients, "id_paciente"), PATIENT_ATTRIBUTES
        ),
    ]
    mean_stay = (F.sum("stay_days") / F.sum("admissions")).alias("mean_stay")
    grouped = union_all(breakdown_dfs).groupBy("attribute", "value")
    return grouped.agg(*sum_measures(), mean_stay, *sum_measures("icu_days"))


def _aggregate_by_each_attribute(
    partial_totals_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    measure_cols = ["admissions", "total_cost", "deaths", "stay_days", "icu_days"]
    return (
        partial_totals_df.groupBy(*attributes)
        .agg(*sum_measures(*measure_cols))
        .withColumns({name: col(name).cast("string") for name in attributes})
        .unpivot(measure_cols, list(attributes), "attribute", "value")
    )
