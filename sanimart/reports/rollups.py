"""Totals at every level of a hierarchy. Admissions are pre-aggregated before each rollup."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    desc,
    grouping_id,
    lit,
    row_number,
    when,
)

from sanimart.functions.numbers import safe_divide
from sanimart.plans.diseases import filter_by_disease_flag, with_disease
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import (
    municipality_year_totals,
    sum_measures,
    standard_aggregates,
)
from sanimart.sources.warehouse import open_tables


def _rollup_level(*level_names: str) -> Column:
    """Label each rollup row with its level, given `level_names` ordered from finest to coarsest.

    The label distinguishes a subtotal from a group whose key is null.
    """
    return lit(list(level_names))[bit_count(grouping_id())].alias("level")


def rollup_geography(spark: SparkSession, source: str) -> DataFrame:
    """Roll up admissions, cost and deaths by municipality, health region, state, region and overall."""
    tables = open_tables(spark, source)
    rollup_cols = ["co_regiao", "co_uf", "co_regiao_saude", "id_municipio"]
    municipality_totals_df = tables.admissions.groupBy("id_municipio").agg(
        *standard_aggregates()
    )
    return (
        with_municipality(
            municipality_totals_df, tables.municipalities, *rollup_cols[:-1]
        )
        .rollup(*rollup_cols)
        .agg(
            _rollup_level("municipality", "health_region", "state", "region", "total"),
            *sum_measures()
        )
        .select("level", *rollup_cols, "admissions", "total_cost", "deaths")
    )


def rollup_icd(spark: SparkSession, source: str) -> DataFrame:
    """Roll up admissions, cost and deaths by ICD category, group and chapter, including unclassified."""
    tables = open_tables(spark, source)
    rollup_cols = ["id_capitulo", "id_grupo", "id_categoria"]
    code_cols = {
        "category": "co_categoria",
        "group": "co_grupo",
        "chapter": "co_capitulo",
    }
    level = _rollup_level(*code_cols, "total")
    level_code = coalesce(
        *(when(level == name, F.min(code_col)) for name, code_col in code_cols.items())
    )
    category_totals_df = tables.admissions.groupBy("id_cid10_categoria").agg(
        *standard_aggregates()
    )
    return (
        with_disease(
            category_totals_df, tables.diseases, *rollup_cols, *code_cols.values()
        )
        .rollup(*rollup_cols)
        .agg(level, level_code.alias("code"), *sum_measures())
        .select("level", *rollup_cols, "code", "admissions", "total_cost", "deaths")
    )


def top_municipalities(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Return the municipalities with the highest waterborne-disease cost per state and year."""
    tables = open_tables(spark, source)
    totals_df = municipality_year_totals(
        filter_by_disease_flag(tables.admissions, tables.diseases, "waterborne")
    )
    state_year_window = Window.partitionBy("co_uf", "year")
    ranking = row_number().over(
        state_year_window.orderBy(desc("total_cost"), "id_municipio")
    )
    share = safe_divide(col("total_cost"), F.sum("total_cost").over(state_year_window))
    return (
        with_municipality(totals_df, tables.municipalities, "co_uf", "ds_municipio")
        .select(
            "co_uf",
            "year",
            ranking.alias("ranking"),
            "id_municipio",
            "ds_municipio",
            "admissions",
            "total_cost",
            share.alias("state_share"),
        )
        .filter(col("ranking") <= top)
    )
