"""Infrastructure investment analysis: allocation, before/after outcomes and prioritization."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number, sequence, when

from sanimart.functions.numbers import to_cents, per_capita, safe_divide
from sanimart.operators.dominance import count_dominating
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.reshaping import last_per_key, overall
from sanimart.plans.diseases import filter_by_disease_flag
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import total_cost
from sanimart.plans.panel import (
    health_totals,
    total_investment,
    with_totals,
    yearly_investment,
)
from sanimart.plans.snapshots import (
    COVERAGE,
    MUNICIPALITY_YEAR,
    POPULATION,
    latest_snapshots,
)
from sanimart.sources.scratch import materialize
from sanimart.sources.tables import Tables
from sanimart.sources.warehouse import open_tables


def _total_cost_by_municipality(tables: Tables, disease_flag: str) -> DataFrame:
    """Return `total_cost` per municipality across all years for diseases with `disease_flag`."""
    admissions = filter_by_disease_flag(
        tables.admissions, tables.diseases, disease_flag
    )
    return admissions.groupBy("id_municipio").agg(total_cost())


def spend_vs_investment(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Return the top municipalities by infectious-disease spending relative to investment.

    `investment_index` is per-capita investment relative to the pooled value for all municipalities
    with investments. `score` is per-capita spending divided by that index.
    """
    tables = open_tables(spark, source)
    spend = col("total_cost")
    investment = col("investment")
    population = col(POPULATION)
    municipal_investments = tables.municipalities.filter(population > 0).join(
        total_investment(tables.investments), "id_municipio"
    )
    pooled_per_capita = overall(
        municipal_investments, per_capita(F.sum(investment), F.sum(population))
    )
    candidates = municipal_investments.filter(
        (investment > 0) & (pooled_per_capita > 0)
    )

    # Population cancels out of the score. Omitting it prevents rounding errors from breaking ties.
    score = safe_divide(to_cents(spend), to_cents(investment)) * pooled_per_capita
    top_municipalities = (
        with_totals(
            candidates,
            _total_cost_by_municipality(tables, "infectious"),
            ["id_municipio"],
        )
        .select(
            "id_municipio",
            "ds_municipio",
            per_capita(spend, population).alias("spend_per_capita"),
            safe_divide(per_capita(investment, population), pooled_per_capita).alias(
                "investment_index"
            ),
            score.alias("score"),
        )
        .orderBy(desc("score"), "id_municipio")
        .limit(top)
    )
    ranking = row_number().over(Window.orderBy(desc("score"), "id_municipio"))
    return top_municipalities.select(ranking.alias("ranking"), "*")


def investment_before_after(
    spark: SparkSession, source: str, years: int = 2
) -> DataFrame:
    """Compare waterborne admissions before and after each municipality's peak investment year.

    `relative_change` is the municipality's after/before ratio divided by that of the rest of its
    state, so values below 1 mean it outperformed its peers. Municipalities are excluded if either
    period extends beyond the range of years with admissions.
    """
    tables = open_tables(spark, source)
    year = col("year")
    peak_year = col("peak_year")
    yearly_cases = materialize(
        health_totals(tables).select(*MUNICIPALITY_YEAR, "waterborne_admissions")
    )
    peaks = (
        last_per_key(
            yearly_investment(tables.investments),
            ["id_municipio"],
            ["investment", -year],
        )
        .filter(col("investment") > 0)
        .filter(year - years >= overall(yearly_cases, F.min(year)))
        .filter(year + years <= overall(yearly_cases, F.max(year)))
        .withColumnRenamed("year", "peak_year")
    )

    # Explode each year's cases to every candidate peak year within `years` of it.
    cases_by_peak_year = with_municipality(
        yearly_cases, tables.municipalities, "co_uf"
    ).withColumn("peak_year", explode(sequence(year - years, year + years)))

    def sum_cases(in_period: Column) -> Column:
        return F.sum(when(in_period, col("waterborne_admissions")))

    def aggregate_before_after(key: str, prefix: str) -> DataFrame:
        return cases_by_peak_year.groupBy(key, "peak_year").agg(
            sum_cases(year < peak_year).alias(f"{prefix}_before"),
            sum_cases(year > peak_year).alias(f"{prefix}_after"),
        )

    df = with_municipality(peaks, tables.municipalities, "co_uf")
    df = with_totals(
        df,
        aggregate_before_after("id_municipio", "cases"),
        ["id_municipio", "peak_year"],
    )
    df = with_totals(
        df, aggregate_before_after("co_uf", "state"), ["co_uf", "peak_year"]
    )
    municipality_change = safe_divide(col("cases_after"), col("cases_before"))
    peer_change = safe_divide(col("peers_after"), col("peers_before"))
    return df.select(
        "id_municipio",
        "peak_year",
        "investment",
        "cases_before",
        "cases_after",
        (col("state_before") - col("cases_before")).alias("peers_before"),
        (col("state_after") - col("cases_after")).alias("peers_after"),
    ).withColumn("relative_change", safe_divide(municipality_change, peer_change))


def investment_priorities(spark: SparkSession, source: str) -> DataFrame:
    """Shortlist the municipalities on their state's Pareto frontier of investment need.

    One municipality dominates another if it has equal or lower coverage, equal or higher per-capita
    waterborne-disease cost, and equal or lower per-capita investment, with at least one strict
    inequality. This avoids having to weight the criteria.
    """
    tables = open_tables(spark, source)
    join_keys = ["id_municipio"]
    population = col(POPULATION)
    latest_coverage = latest_snapshots(
        tables.snapshots.filter(col(COVERAGE).isNotNull())
    )
    populated_municipalities = tables.municipalities.filter(population > 0)
    df = populated_municipalities.join(
        broadcast_if_small(latest_coverage.select(*join_keys, COVERAGE)), join_keys
    )
    df = with_totals(df, _total_cost_by_municipality(tables, "waterborne"), join_keys)
    candidates = with_totals(
        df, total_investment(tables.investments), join_keys
    ).select(
        *join_keys,
        "co_uf",
        col(COVERAGE).alias("coverage"),
        per_capita(col("total_cost"), population).alias("cost_per_head"),
        per_capita(col("investment"), population).alias("investment_per_head"),
    )
    criteria = (col("coverage"), -col("cost_per_head"), col("investment_per_head"))
    dominance_counts = count_dominating(
        candidates, "id_municipio", "co_uf", criteria, "needier"
    )
    return dominance_counts.withColumn("shortlisted", col("needier") == 0)
