"""Hospital utilization by sewage coverage and other social determinants.

Results are associations at the municipality-year level, not causal effects on individuals.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lit,
    product,
    struct,
)

from sanimart.functions.numbers import correlation, per_100k, int_div, safe_divide
from sanimart.model import HIGH_COVERAGE, LOW_COVERAGE
from sanimart.operators.joins import broadcast_if_small
from sanimart.plans.diseases import filter_by_disease_flag
from sanimart.plans.measures import (
    admission_year,
    is_true,
    municipality_year_totals,
    sum_measures,
)
from sanimart.plans.panel import health_totals, observations
from sanimart.plans.patients import MAX_CHILD_AGE, is_child, with_patient
from sanimart.plans.snapshots import (
    COVERAGE,
    DEVELOPMENT,
    INCOME,
    POPULATION,
    WATER,
    with_cohort,
    with_year_coverage,
)
from sanimart.sources.tables import Tables
from sanimart.sources.warehouse import open_tables

DETERMINANTS = {
    "sewage": COVERAGE,
    "water": WATER,
    "income": INCOME,
    "idhm": DEVELOPMENT,
}
MEASURES = {"admissions": "admissions", "cost": "total_cost", "deaths": "deaths"}


def waterborne_cost(
    spark: SparkSession, source: str, low_threshold: float = LOW_COVERAGE
) -> DataFrame:
    """Return one row with total waterborne admissions and cost in low-coverage municipality-years."""
    tables = open_tables(spark, source)
    cases = municipality_year_totals(
        filter_by_disease_flag(tables.admissions, tables.diseases, "waterborne")
    )
    low_coverage_cases = with_year_coverage(cases, tables.snapshots).filter(
        col(COVERAGE) < low_threshold
    )
    return low_coverage_cases.agg(*sum_measures("admissions", "total_cost"))


def pediatric_stay_correlation(
    spark: SparkSession, source: str, max_age: int = MAX_CHILD_AGE
) -> DataFrame:
    """Return one row correlating lack of sewage treatment with mean pediatric length of stay.

    The metric of interest is mean stay, so each municipality-year is one unweighted observation.
    """
    tables = open_tables(spark, source)
    mean_stays = (
        with_patient(
            tables.admissions,
            tables.patients.filter(is_child(max_age)),
            how="left_semi",
        )
        .groupBy("id_municipio", admission_year())
        .agg(avg("nu_dias_permanencia").alias("mean_stay"))
    )
    return with_year_coverage(mean_stays, tables.snapshots).agg(
        count("*").alias("observations"),
        correlation(100 - col(COVERAGE), col("mean_stay")).alias("correlation"),
    )


def build_chronic_cohorts(
    tables: Tables, low_threshold: float, high_threshold: float
) -> DataFrame:
    """Return chronic-disease totals per municipality-year, with a 'low' or 'high' coverage `cohort`."""
    chronic_totals = municipality_year_totals(
        filter_by_disease_flag(tables.admissions, tables.diseases, "chronic")
    )
    return with_cohort(chronic_totals, tables.snapshots, low_threshold, high_threshold)


def chronic_mortality_rate(
    spark: SparkSession,
    source: str,
    low_threshold: float = LOW_COVERAGE,
    high_threshold: float = HIGH_COVERAGE,
) -> DataFrame:
    """Compute the death rate of chronic-disease admissions in the low- and high-coverage cohorts."""
    return (
        build_chronic_cohorts(open_tables(spark, source), low_threshold, high_threshold)
        .groupBy("cohort")
        .agg(*sum_measures("admissions", "deaths"))
        .withColumn("death_rate", col("deaths") / col("admissions"))
    )


def determinant_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlate each social determinant with per-capita admissions, cost and deaths."""
    tables = open_tables(spark, source)
    rates = {
        name: safe_divide(col(column), col(POPULATION))
        for name, column in MEASURES.items()
    }
    panel = observations(tables.snapshots, municipality_year_totals(tables.admissions))
    correlation_structs = [
        struct(
            lit(determinant).alias("determinant"),
            lit(measure).alias("measure"),
            count(column).alias("observations"),
            correlation(col(column), col(measure)).alias("correlation"),
        )
        for determinant, column in DETERMINANTS.items()
        for measure in MEASURES
    ]
    return (
        panel.withColumns(rates)
        .agg(array(*correlation_structs).alias("cells"))
        .select(inline("cells"))
    )


def income_gradient(spark: SparkSession, source: str) -> DataFrame:
    """Compute waterborne admissions and chronic deaths per 100,000 by year and income quintile.

    Municipalities are ranked by income and assigned to population-weighted quintiles. A
    municipality is never split across quintiles.
    """
    tables = open_tables(spark, source)
    year_window = Window.partitionBy("year")
    population = col(POPULATION)
    preceding_population = (
        F.sum(population).over(year_window.orderBy(INCOME, "id_municipio")) - population
    )
    quintile = 1 + int_div(
        5 * preceding_population, F.sum(population).over(year_window)
    )
    return (
        observations(tables.snapshots, health_totals(tables))
        .filter(col(INCOME).isNotNull())
        .withColumn("fifth", quintile.cast("int"))
        .groupBy("year", "fifth")
        .agg(
            count("*").alias("municipalities"),
            F.sum(population).alias("population"),
            *sum_measures("waterborne_admissions", "chronic_deaths"),
        )
        .withColumns(
            {
                "waterborne_rate": per_100k("waterborne_admissions", "population"),
                "chronic_death_rate": per_100k("chronic_deaths", "population"),
            }
        )
    )


def waterborne_concentration_index(spark: SparkSession, source: str) -> DataFrame:
    """Compute the yearly concentration index of waterborne admissions to track the income gradient.

    People are ranked by their municipality's income. The index is 0 when admissions are evenly
    distributed across ranks, and approaches -1 as they concentrate among the poorest.
    """
    tables = open_tables(spark, source)
    year_window = Window.partitionBy("year")
    population_sum = F.sum(POPULATION)
    cumulative_asc, cumulative_desc = (
        population_sum.over(year_window.orderBy(sort_order(INCOME)))
        for sort_order in (asc, desc)
    )
    cases = col("waterborne_admissions")
    return (
        observations(tables.snapshots, health_totals(tables))
        .filter(col(INCOME).isNotNull())
        .withColumn(
            "centred_rank",
            (cumulative_asc - cumulative_desc) / population_sum.over(year_window),
        )
        .groupBy("year")
        .agg(
            population_sum.alias("population"),
            *sum_measures("waterborne_admissions"),
            safe_divide(F.sum(cases * col("centred_rank")), F.sum(cases)).alias(
                "concentration_index"
            ),
        )
    )


def stay_outcome_curves(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the probability of death, discharge or remaining in hospital by day of a chronic stay.

    These are Aalen-Johansen curves for the low- and high-coverage cohorts. Stays that end in
    neither death nor discharge, such as transfers, are right-censored. A crude death rate counts
    them as survivals, which understates mortality where the sickest patients are transferred out.
    """
    tables = open_tables(spark, source)
    length_of_stay = col("nu_dias_permanencia")
    died = is_true("fl_obito")
    chronic_admissions = filter_by_disease_flag(
        tables.admissions.filter(length_of_stay >= 0), tables.diseases, "chronic"
    )
    event_counts = (
        with_cohort(
            chronic_admissions.withColumn("year", admission_year()), tables.snapshots
        )
        .join(
            broadcast_if_small(tables.outcomes.select("id_desfecho", "fl_alta")),
            "id_desfecho",
            "left",
        )
        .groupBy("cohort", length_of_stay.alias("day"))
        .agg(
            count("*").alias("at_risk"),
            count_if(died).alias("deaths"),
            count_if(~died & col("fl_alta")).alias("discharges"),
        )
    )
    cohort_window = Window.partitionBy("cohort")
    running_window = cohort_window.orderBy("day")
    at_risk = col("at_risk")
    deaths = col("deaths")
    discharges = col("discharges")
    return (
        event_counts.withColumn(
            "at_risk", F.sum(at_risk).over(cohort_window.orderBy(desc("day")))
        )
        .withColumn(
            "in_hospital",
            product(1 - (deaths + discharges) / at_risk).over(running_window),
        )
        .withColumn(
            "each", lag("in_hospital", default=1.0).over(running_window) / at_risk
        )
        .withColumn("dead", F.sum(col("each") * deaths).over(running_window))
        .withColumn("discharged", F.sum(col("each") * discharges).over(running_window))
        .drop("each")
    )
