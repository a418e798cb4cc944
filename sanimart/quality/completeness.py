"""Completeness metrics: how much data the analyses can use, and where it is missing or excluded."""

from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from sanimart.functions.text import category_code, trim_to_null
from sanimart.model import ADMISSIONS, LOW_COVERAGE
from sanimart.plans.diseases import FIRST_TARGET_CODE, LAST_TARGET_CODE, with_disease
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import (
    LAST_STUDY_YEAR,
    STUDY_YEARS,
    admission_count,
    admission_year,
    in_study_period,
    money_or_zero,
    total_cost,
)
from sanimart.plans.snapshots import COVERAGE, with_year_coverage
from sanimart.sources.warehouse import open_tables


def column_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Return the fill rate of each optional admission column, by year of admission.

    A change in how hospitals record a column can look like a trend in metrics derived from it.
    Blank strings count as missing.
    """
    optional_columns = {
        field.name: (
            trim_to_null(field.name) if field.type == "string" else col(field.name)
        )
        for field in ADMISSIONS.fields
        if not field.required
    }
    admissions = open_tables(spark, source).admissions
    return (
        admissions.groupBy(admission_year())
        .agg(
            admission_count(),
            *(count(value).alias(name) for name, value in optional_columns.items())
        )
        .unpivot(
            ["year", "admissions"], list(optional_columns), "column_name", "filled"
        )
        .withColumn("filled_share", col("filled") / col("admissions"))
    )


def study_attrition(
    spark: SparkSession,
    source: str,
    last_year: int = LAST_STUDY_YEAR,
    years: int = STUDY_YEARS,
) -> DataFrame:
    """Return the admissions and cost remaining after each successive study inclusion criterion.

    The analyses exclude admissions they cannot classify. This reports how many, and why.
    """
    tables = open_tables(spark, source)
    code = category_code("co_categoria")
    criteria = {
        "stored": lit(True),
        "in_study_period": in_study_period(last_year, years),
        "known_municipality": col("co_uf").isNotNull(),
        "known_diagnosis": code.isNotNull(),
        "target_disease": code.between(FIRST_TARGET_CODE, LAST_TARGET_CODE),
        "known_coverage": col(COVERAGE).isNotNull(),
        "low_coverage": col(COVERAGE) < LOW_COVERAGE,
    }
    df = with_municipality(
        tables.admissions, tables.municipalities, "co_uf", how="left"
    )
    df = with_disease(df, tables.diseases, "co_categoria")
    df = with_year_coverage(
        df.withColumn("year", admission_year()), tables.snapshots, "left"
    )
    steps_passed = sum(
        when(is_met, 1).otherwise(0) for is_met in accumulate(criteria.values(), and_)
    )
    totals = df.groupBy(steps_passed.alias("passed")).agg(
        admission_count(), total_cost()
    )

    def sum_if(measure: str, condition: Column) -> Column:
        return F.sum(when(condition, col(measure)))

    steps = [
        struct(
            lit(step).alias("step"),
            lit(name).alias("criterion"),
            zeroifnull(sum_if("admissions", col("passed") == step - 1)).alias(
                "left_out"
            ),
            zeroifnull(sum_if("admissions", col("passed") >= step)).alias("admissions"),
            money_or_zero(sum_if("total_cost", col("passed") >= step)).alias(
                "total_cost"
            ),
        )
        for step, name in enumerate(criteria, 1)
    ]
    return totals.agg(array(*steps).alias("steps")).select(inline("steps"))
