"""Age-standardized admission rates and variance decomposition by geographic level."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    least,
    max_by,
    when,
    zeroifnull,
)

from sanimart.functions.demographics import AGE_BANDS, AgeBand, age_band_id
from sanimart.functions.numbers import per_100k, per_capita, has_multiple_values
from sanimart.model import AGE_POPULATIONS
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.reshaping import overall
from sanimart.plans.diseases import with_disease
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import admission_year
from sanimart.plans.panel import health_totals, observations, with_totals
from sanimart.plans.patients import MAX_CHILD_AGE, with_patient
from sanimart.plans.snapshots import COVERAGE, MUNICIPALITY_YEAR, POPULATION
from sanimart.sources.scratch import materialize
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import open_tables


def age_standardized_admission_rates(
    spark: SparkSession, source: str, populations: str | None = None
) -> DataFrame:
    """Compute crude, age-standardized and pediatric admissions per 100,000 by municipality and year.

    A municipality-year is included if the latest population of each of the six age bands is
    positive and any municipality has admissions that year. The standard population is the pooled
    age distribution of the included rows. Population by age is read from the `populations`
    directory, which defaults to `source`.
    """
    tables = open_tables(spark, source)
    age_populations = SourceFolder(spark, populations or source).declared(
        AGE_POPULATIONS
    )

    def latest_band_population(band: AgeBand) -> Column:
        is_band = (col("nu_idade_min") == band.youngest) & (
            col("nu_idade_max") == band.oldest
        )
        latest = max_by(POPULATION, when(is_band, col(AGE_POPULATIONS.key)))
        return latest.cast("bigint").alias(f"people_{band.id}")

    band_col = col("band")
    band_expr = age_band_id(col("nu_idade_anos")).alias("band")
    admissions_with_band = with_patient(tables.admissions, tables.patients, band_expr)
    cases = materialize(
        with_disease(admissions_with_band, tables.diseases, "waterborne")
        .groupBy("id_municipio", admission_year())
        .agg(
            count_if(band_col.isNull()).alias("unknown_age"),
            *(count_if(band_col == b.id).alias(f"all_{b.id}") for b in AGE_BANDS),
            *(
                count_if((band_col == b.id) & col("waterborne")).alias(
                    f"waterborne_{b.id}"
                )
                for b in AGE_BANDS
            ),
        )
    )
    band_populations = materialize(
        age_populations.groupBy("id_municipio", col("nu_ano").cast("int").alias("year"))
        .agg(*map(latest_band_population, AGE_BANDS))
        .dropna()
        .filter(least(*(f"people_{b.id}" for b in AGE_BANDS)) > 0)
        .join(broadcast_if_small(cases.select("year").distinct()), "year", "left_semi")
    )

    def sum_bands(prefix: str, max_age: int = AGE_BANDS[-1].oldest) -> Column:
        return sum(col(f"{prefix}_{b.id}") for b in AGE_BANDS if b.oldest <= max_age)

    def standardized_rate(prefix: str) -> Column:
        rates = (per_100k(f"{prefix}_{b.id}", f"people_{b.id}") for b in AGE_BANDS)
        return sum(col("standard")[index] * rate for index, rate in enumerate(rates))

    age_weights = array(
        *(F.sum(f"people_{b.id}") / F.sum(sum_bands("people")) for b in AGE_BANDS)
    )
    child_population = sum_bands("people", MAX_CHILD_AGE)
    child_cases = sum_bands("all", MAX_CHILD_AGE)
    return (
        with_totals(band_populations, cases, MUNICIPALITY_YEAR)
        .withColumn("standard", overall(band_populations, age_weights))
        .select(
            *MUNICIPALITY_YEAR,
            sum_bands("people").alias("population"),
            sum_bands("all").alias("admissions"),
            "unknown_age",
            (sum_bands("all") * 100_000.0 / sum_bands("people")).alias("crude_rate"),
            standardized_rate("all").alias("standardized_rate"),
            standardized_rate("waterborne").alias("waterborne_standardized_rate"),
            (child_cases * 100_000.0 / child_population).alias("pediatric_rate"),
        )
    )


def regional_inequality(spark: SparkSession, source: str) -> DataFrame:
    """Decompose municipal variance into between-region, between-state and within-state shares.

    Computed per year for sewage coverage, waterborne admissions per 100,000 and per-capita
    spending, all population-weighted. The three shares sum to 1, and are null when the measure is
    constant.
    """
    tables = open_tables(spark, source)
    panel = observations(tables.snapshots, health_totals(tables)).dropna(
        subset=COVERAGE
    )
    measures = {
        "coverage": col(COVERAGE).cast("double"),
        "waterborne_rate": per_100k("waterborne_admissions", POPULATION),
        "cost_per_head": per_capita(col("total_cost"), col(POPULATION)),
    }
    levels = ["co_regiao", "co_uf"]
    unpivoted = (
        with_municipality(panel, tables.municipalities, *levels)
        .withColumns(measures)
        .unpivot(["year", POPULATION, *levels], list(measures), "measure", "value")
    )
    population = col(POPULATION)
    value = col("value")
    for depth, name in enumerate(("overall", "region", "state")):
        level_window = Window.partitionBy("year", "measure", *levels[:depth])
        mean = F.sum(population * value).over(level_window) / F.sum(population).over(
            level_window
        )
        unpivoted = unpivoted.withColumn(name, mean)

    def weighted_variance(value_col: str, mean_col: str) -> Column:
        sum_of_squares = F.sum(population * (col(value_col) - col(mean_col)) ** 2)
        return when(has_multiple_values(value), sum_of_squares / F.sum(population))

    total_variance = weighted_variance("value", "overall")
    return unpivoted.groupBy("year", "measure").agg(
        count("*").alias("municipalities"),
        F.max("overall").alias("mean"),
        zeroifnull(total_variance).alias("variance"),
        (weighted_variance("region", "overall") / total_variance).alias(
            "between_regions"
        ),
        (weighted_variance("state", "region") / total_variance).alias("between_states"),
        (weighted_variance("value", "state") / total_variance).alias("within_states"),
    )
