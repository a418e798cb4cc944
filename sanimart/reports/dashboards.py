"""Tables published for dashboards and downstream analyses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, explode, grouping_id, lit, when

from sanimart.functions.numbers import per_capita
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.sizing import estimate_partition_count
from sanimart.plans.diseases import with_disease
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import admission_year, sum_measures, standard_aggregates
from sanimart.plans.panel import health_totals, with_totals, yearly_investment
from sanimart.plans.snapshots import (
    INDICATORS,
    MUNICIPALITY_YEAR,
    POPULATION,
    yearly_band_labels,
    yearly_snapshots,
)
from sanimart.sources.warehouse import open_tables, publish

PANEL = "municipality_year_panel"
DASHBOARD = "dashboard_totals"
DASHBOARD_ATTRIBUTES = ("co_uf", "year", "ds_nivel", "id_capitulo")


def municipality_year_panel(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish health totals, social indicators and investment per municipality and year.

    Each fact table is aggregated to that grain before joining, to avoid join fan-out.
    """
    tables = open_tables(spark, source)
    columns = [*MUNICIPALITY_YEAR, "id_indicador", *INDICATORS]
    snapshots = yearly_snapshots(tables.snapshots).select(columns)
    health = health_totals(tables).drop("waterborne_cost", "chronic_deaths")
    panel = with_totals(snapshots, health, MUNICIPALITY_YEAR)
    panel = with_totals(panel, yearly_investment(tables.investments), MUNICIPALITY_YEAR)
    cost_per_capita = per_capita(col("total_cost"), col(POPULATION))
    return publish(panel.withColumn("cost_per_head", cost_per_capita), PANEL, target)


def publish_dashboard_cube(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a cube of totals and exact distinct patient counts by state, year, band and chapter.

    `totalled` is the grouping id, with a bit set per rolled-up attribute: 8, 4, 2 and 1 in that order.
    """
    tables = open_tables(spark, source)
    bands = broadcast_if_small(yearly_band_labels(tables.snapshots, tables.bands))
    with_year = tables.admissions.withColumn("year", admission_year())
    with_state = with_municipality(
        with_year, tables.municipalities, "co_uf", how="left"
    )
    with_band = with_state.join(bands, MUNICIPALITY_YEAR, "left")
    enriched = with_disease(with_band, tables.diseases, "id_capitulo")

    additive_totals = (
        enriched.groupBy(*DASHBOARD_ATTRIBUTES)
        .agg(*standard_aggregates())
        .cube(*DASHBOARD_ATTRIBUTES)
        .agg(grouping_id().cast("int").alias("totalled"), *sum_measures())
    )
    patient_counts = _count_distinct_patients_per_cell(
        enriched, estimate_partition_count(tables.admissions)
    )
    cube = (
        additive_totals.unionByName(patient_counts, allowMissingColumns=True)
        .groupBy("totalled", *DASHBOARD_ATTRIBUTES)
        .agg(*sum_measures(), *sum_measures("patients"))
    )
    return publish(cube, DASHBOARD, target)


def _count_distinct_patients_per_cell(
    admissions: DataFrame, num_partitions: int
) -> DataFrame:
    """Return partial distinct patient counts for every grouping set of the attributes.

    A plain cube would shuffle sixteen copies of every patient. Instead, each patient's distinct
    cells (bounded by the dimension cardinalities) are co-located once, then expanded and
    deduplicated within the partition. Most patients appear in a single cell, so their counts are
    additive and can be aggregated before expansion.

    `num_partitions` is explicit because the shuffle size doesn't reflect the expanded row count.
    """
    patient_cells = (
        admissions.filter(col("id_paciente").isNotNull())
        .select("id_paciente", *DASHBOARD_ATTRIBUTES)
        .distinct()
        .repartition(num_partitions, "id_paciente")
        .withColumn("cells", count("*").over(Window.partitionBy("id_paciente")))
    )
    single_cell = patient_cells.filter(col("cells") == 1).groupBy(*DASHBOARD_ATTRIBUTES)
    multi_cell = _expand_grouping_sets(
        patient_cells.filter(col("cells") > 1).drop("cells")
    ).distinct()
    return _expand_grouping_sets(
        single_cell.agg(count("*").alias("patients"))
    ).unionByName(multi_cell.drop("id_paciente").withColumn("patients", lit(1)))


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    grouping_ids = explode(lit(list(range(2 ** len(DASHBOARD_ATTRIBUTES)))))
    masked_attributes = {
        name: when(col("totalled").bitwiseAND(2**bit) == 0, col(name))
        for bit, name in enumerate(reversed(DASHBOARD_ATTRIBUTES))
    }
    return df.withColumn("totalled", grouping_ids).withColumns(masked_attributes)
