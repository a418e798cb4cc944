"""The full load cycle: initial build, feed merge, foreign key checks and view registration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from sanimart.functions.dates import month_start, year_month
from sanimart.loading.admissions import merge_feed, with_change_flags
from sanimart.loading.build import CREATED_AT, build
from sanimart.loading.events import INSERTED, UPDATED
from sanimart.model import ADMISSIONS
from sanimart.operators.joins import broadcast_if_small
from sanimart.plans.measures import total_cost
from sanimart.quality.constraints import check_foreign_keys
from sanimart.reports.views import register_views
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import open_warehouse

FOREIGN_KEY_VIOLATIONS = "broken_links"


def warehouse_load_cycle(
    spark: SparkSession, source: str, target: str | None = None, steps: int = 1
) -> DataFrame:
    """Builds the warehouse, merges the event feed, and summarizes admissions by load month.

    If the target is already built, only new events are merged. All foreign keys are then checked
    on the written tables. Violations go to `broken_links`, and `orphans` counts the admissions
    that have any.
    """
    sources = SourceFolder(spark, source)
    warehouse = open_warehouse(spark, target)
    if warehouse.progress(CREATED_AT) is None:
        build(warehouse, sources)
    merge_feed(warehouse, sources.events, steps)
    with warehouse.load() as load:
        load.replace(FOREIGN_KEY_VIOLATIONS, check_foreign_keys(spark, warehouse))
    register_views(warehouse)

    orphans = (
        warehouse.read(FOREIGN_KEY_VIOLATIONS)
        .filter(col("table_name") == ADMISSIONS.name)
        .groupBy(col("row_key").alias(ADMISSIONS.key))
        .agg(count("*").alias("broken_links"))
    )
    return (
        with_change_flags(warehouse)
        .join(broadcast_if_small(orphans), ADMISSIONS.key, "left")
        .groupBy(month_start("dt_carga_etl").alias("mes_referencia"))
        .agg(
            count("*").alias("registros_processados"),
            count_if(INSERTED).alias("inserted"),
            count_if(UPDATED).alias("updated"),
            count("broken_links").alias("orphans"),
            total_cost(),
        )
        .withColumn("mes_referencia", year_month("mes_referencia"))
    )
