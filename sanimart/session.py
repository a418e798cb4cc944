"""SparkSession factory with settings tuned for these jobs, which also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are aggregated by state or chapter and year, giving a few hundred groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Every batch of a load generates the same classes, and they exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is taken from `spark-submit`."""
    builder = SparkSession.builder.appName("sanimart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
