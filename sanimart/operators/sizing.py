"""Partition sizing for stages whose memory usage far exceeds their shuffle read size."""

import math

from pyspark.sql import DataFrame

# Session config: target average number of rows per task in these stages.
ROWS_PER_TASK_SETTING = "spark.sanimart.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count that keeps the rows per task constant as the data grows.

    AQE coalesces partitions by compressed size, regardless of how much memory a task needs, but it
    respects an explicit count passed to `repartition`. This function triggers a count, so pass a
    stored table: Parquet can count rows without reading any columns. The result allows for at least
    one task per core.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    if rows_per_task < 1:
        raise ValueError(f"{ROWS_PER_TASK_SETTING} must be at least 1")
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task)
    )
