"""Exact per-group quantiles, computed from histograms to avoid sorting each group in one task."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, floor, lit, when

from sanimart.functions.numbers import ceil_div
from sanimart.operators.joins import broadcast_if_small
from sanimart.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    bucket_width: int,
) -> DataFrame:
    """Return one row per non-null group, with its `size` and a column for each named quantile.

    Uses the nearest-rank method: quantile q of n ascending values is the one at rank ceil(q * n).
    The first pass builds a histogram with `bucket_width` to find the bucket containing each rank.
    The second counts each distinct value in those buckets only. Both passes partially aggregate
    before the shuffle, so the work per task depends on the value range, not on the group size.
    """
    values_df = df.select(group_col, value_col).dropna()
    values_df = values_df.withColumn(
        "bucket", floor(col(value_col) / bucket_width).cast("bigint")
    )
    count, offset = col("count"), col("before")
    target_ranks = {
        name: ceil_div(col("size") * q.numerator, lit(q.denominator))
        for name, q in quantiles.items()
    }
    contains_rank = {
        name: rank.between(offset + 1, offset + count)
        for name, rank in target_ranks.items()
    }

    group_window = Window.partitionBy(group_col)
    target_buckets = materialize(
        values_df.groupBy(group_col, "bucket")
        .count()
        .withColumn("size", F.sum(count).over(group_window))
        .withColumn("before", F.sum(count).over(group_window.orderBy("bucket")) - count)
        .filter(array_contains(array(*contains_rank.values()), True))
        .drop("count")
    )
    bucket_window = Window.partitionBy(group_col, "bucket").orderBy(value_col)
    return (
        values_df.join(broadcast_if_small(target_buckets), [group_col, "bucket"])
        .groupBy(group_col, "bucket", "size", "before", value_col)
        .count()
        .withColumn("before", offset + F.sum(count).over(bucket_window) - count)
        .groupBy(group_col, "size")
        .agg(
            *(
                F.max(when(cond, col(value_col))).alias(name)
                for name, cond in contains_rank.items()
            )
        )
    )
