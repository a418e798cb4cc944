"""Pareto dominance counting over three criteria, without a pairwise self-join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    dense_rank,
    explode,
    getbit,
    length,
    lit,
    sequence,
    struct,
    transform,
)

from sanimart.sources.scratch import materialize


def _prefix_join_keys(rank: Column, bit: int) -> Column:
    """Explode `rank` into a (position, higher bits) key for each position that equals `bit`.

    x < y if and only if, at some bit position, x has 0, y has 1 and all higher bits are equal.
    """
    positions = sequence(lit(0), col("_bits") - 1)
    return explode(
        transform(
            F.filter(positions, lambda pos: getbit(rank, pos) == bit),
            lambda pos: struct(
                pos.alias("place"),
                call_function("shiftright", rank, pos + 1).alias("above"),
            ),
        )
    )


def count_dominating(
    points: DataFrame,
    id_col: str,
    group_col: str,
    criteria: tuple[Column, Column, Column],
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the number of points in the same group that dominate each point.

    A point dominates another if it is no higher in any criterion and lower in at least one.

    The first two criteria are ranked, and each rank comparison is rewritten as an equality on bit
    prefixes. Points with matching prefixes are then counted with a running sum over the third
    criterion. A group of n points produces about n * log2(n)^2 / 2 rows instead of n^2 pairs.
    """
    group_window = Window.partitionBy(group_col)
    ranks = {
        axis: dense_rank().over(group_window.orderBy(criterion)) - 1
        for axis, criterion in zip(("_x", "_y", "_z"), criteria, strict=True)
    }
    ranked_df = materialize(
        points.withColumns(ranks).withColumns(
            {
                "_bits": length(F.bin(count("*").over(group_window))),
                "_equals": count("*").over(Window.partitionBy(group_col, *ranks)),
            }
        )
    )

    def explode_prefix_keys(is_query: int) -> DataFrame:
        return (
            ranked_df.withColumn(
                "_x_place", _prefix_join_keys(col("_x") + is_query, is_query)
            )
            .withColumn("_y_place", _prefix_join_keys(col("_y") + is_query, is_query))
            .select(
                id_col,
                group_col,
                "_x_place",
                "_y_place",
                "_z",
                lit(is_query).alias("_asking"),
            )
        )

    z_window = Window.partitionBy(group_col, "_x_place", "_y_place").orderBy("_z")
    weak_dominance_counts = (
        explode_prefix_keys(is_query=0)
        .unionByName(explode_prefix_keys(is_query=1))
        .withColumn("_met", F.sum(1 - col("_asking")).over(z_window))
        .filter(col("_asking") == 1)
        .groupBy(id_col)
        .agg(F.sum("_met").alias("_no_higher"))
    )
    dominating_count = (col("_no_higher") - col("_equals")).alias(output_col)
    return ranked_df.join(weak_dominance_counts, id_col).select(
        *points.columns, dominating_count
    )
