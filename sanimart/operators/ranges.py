"""Range and as-of joins, expressed as equi-joins to avoid a Cartesian product."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bitwise_not, col, explode, lead, sequence

from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.reshaping import last_per_key


def find_best_range(
    values: DataFrame,
    ranges: DataFrame,
    range_id_col: str,
    bucket_fn: Callable[[Column], Column],
) -> DataFrame:
    """Match each distinct value to the range that contains it, dropping unmatched values.

    `values` must have one column. `ranges` has the inclusive bounds `low` and `high`, and its other
    columns are returned. If several ranges match, the highest lower bound is chosen, with ties
    broken by lowest id. `bucket_fn` must be an order-preserving mapping to a small set of integers;
    each value is compared only with the ranges that overlap its bucket.
    """
    (value_col,) = values.columns
    value = col(value_col)
    low = col("low")
    high = col("high")
    bucketed_ranges = ranges.filter(low <= high).withColumn(
        "_bucket", explode(sequence(bucket_fn(low), bucket_fn(high)))
    )
    matched_df = (
        values.distinct()
        .withColumn("_bucket", bucket_fn(value))
        .join(broadcast_if_small(bucketed_ranges), "_bucket")
        .filter(value.between(low, high))
        .drop("_bucket", "high")
    )
    return last_per_key(matched_df, [value_col], [low, bitwise_not(range_id_col)]).drop(
        "low"
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    as_of_col: str,
    valid_from: str,
) -> DataFrame:
    """Join each row to the latest version of its key with `valid_from` <= `as_of_col`.

    Versions must be unique by key and `valid_from`. Each is valid until the next one starts, so a
    row matches at most one version and no deduplication is needed. Unmatched rows get nulls.
    """
    valid_to = lead(valid_from).over(Window.partitionBy(*on).orderBy(valid_from))
    key_aliases = {name: f"_version_{name}" for name in on}
    intervals = versions.withColumn("_until", valid_to).withColumnsRenamed(key_aliases)
    join_conditions = [
        *(col(name) == col(alias) for name, alias in key_aliases.items()),
        col(as_of_col) >= col(valid_from),
        col("_until").isNull() | (col(as_of_col) < col("_until")),
    ]
    return df.join(broadcast_if_small(intervals), join_conditions, "left").drop(
        "_until", *key_aliases.values()
    )
