"""Gapless row numbering at any scale, without moving all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from sanimart.sources.scratch import materialize

# monotonically_increasing_id() puts the row index in this many low bits and the partition id above.
ROW_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    last: int


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, after: int = 0
) -> NumberedRows:
    """Number rows in `output_col` from `after` + 1, returning them with the last number assigned.

    The rows are range-partitioned, sorted and materialized once. A row's number is its position in
    its partition plus the sizes of the preceding partitions; only those sizes are collected.
    `order_by` must be a total order, so that the numbering is independent of the input partitioning
    and no partition is skewed.
    """
    indexed_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    offsets = list(accumulate(ordered_sizes, initial=after))
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    row_number = offset + col("_place").bitwiseAND((1 << ROW_BITS) - 1) + 1
    return NumberedRows(
        indexed_df.withColumn(output_col, row_number).drop("_place"), offsets[-1]
    )


def highest_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum value of `key_col`, or 0 if the DataFrame is empty."""
    return df.agg(F.max(key_col)).first()[0] or 0
