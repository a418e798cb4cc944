"""Union, deduplication and aggregation helpers shared across jobs."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import first, max_by, min_by, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Keep one row per key, selected by `agg_fn`.

    Unlike a ranking window, an aggregate combines a hot key's rows before the shuffle.
    """
    payload = struct(*(name for name in df.columns if name not in key_cols))
    return (
        df.groupBy(*key_cols)
        .agg(agg_fn(payload).alias("_row"))
        .select(*key_cols, "_row.*")
    )


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _deduplicate_by_key(df, key_cols, lambda row: max_by(row, struct(*order_by)))


def first_per_key(df: DataFrame, key_cols: Sequence[str], id_col: str) -> DataFrame:
    """Return the row with the lowest id for each key."""
    return _deduplicate_by_key(df, key_cols, lambda row: min_by(row, id_col))


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per id, assuming that rows with the same id are exact duplicates."""
    return _deduplicate_by_key(df, [id_col], first)


def overall(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery that any DataFrame can use without a join."""
    return df.agg(agg_expr).scalar()
