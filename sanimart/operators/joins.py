"""Size-aware joins that broadcast small inputs and otherwise salt hot keys."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Session config: maximum total size, in bytes, of a DataFrame's inputs for it to be broadcast.
BROADCAST_LIMIT_SETTING = "spark.sanimart.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 8 * 1024 * 1024

# Hot keys are detected from a sample, which affects partitioning but never the join result.
SKEW_SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_SAMPLES = 20
# A key is hot if it would fill more than this fraction of an average shuffle partition.
HOT_KEY_SHARE = 0.25

_hot_key_cache: WeakKeyDictionary[SparkSession, dict[tuple, dict[int, int]]] = (
    WeakKeyDictionary()
)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's inputs is within the broadcast limit.

    This bounds the DataFrame's own size as long as its plan has no row fan-out. Spark estimates
    a join's size as the product of its sides, which rules out even a join of two tiny dimensions.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    return not df.isStreaming and sum(sizes) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small; otherwise leave the join strategy to AQE."""
    return broadcast(df) if is_broadcastable(df) else df


def without(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join `df` against `keys_df`, without shuffling a large side when the other is small."""
    on = keys_df.columns
    if is_broadcastable(keys_df) or not is_broadcastable(df):
        return df.join(broadcast_if_small(keys_df), on, "left_anti")
    return df.join(
        broadcast(_filter_to_matching_keys(keys_df, df, on).distinct()), on, "left_anti"
    )


def find_missing_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the distinct non-null keys in `df` that are missing from `keys_df`.

    Both sides are unioned and aggregated, so hot keys are partially aggregated before the shuffle.
    A distinct followed by an anti join can't guarantee that, as Spark may push the join down.
    """
    on = keys_df.columns
    reference_keys = (
        _filter_to_matching_keys(keys_df, df, on) if is_broadcastable(df) else keys_df
    )
    return (
        df.select(*on, lit(False).alias("_listed"))
        .dropna()
        .unionByName(reference_keys.withColumn("_listed", lit(True)))
        .groupBy(on)
        .agg(bool_or("_listed").alias("_listed"))
        .filter(~col("_listed"))
        .select(on)
    )


def _filter_to_matching_keys(
    large_df: DataFrame, small_df: DataFrame, on: list[str]
) -> DataFrame:
    """Semi-join `large_df` to the keys of `small_df`, which bounds the result's key cardinality."""
    return large_df.join(broadcast(small_df.select(on).distinct()), on, "left_semi")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, handling large inputs and skewed keys.

    A small lookup table is broadcast. If only `df` is small, the lookup table is filtered to the
    matching keys and then broadcast. Otherwise both sides are shuffled, and hot keys are salted by
    the `spread_by` column, usually the row id. `how` is "left", "inner", "left_semi" or
    "left_anti".

    If given, `keys_like` (the stored table that `df` derives from) is sampled for hot keys instead.
    This avoids computing `df` twice and lets all joins on that table share the cached result.
    """
    on = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    if is_broadcastable(df):
        return df.join(broadcast(_filter_to_matching_keys(lookup_df, df, on)), on, how)
    hot_keys = salts_by_key(df if keys_like is None else keys_like, on)
    if not hot_keys:
        return df.join(lookup_df, on, how)

    # Equal keys only produce the same hash if they have the same data type on both sides.
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*(col(name).try_cast(dtypes[name]) for name in on))
    salt_counts = map_from_arrays(
        lit(list(hot_keys)).cast("array<bigint>"), lit(list(hot_keys.values()))
    )
    num_salts = when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def salts_by_key(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to the number of salt buckets needed to remove its skew.

    Key frequencies sum to one, so there are at most 1 / HOT_KEY_SHARE hot keys per shuffle
    partition. Results are cached per session; a stale entry affects performance, not correctness.
    """
    spark = df.sparkSession
    max_salts = int(spark.conf.get("spark.sql.shuffle.partitions")) / HOT_KEY_SHARE
    hashes = df.select(xxhash64(*on).alias("hash"))
    cache = _hot_key_cache.setdefault(spark, {})
    cache_key = (hashes.semanticHash(), max_salts)
    if cache_key not in cache:
        sample_counts = (
            hashes.sample(SKEW_SAMPLE_FRACTION, seed=0).groupBy("hash").count()
        )
        frequency = col("count") / sample_counts.agg(F.sum("count")).scalar()
        salt_counts = sample_counts.filter(col("count") >= MIN_HOT_KEY_SAMPLES).select(
            "hash", ceil(frequency * max_salts).alias("salts")
        )
        cache[cache_key] = dict(salt_counts.filter(col("salts") > 1).collect())
    return cache[cache_key]
