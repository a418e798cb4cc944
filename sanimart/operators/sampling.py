"""Reproducible simple random sampling with an exact sample size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from sanimart.operators.joins import lookup_join
from sanimart.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample min(`size`, stratum size) rows from each stratum and add `stratum_size`.

    Uses bottom-k sampling on a seeded hash of the row id. A first pass counts hashes by order of
    magnitude to find a cutoff per stratum that is guaranteed to include the whole sample. Only the
    few rows within the cutoff are ranked. Null is treated as a regular stratum value.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), id_col), 1)
    hashed_df = df.withColumns(
        {
            "_stratum": struct(*strata),
            "_lot": row_hash,
            "_magnitude": floor(log2(row_hash + 1.0)),
        }
    )

    magnitude_window = Window.partitionBy("_stratum").orderBy("_magnitude")
    is_bucket_needed = F.sum("count").over(magnitude_window) - col("count") < size
    cutoffs = materialize(
        hashed_df.groupBy(*strata, "_magnitude")
        .count()
        .withColumn("_stratum", struct(*strata))
        .withColumn("needed", is_bucket_needed)
        .groupBy("_stratum")
        .agg(
            F.sum("count").alias("stratum_size"),
            F.max(when(col("needed"), col("_magnitude"))).alias("_cutoff"),
        )
    )
    rank = row_number().over(Window.partitionBy(*strata).orderBy("_lot", id_col))
    return (
        lookup_join(hashed_df, cutoffs, "_stratum", spread_by=id_col, how="inner")
        .filter(col("_magnitude") <= col("_cutoff"))
        .withColumn("_rank", rank)
        .filter(col("_rank") <= size)
        .select(*df.columns, "stratum_size")
    )
