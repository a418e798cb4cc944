"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are split into blocks, and each task scores one tile (a query block against
a candidate block) with a matrix multiplication. The full score matrix is never shuffled. Each pass
sums the per-tile histograms and narrows every query's kth score to one bin, until the exact score
is known; a final pass keeps the candidates that reach it. Query blocks are processed sequentially,
so no pass shuffles more than about twice the size of the candidate set.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from sanimart.operators.reshaping import union_all
from sanimart.sources.scratch import IterationState, materialize, materialized

# Approximate total number of vector components per query or candidate block.
BLOCK_COMPONENTS = 4_000_000
BIN_BITS = 10
NUM_BINS = 2**BIN_BITS
SCORES_PER_BATCH = 1_000_000
MAX_SQUARED_NORM = 2.0**61
DOUBLE_EXACT_INT_LIMIT = 2**53


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantized to an integer `vector`, floor(scale * x).

    Rows are dropped if the id, the embedding or any component is null, if a component isn't
    finite, or if the norm is so large that inner products could overflow 64 bits.
    """

    def add_square(acc: Column, component: Column) -> Column:
        return acc + F.pow(component.cast("double") * scale, 2)

    is_valid = aggregate("embedding", lit(0.0), add_square) < MAX_SQUARED_NORM
    vector = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    return embeddings.filter(col("vec_id").isNotNull() & is_valid).select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


@materialized
def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top k by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must have the output schema of `quantize_embeddings`. A candidate with the query's
    id is skipped. Ties go to the smaller `vec_id`, a query with fewer than k candidates returns all
    of them, and shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest
    vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    queries, candidates = (
        materialize(df.groupBy("vec_id").agg(F.min("vector").alias("vector")))
        for df in (queries, candidates)
    )
    squared_norm = aggregate("vector", lit(0).cast("long"), lambda acc, x: acc + x * x)
    stats = [F.count("*"), zeroifnull(F.max(squared_norm)), F.max(size("vector"))]
    counts, norms, widths = zip(
        *(df.agg(*stats).first() for df in (queries, candidates))
    )
    width = max(filter(None, widths), default=1)
    num_query_blocks, num_blocks = (
        count * width // block_components + 1 for count in counts
    )
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    tiles = _CandidateBlocks(
        candidates, max(num_blocks, 2 * parallelism), width, bound=max(norms)
    )
    return union_all(
        _select_top_k(tiles, queries.filter(_block_id(num_query_blocks) == i), k)
        for i in range(num_query_blocks)
    )


def _block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks))


class _CandidateBlocks(NamedTuple):
    """Candidates hash-partitioned into blocks. Every inner product lies in [-bound, bound]."""

    candidates: DataFrame
    blocks: int
    width: int
    bound: int

    def over_scores(
        self, state: DataFrame, summarize: Callable, schema: str
    ) -> DataFrame:
        """Apply `summarize(queries, candidate ids, scores offset by bound)` to every tile."""
        bound, width = self.bound, self.width

        def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            batches = _iter_tile_scores(
                queries, candidates.sort_by("vec_id"), bound, width
            )
            return pa.concat_tables(summarize(*batch) for batch in batches)

        all_block_ids = explode(sequence(lit(0).cast("long"), lit(self.blocks - 1)))
        queries = state.withColumn("block", all_block_ids).groupBy("block")
        candidates = self.candidates.withColumn(
            "block", _block_id(self.blocks)
        ).groupBy("block")
        return queries.cogroup(candidates).applyInArrow(score_tile, schema)


@materialized
def _select_top_k(tiles: _CandidateBlocks, queries: DataFrame, k: int) -> DataFrame:
    """Return the top k matches for one block of queries."""
    # Scores are offset by the bound to make them non-negative. `floor` is the lower edge of the bin
    # that contains the kth score, and `wanted` is how many of the top k fall within that bin.
    state = queries.withColumns(
        {"floor": lit(0).cast("long"), "wanted": lit(k).cast("long")}
    )
    iteration = IterationState()
    for shift in reversed(range(0, (2 * tiles.bound).bit_length(), BIN_BITS)):
        state = iteration.advance(_refine_bins(tiles, state, shift))

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        tiles.over_scores(
            state, _filter_by_kth_score, "query_id long, vec_id long, score long"
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select(
            "query_id", "rank", "vec_id", (col("score") - tiles.bound).alias("score")
        )
    )


def _to_matrix(table: pa.Table, width: int, dtype: type) -> np.ndarray:
    matrix = np.zeros((len(table), width), dtype)
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


def _iter_tile_scores(
    queries: pa.Table, candidates: pa.Table, bound: int, width: int
) -> Iterator[tuple]:
    """Yield a tile's scores, offset by `bound`, in batches of queries. Self-matches score -1."""
    dtype = np.float64 if bound < DOUBLE_EXACT_INT_LIMIT else np.int64
    ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(candidates, width, dtype)
    batch_size = SCORES_PER_BATCH // max(len(ids), NUM_BINS) + 1
    for start in range(0, max(len(queries), 1), batch_size):
        batch = queries.slice(start, batch_size)
        scores = (_to_matrix(batch, width, dtype) @ vectors.T).astype(np.int64) + bound
        scores[batch["vec_id"].to_numpy()[:, None] == ids] = -1
        yield batch, ids, scores


def _refine_bins(tiles: _CandidateBlocks, state: DataFrame, shift: int) -> DataFrame:
    """Split each query's bin into bins of width 2**shift and select the one with the kth score."""

    def build_histograms(
        queries: pa.Table, _: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        bins = (scores - queries["floor"].to_numpy()[:, None]) >> shift
        flat_bins = (bins + np.arange(len(queries))[:, None] * NUM_BINS)[
            (bins >= 0) & (bins < NUM_BINS)
        ]
        counts = np.bincount(flat_bins, minlength=len(queries) * NUM_BINS).reshape(
            -1, NUM_BINS
        )
        # The global kth score is at least this tile's, so lower bins needn't be shuffled.
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bins = np.nonzero(
            (counts > 0) & (counts_above < queries["wanted"].to_numpy()[:, None])
        )
        ids = queries["vec_id"].take(query_idx)
        return pa.table({"vec_id": ids, "bin": bins, "scores": counts[query_idx, bins]})

    bin_desc_window = Window.partitionBy("vec_id").orderBy(desc("bin"))
    bins = (
        tiles.over_scores(state, build_histograms, "vec_id long, bin long, scores long")
        .groupBy("vec_id", "bin")
        .agg(F.sum("scores").alias("scores"))
        .withColumn("above", F.sum("scores").over(bin_desc_window) - col("scores"))
        .groupBy("vec_id")
        .agg(collect_list(struct("bin", "above")).alias("bins"))
    )
    kth_bin = array_min(F.filter("bins", lambda x: x.above < col("wanted")))
    return state.join(bins, "vec_id").select(
        "vec_id",
        "vector",
        (col("floor") + shiftleft(kth_bin.bin, shift)).alias("floor"),
        (col("wanted") - kth_bin.above).alias("wanted"),
    )


def _filter_by_kth_score(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Keep the scores above the kth score, plus up to `wanted` ties, lowest ids first."""
    kth_score, max_ties = (
        queries[name].to_numpy()[:, None] for name in ("floor", "wanted")
    )
    is_tie = scores == kth_score
    query_idx, candidate_idx = np.nonzero(
        (scores > kth_score) | (is_tie & (is_tie.cumsum(axis=1) <= max_ties))
    )
    matches = {
        "query_id": queries["vec_id"].take(query_idx),
        "vec_id": ids[candidate_idx],
    }
    return pa.table({**matches, "score": scores[query_idx, candidate_idx]})
