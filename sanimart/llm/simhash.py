"""Cluster near-duplicate documents using bit-sliced comparison of SimHash fingerprints.

When the bits are split into blocks, two fingerprints within the Hamming radius differ in at most
that many blocks, so they share a bucket for some combination of blocks (Manku, Jain and Das Sarma:
Detecting near-duplicates for web crawling, 2007). A bucket is stored as 64 bit planes, so one word
operation compares one bit of 64 fingerprints. There are no false negatives, and each task emits
only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from sanimart.llm.batches import (
    TokenizedTexts,
    rechunk_batches,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    segment_sums,
)
from sanimart.llm.corpus import small_batches, select_texts
from sanimart.operators.graphs import connected_components
from sanimart.operators.joins import lookup_join, broadcast_if_small
from sanimart.sources.scratch import materialize, materialized

FINGERPRINT_BITS = 64
HASH_SEED = 42
ALL_LANES_MASK = np.uint64(2**FINGERPRINT_BITS - 1)
# Skewed buckets are split into tiles of about this size, and each pair of tiles goes to one task.
FINGERPRINTS_PER_TILE = 2048
# Shuffling a fingerprint to one more bucket costs about as much as this many bit-sliced comparisons.
COMPARISONS_PER_SHUFFLE = 1000
BLOCKS_PER_BATCH = 16_384
EARLY_EXIT_INTERVAL = 8


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's `doc_id` and 64-bit SimHash `fingerprint`, as a signed integer.

    A bit is set if it is set in the XXH64 hash of more than half the text's word shingles, counting
    duplicates and lowercasing ASCII letters. A text with fewer than `shingle_words` words is a
    single shingle. A text that is null or has no words gets fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            words = TokenizedTexts(pc.ascii_lower(chunk["text"]))
            widths = np.minimum(words.counts, shingle_words)
            counts = np.where(widths > 0, words.counts - widths + 1, 0)
            starts = concat_ranges(words.offsets[:-1], counts)
            shingles = words.phrases(starts, starts + np.repeat(widths, counts))
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "u8"
            )
            offsets = lengths_to_offsets(counts)
            fingerprints = np.zeros(len(chunk), np.uint64)
            for bit in range(FINGERPRINT_BITS):
                votes = segment_sums(hashes >> bit & 1, offsets)
                fingerprints |= (2 * votes > counts).astype(np.uint64) << bit
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "fingerprint": fingerprints.view(np.int64)}
            )

    return select_texts(documents).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


@materialized
def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the lowest id in its cluster.

    Clusters are connected components, with an edge between fingerprints whose Hamming distance is
    at most `radius`. Null texts and texts without words are clustered like any other, texts are
    never truncated, and duplicate rows are preserved. Rows with a null id are dropped, other
    columns are ignored, and empty input gives an empty result.
    """
    with small_batches(documents):
        return cluster_fingerprints(
            materialize(compute_fingerprints(documents, shingle_words)), radius
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, with all its columns.

    If several rows share that id, keep the one whose text sorts first.
    """
    clusters = near_duplicates(documents, shingle_words, radius)
    canonical_ids = (
        clusters.filter(col("doc_id") == col("component_id")).groupBy("doc_id").count()
    )
    rows = select_texts(documents, struct("*").alias("row"))
    is_unique = col("count") == 1
    unique_rows = rows.join(
        broadcast_if_small(canonical_ids.filter(is_unique)), "doc_id", "left_semi"
    ).select("row.*")
    if canonical_ids.filter(~is_unique).isEmpty():
        return unique_rows
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    duplicate_rows = rows.join(
        broadcast_if_small(canonical_ids.filter(~is_unique)), "doc_id", "left_semi"
    )
    return unique_rows.union(
        duplicate_rows.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = 4, tile_size: int = FINGERPRINTS_PER_TILE
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `doc_id` and `fingerprint`."""
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"The radius must be at least 0 and below {FINGERPRINT_BITS}.")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    cells = _assign_cells(
        distinct.select("fingerprint"),
        build_block_masks(distinct.count(), radius),
        tile_size,
    )
    edges = (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            lambda batches: _find_edges(batches, radius), "left long, right long"
        )
    )
    nodes = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = distinct.join(broadcast_if_small(nodes), "fingerprint")
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    node_labels = lookup_join(nodes, min_ids, "component", spread_by="fingerprint")
    labels = distinct.join(
        broadcast_if_small(node_labels), "fingerprint", "left"
    ).select("fingerprint", coalesce("lowest", "doc_id").alias("component_id"))
    labelled = lookup_join(fingerprints, labels, "fingerprint", spread_by="doc_id")
    return labelled.select("doc_id", "fingerprint", "component_id")


def build_block_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one.

    More blocks give more masks but smaller buckets. The block count minimizes the estimated cost
    for `num_fingerprints` and does not affect which pairs are found.
    """

    def estimate_cost(num_blocks: int) -> float:
        comparisons = (
            num_fingerprints
            / 2 ** (FINGERPRINT_BITS * (num_blocks - radius) / num_blocks)
            / 2
        )
        return comb(num_blocks, radius) * (COMPARISONS_PER_SHUFFLE + comparisons)

    num_blocks = min(range(radius + 1, FINGERPRINT_BITS + 1), key=estimate_cost)
    masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [sum(subset) for subset in combinations(masks, num_blocks - radius)]


def _assign_cells(distinct: DataFrame, masks: list[int], tile_size: int) -> DataFrame:
    """Assign each `fingerprint` to bounded-size cells; any pair within the radius shares a `cell`."""
    fingerprint = col("fingerprint")
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    bucket = xxhash64("mask", fingerprint.bitwiseAND(col("mask")))
    entries = distinct.withColumn(
        "mask", explode(lit(signed_masks).cast("array<bigint>"))
    ).select(fingerprint, bucket.alias("bucket"))
    skewed_buckets = materialize(
        entries.groupBy("bucket")
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .filter(col("tiles") > 2)
    )
    num_tiles = coalesce("tiles", lit(2))
    tile = pmod(xxhash64(fingerprint), num_tiles)
    other_tile = col("other")
    cell = xxhash64("bucket", least(tile, other_tile), greatest(tile, other_tile))
    return (
        lookup_join(entries, skewed_buckets, "bucket", spread_by="fingerprint")
        .withColumn(
            "other", explode(array_remove(sequence(lit(0), num_tiles - 1), tile))
        )
        .select(cell.alias("cell"), fingerprint)
    )


def _iter_complete_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk sorted batches into arrays of cells and fingerprints without splitting any cell."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _find_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for cells, fingerprints in _iter_complete_cells(batches):
        fingerprints = fingerprints[np.lexsort((fingerprints, cells))]
        indices = np.arange(len(fingerprints))
        cell_ends = np.searchsorted(cells, cells, side="right")
        roots = reduce(
            _union_components,
            find_close_pairs(fingerprints.view(np.uint64), cell_ends, radius),
            indices,
        )
        has_parent = roots != indices
        yield pa.record_batch(
            {"left": fingerprints[roots[has_parent]], "right": fingerprints[has_parent]}
        )


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge `pairs` into the union-find `roots`, mapping each index to its component's lowest."""
    roots = roots.copy()
    while (pairs := roots[pairs]).size:
        pairs = pairs[:, pairs[0] != pairs[1]]
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield the index pairs i < j < `ends[i]` whose fingerprints are within the Hamming radius.

    Fingerprints are packed into blocks of 64 lanes; `planes[b, k]` holds bit b of every
    fingerprint in block k.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % FINGERPRINT_BITS))
    columns = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    planes = np.ascontiguousarray(columns).view(np.uint64)
    query_indices = np.flatnonzero(np.arange(len(fingerprints)) + 1 < ends)
    first_blocks = (query_indices + 1) // FINGERPRINT_BITS
    block_counts = (ends[query_indices] - 1) // FINGERPRINT_BITS - first_blocks + 1
    for batch in slice_by_size(block_counts, BLOCKS_PER_BATCH):
        indices = np.repeat(query_indices[batch], block_counts[batch])
        blocks = concat_ranges(first_blocks[batch], block_counts[batch])
        skip_low = np.maximum(indices + 1 - blocks * FINGERPRINT_BITS, 0).astype(
            np.uint64
        )
        skip_high = np.maximum(
            (blocks + 1) * FINGERPRINT_BITS - ends[indices], 0
        ).astype(np.uint64)
        lanes = (ALL_LANES_MASK << skip_low) & (ALL_LANES_MASK >> skip_high)
        rows, lanes = _find_lanes_within_radius(
            planes, fingerprints[indices], blocks, lanes, radius
        )
        row, lane = np.nonzero(_unpack_bits(lanes))
        yield np.stack(
            [indices[rows[row]], blocks[rows[row]] * FINGERPRINT_BITS + lane]
        )


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the (query, block, lanes) rows that match within the radius.

    Each lane counts its differing bits in a vertical counter that is preset to overflow as soon as
    the radius is exceeded. A carry-save adder adds two planes at a time to the lowest digit.
    """
    num_digits = max(radius.bit_length(), 1)
    preset = 2**num_digits - 1 - radius
    counter = [
        np.full(len(blocks), ALL_LANES_MASK * (preset >> digit & 1))
        for digit in range(num_digits)
    ]
    rows = np.arange(len(blocks))
    for bit in range(0, FINGERPRINT_BITS, 2):
        diff_a, diff_b = (
            planes[plane, blocks] ^ -(queries >> plane & 1) for plane in (bit, bit + 1)
        )
        half_sum = diff_a ^ diff_b
        counter[0], carry = counter[0] ^ half_sum, (diff_a & diff_b) | (
            counter[0] & half_sum
        )
        for digit in range(1, num_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lanes = lanes & ~carry
        if (bit + 2) % EARLY_EXIT_INTERVAL == 0:
            active = np.flatnonzero(lanes)
            state = (rows, queries, blocks, lanes, *counter)
            rows, queries, blocks, lanes, *counter = (array[active] for array in state)
            if not len(rows):
                break
    return rows, lanes
