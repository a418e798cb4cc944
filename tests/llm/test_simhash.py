"""Test SimHash clustering against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from sanimart.llm.jobs import near_duplicate_groups
from sanimart.llm.simhash import (
    build_block_masks,
    find_close_pairs,
    drop_near_duplicates,
    cluster_fingerprints,
)
from tests.llm.corpora import (
    ASCII_LOWER,
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    read_rows,
    drop_null_ids,
    split_words,
)
from tests.support import create_df, collect_sorted_rows


def plain_fingerprint(text):
    words = split_words(text.translate(ASCII_LOWER))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(ids, fingerprints):
    fingerprints = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def generate_near_duplicate_fingerprints(count):
    """Generate clustered fingerprints, each within Hamming distance 7 of an earlier one."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, 2**63 + 12345678901234567]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.randint(0, 7))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_find_close_pairs_matches_brute_force(radius):
    fingerprints = generate_near_duplicate_fingerprints(500)
    ends = np.repeat([1, 64, 129, 500], [1, 63, 65, 371])
    actual = np.hstack(list(find_close_pairs(fingerprints, ends, radius)))
    within_radius = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1
    )
    in_range = np.arange(500) < ends[:, None]
    assert sorted(actual.T.tolist()) == np.argwhere(within_radius & in_range).tolist()


@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**12])
def test_block_masks_tolerate_any_four_bit_flips(count):
    rng = random.Random(0)
    masks = build_block_masks(count, radius=4)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)
    assert count / 2 ** min(mask.bit_count() for mask in masks) < 10_000


def test_tiling_skewed_buckets_preserves_connected_components(spark):
    fingerprints = generate_near_duplicate_fingerprints(700)
    ids = random.Random(1).sample(range(-50, 5000), 700)
    rows = list(zip(ids, fingerprints.view(np.int64).tolist()))
    clusters_df = cluster_fingerprints(
        create_df(spark, "doc_id long, fingerprint long", rows), tile_size=4
    )
    expected = (
        (*row, cluster_id)
        for row, cluster_id in zip(rows, reference_components(ids, fingerprints))
    )
    assert collect_sorted_rows(clusters_df) == sorted(expected)


def test_sample_clusters_match_reference(spark, sample):
    ids, texts = zip(*read_rows(sample, "documents", "doc_id", "text"))
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        (f"{fp:016x}" for fp in fingerprints),
        reference_components(ids, fingerprints),
    )
    assert collect_sorted_rows(near_duplicate_groups(spark, sample)) == sorted(expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 2000)
    rows = [
        (5, text),
        (2, f"{text} more"),
        (7, text.replace(" ", "\n")),
        (8, "ONE"),
        *make_edge_case_rows(),
    ]
    ids, texts = zip(*drop_null_ids(rows))
    canonical_ids = set(reference_components(ids, list(map(plain_fingerprint, texts))))
    assert canonical_ids == {2, 8, 9000, 9004, 9005, 9006, 9007}
    input_df = documents(spark, rows)
    expected = {str(row) for row in records(input_df) if row["doc_id"] in canonical_ids}
    assert sorted(map(str, records(drop_near_duplicates(input_df)))) == sorted(expected)
