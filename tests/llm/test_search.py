"""Test histogram-based top-k selection against a full sort of all scores."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sanimart.llm.jobs import nearest_embeddings
from sanimart.llm.search import quantize_embeddings, top_matches
from tests.llm.corpora import read_rows
from tests.support import create_df, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0], [1e30, 1.0]]


def reference_matches(rows, every):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % every == 0):
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:5], 1):
            yield query_id, rank, vec_id, -neg_score


def test_sample_nearest_neighbors_match_reference(spark, sample):
    expected = reference_matches(
        read_rows(sample, "embeddings", "vec_id", "embedding"), every=50
    )
    assert collect_sorted_rows(nearest_embeddings(spark, sample)) == list(expected)


@pytest.mark.parametrize(
    "vectors",
    [
        [random.Random(n).choices([-0.5, 0.0, 0.3], k=n % 4) for n in range(150)],
        (1e6 + np.random.default_rng(0).integers(0, 3, (40, 2)) / 256).tolist(),
        [[0.0], [0.0], [0.0]],
        [[1.0]],
    ],
    ids=["ties", "beyond doubles", "fewer than k", "alone"],
)
def test_edge_case_vectors_match_reference_across_tiles(spark, vectors):
    rows = list(enumerate(vectors, -7))
    input_rows = [
        *rows,
        rows[0],
        *((7000 + 7 * n, v) for n, v in enumerate(INVALID_EMBEDDINGS)),
        (None, [9.0]),
    ]
    embeddings_df = create_df(spark, SCHEMA, input_rows).withColumns(
        {"vector": lit(1), "row": lit(2)}
    )
    candidates_df = quantize_embeddings(embeddings_df)
    matches_df = top_matches(
        candidates_df.filter("vec_id % 7 = 0"), candidates_df, block_components=40
    )
    assert collect_sorted_rows(matches_df) == list(reference_matches(rows, every=7))
