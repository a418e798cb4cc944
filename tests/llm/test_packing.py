"""Test sequence packing against the tokenizers library and all capacity limits."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sanimart.llm.corpus import resolve_tokenizer_path
from sanimart.llm.jobs import PACKING_TOKENIZER, packing_plan
from sanimart.llm.packing import (
    SequenceCapacity,
    WordCache,
    pack_best_fit,
    pack_documents,
    pack_pieces,
    assemble_sequences,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    read_rows,
    drop_null_ids,
)
from tests.support import create_df


def reference_chunks(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    for doc_id, text in drop_null_ids(rows):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), max_length)):
            chunk_ids = ids[start : start + max_length]
            yield doc_id, chunk_index, start, len(chunk_ids), zlib.crc32(chunk_ids)


def validate_packed_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return its chunk lengths."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(sequences[row["sequence_id"]])
        sequences[row["sequence_id"]].append(row["length"])
    for lengths in sequences.values():
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        assert sum(length**2 for length in lengths) <= capacity.attention
    return list(sequences.values())


def test_packs_all_sample_chunks_with_minimal_padding(spark, sample):
    packed_rows = records(packing_plan(spark, sample))
    expected = reference_chunks(
        read_rows(sample, "documents", "doc_id", "text"), PACKING_TOKENIZER, 2048
    )
    assert sorted(tuple(row.values())[:5] for row in packed_rows) == sorted(expected)
    sequences = validate_packed_sequences(packed_rows, SequenceCapacity())
    assert len(sequences) <= 1.005 * sum(map(sum, sequences)) / 2048 + 1


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packed_sequences(spark, name):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n)) for n in range(60)),
        (70, "a " * 49),
        (71, "a " * 50),
    ]
    capacity = SequenceCapacity(tokens=64, documents=3, attention=50**2)
    packed_df = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(name), capacity
    )
    validate_packed_sequences(records(packed_df), capacity)
    actual = [
        (doc_id, zlib.crc32(np.array(row["ids"][end - length : end], "<u4")))
        for row in records(assemble_sequences(packed_df))
        for doc_id, length, end in zip(
            row["doc_ids"], row["lengths"], accumulate(row["lengths"])
        )
    ]
    assert sorted(actual) == sorted(
        (chunk[0], chunk[4]) for chunk in reference_chunks(rows, name, 50)
    )


def test_sequence_ids_are_unique_across_pools_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, 0, rng.randint(1, 2048)) for n in range(900)]
    chunks_df = create_df(spark, "doc_id long, piece int, length long", rows)
    single_partition, multi_partition = (
        records(pack_pieces(chunks_df.repartition(n), pool_pieces=100)) for n in (1, 5)
    )
    assert len(single_partition) == 900 and sorted(single_partition, key=str) == sorted(
        multi_partition, key=str
    )
    validate_packed_sequences(single_partition, SequenceCapacity())


def test_capacity_weights_determine_best_fit_sequence():
    lengths = np.array([7, 4, 4, 1])
    by_tokens, by_attention = (
        SequenceCapacity(10, 5, 100, weights) for weights in [(1, 0, 0), (0, 0, 1)]
    )
    assert pack_best_fit(lengths, by_tokens)[0].tolist() == [0, 1, 1, 1]
    assert pack_best_fit(lengths, by_attention)[0].tolist() == [0, 1, 1, 0]
    with pytest.raises(ValueError, match="too long"):
        pack_best_fit(np.array([11]), by_tokens)


def test_full_word_cache_returns_correct_ids_and_retains_oldest_entries():
    cache = WordCache(most_bytes=2000)
    rng = random.Random(0)
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return pa.array([word.encode() for word in words], pa.large_binary())

    for size in range(60):
        words = ["the", *map(str, rng.sample(range(500), size))]
        assert cache.ids_of(pa.array(words), encode).to_pylist() == list(
            map(str.encode, words)
        )
    assert cache_misses.count("the") == 1 and len(cache_misses) > 501
