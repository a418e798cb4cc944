"""Test the tree-reduction BPE codec against tiktoken."""

import base64
import hashlib
import random
import unicodedata
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sanimart.llm.bpe import BytePairCodec, decode_documents, encode_documents
from sanimart.llm.corpus import resolve_tokenizer_path
from sanimart.llm.jobs import BPE_RANKS_FILE, token_round_trip
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_rows,
    load_tiktoken_encoding,
    drop_null_ids,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(resolve_tokenizer_path(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def packed_ids():
    encoding = load_tiktoken_encoding(resolve_tokenizer_path(BPE_RANKS_FILE))
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=st.text() | st.text("aet h'\n=é日1", max_size=400))
def test_encoding_matches_tiktoken_and_round_trips(codec, packed_ids, text):
    ids = codec.encode(text)
    assert ids.tobytes() == packed_ids(text) and codec.decode(ids) == text.encode()


def test_pretokenization_matches_tiktoken_for_assigned_code_points(codec, packed_ids):
    # The two libraries may support different Unicode versions and disagree on newly added characters.
    excluded_categories = ("Cs", "Cn")
    characters = (
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in excluded_categories
    )
    texts = (f"a{character}'s {character}{character} 1" for character in characters)
    assert [
        text for text in texts if codec.encode(text).tobytes() != packed_ids(text)
    ] == []


@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_tiktoken_with_long_range_merges(tmp_path, seed):
    rng = random.Random(seed)
    merged_tokens = [
        bytes(word) for size in range(2, 7) for word in product(b"ab", repeat=size)
    ]
    vocab = [bytes([byte]) for byte in range(256)] + rng.sample(merged_tokens, 80)
    path = tmp_path / "shuffled.tiktoken"
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank) for rank, token in enumerate(vocab)
    )
    path.write_bytes(b"".join(lines))
    bpe_codec = BytePairCodec(path)
    reference = load_tiktoken_encoding(path)
    for size in range(1, 400):
        text = "".join(rng.choices("ab", k=size))
        assert bpe_codec.encode(text).tolist() == reference.encode_ordinary(text)


def test_edge_case_rows_round_trip(spark, codec, packed_ids):
    rows = [*make_edge_case_rows(), (1, " " + "=" * 100_001 + "\n" * 5000)]
    encoded_df = encode_documents(documents(spark, rows), codec)
    assert collect_sorted_rows(encoded_df) == sorted(
        (doc_id, packed_ids(text)) for doc_id, text in drop_null_ids(rows)
    )
    decoded = collect_sorted_rows(decode_documents(encoded_df, codec))
    assert decoded == sorted(
        (doc_id, text.encode()) for doc_id, text in drop_null_ids(rows)
    )


def test_sample_digests_match_reference(spark, sample, packed_ids):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(payload).hexdigest() for payload in (ids, text.encode())),
        )
        for doc_id, text in read_rows(sample, "documents", "doc_id", "text")
        for ids in [packed_ids(text)]
    ]
    assert collect_sorted_rows(token_round_trip(spark, sample)) == sorted(expected)
