"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: the encodings of two adjacent byte strings can be combined by re-encoding
a window around the boundary. Each pre-tokenized piece is therefore split recursively down to a few
bytes and the results merged. This takes near-linear time for pieces of any length and lets words
share cached substrings.

Correctness: a token sequence is the encoding of its bytes if and only if every adjacent pair is
the encoding of its own bytes (Berglund and van der Merwe: Formalizing BPE tokenization, 2023). Once
re-encoding leaves the window's first and last tokens unchanged, every adjacent pair in the combined
sequence comes from one of three valid encodings (left, window or right), so the result is valid.
"""

import base64
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sanimart.llm.batches import rechunk_batches
from sanimart.llm.corpus import broadcast_model, select_texts

# Pre-tokenization regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")
LEAF_BYTES = 4
LEAF_IDS = 4096
REMEMBERED_PIECES = 750_000
REMEMBERED_PARTS = 200_000
MAX_CACHED_LENGTH = 64

# Token sequences are stored as strings with one code point per id: compact and fast to splice.
Tokens = str


class _BoundedCache(dict):
    """A size-bounded cache that memoizes a function for short keys.

    When full, it evicts the newest quarter of entries, since keys first seen later tend to be rarer.
    """

    def __init__(self, func: Callable, max_size: int):
        self._function, self._most = func, max_size

    def __missing__(self, key):
        result = self._function(key)
        if len(key) <= MAX_CACHED_LENGTH:
            if len(self) >= self._most:
                for _ in range(self._most // 4):
                    self.popitem()
            self[key] = result
        return result


class BytePairCodec:
    """A BPE codec loaded from a `.tiktoken` rank file. Special tokens are not supported."""

    def __init__(self, ranks_path: str | Path, pattern: str = SPLIT_PATTERN):
        fields = Path(ranks_path).read_bytes().split()
        self._ranks = dict(
            zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2]))
        )
        self._pattern = regex.compile(pattern)
        self.size = max(self._ranks.values()) + 1
        self._spellings = np.full(self.size, b"", object)
        for token_bytes, rank in self._ranks.items():
            self._spellings[rank] = token_bytes

    @cached_property
    def _pieces(self) -> _BoundedCache:
        return _BoundedCache(self._encode_piece, REMEMBERED_PIECES)

    @cached_property
    def _halves(self) -> _BoundedCache:
        return _BoundedCache(self._reduce, REMEMBERED_PARTS)

    @cached_property
    def _windows(self) -> _BoundedCache:
        get_bytes = {
            chr(rank): token_bytes for token_bytes, rank in self._ranks.items()
        }.get
        return _BoundedCache(
            lambda tokens: self._merge(b"".join(map(get_bytes, tokens))),
            REMEMBERED_PARTS,
        )

    def encode(self, text: str) -> np.ndarray:
        pieces = self._pattern.findall(text, concurrent=False)
        tokens = "".join(map(self._pieces.__getitem__, pieces))
        return np.frombuffer(tokens.encode("utf-32-le", "surrogatepass"), ID_TYPE)

    def decode(self, ids: Sequence[int] | np.ndarray) -> bytes:
        if len(ids) <= LEAF_IDS:
            return b"".join(self._spellings.take(ids).tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _encode_piece(self, piece: str) -> Tokens:
        data = piece.encode()
        return chr(self._ranks[data]) if data in self._ranks else self._reduce(data)

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) <= LEAF_BYTES:
            return self._merge(data)
        # Split at a power of two so that both halves of a long repeated-byte run stay aligned.
        middle = 1 << (len(data) - 1).bit_length() - 1
        return self._join(self._halves[data[:middle]], self._halves[data[middle:]])

    def _join(self, left: Tokens, right: Tokens) -> Tokens:
        lookback = lookahead = 1
        while True:
            window = self._windows[left[-lookback:] + right[:lookahead]]
            left_stable = lookback >= len(left) or window[0] == left[-lookback]
            right_stable = lookahead >= len(right) or window[-1] == right[lookahead - 1]
            if left_stable and right_stable:
                return left[:-lookback] + window + right[lookahead:]
            lookback = lookback * (2 - left_stable)
            lookahead = lookahead * (2 - right_stable)

    def _merge(self, data: bytes) -> Tokens:
        """Apply standard BPE: repeatedly merge the lowest-rank adjacent pair, leftmost first."""
        size, get_rank = len(data), self._ranks.get
        # Tokens form a linked list indexed by start offset. A merged-away token has end None.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            middle = ends[start]
            if middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, None, start
                if (
                    end < size
                    and (rank := get_rank(data[start : ends[end]])) is not None
                ):
                    heappush(merge_heap, (rank, start, ends[end]))
                if (
                    start
                    and (rank := get_rank(data[prev_starts[start] : end])) is not None
                ):
                    heappush(merge_heap, (rank, prev_starts[start], end))
        return "".join(
            [chr(get_rank(data[pos:end])) for pos, end in enumerate(ends[:size]) if end]
        )


def encode_documents(
    documents: DataFrame, codec: BytePairCodec, with_decoded: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, packed as little-endian uint32 as in token shards.

    Null and empty texts produce no ids, and long texts are never truncated. Rows are encoded
    independently, with no deduplication or shuffle. `with_decoded` adds a `decoded` column with
    the round-tripped bytes, computed in the same pass.
    Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    broadcast_codec = broadcast_model(documents, codec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            ids = list(map(broadcast_codec.value.encode, chunk["text"].to_pylist()))
            columns = {
                "doc_id": chunk["doc_id"],
                "ids": [row_ids.tobytes() for row_ids in ids],
            }
            if with_decoded:
                columns["decoded"] = list(map(broadcast_codec.value.decode, ids))
            yield pa.record_batch(columns)

    schema = "doc_id long, ids binary" + (", decoded binary" if with_decoded else "")
    return select_texts(documents).mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each row's `doc_id` and the `decoded` bytes of its packed `ids` (empty if null)."""
    broadcast_codec = broadcast_model(encoded, codec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = (
                np.frombuffer(packed or b"", ID_TYPE)
                for packed in batch["ids"].to_pylist()
            )
            decoded = pa.array(map(broadcast_codec.value.decode, ids), pa.binary())
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    valid_docs = encoded.select(col("doc_id").cast("long"), "ids").dropna(
        subset="doc_id"
    )
    return valid_docs.mapInArrow(decode_batches, "doc_id long, decoded binary")
