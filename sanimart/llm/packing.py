"""Packs tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its
pieces' squared lengths. In decreasing order of length, each piece is assigned to the open sequence
that fits it in all three dimensions and has the smallest weighted residual norm afterwards
(Panigrahy, Talwar, Uyeda and Wieder: Heuristics for vector bin packing, 2011).
"""

import zlib
from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from sanimart.llm.batches import (
    TokenizedTexts,
    get_string_buffers,
    rechunk_batches,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from sanimart.llm.corpus import broadcast_model, small_batches, select_texts
from sanimart.sources.scratch import materialize

ID_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 24 * 1024 * 1024
WORDS_PER_BATCH = 2048
# Pieces are hash-partitioned into independently packed pools. Each wastes about half a sequence.
PIECES_PER_POOL = 8192
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class SequenceCapacity(NamedTuple):
    """Per-sequence limits, and the weight of each limit's unused fraction in the best-fit cost."""

    tokens: int = 2048
    documents: int = 512
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, int(self.attention**0.5))


class WordCache:
    """Caches each word's packed token ids in flat arrays, which use far less memory than a dict."""

    def __init__(self, most_bytes: int = MAX_CACHE_BYTES):
        self._most_bytes = most_bytes
        self._words = pa.array([""])
        self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def _make_room(self) -> None:
        """Evict the newest quarter of the entries, since words first seen later tend to be rarer."""
        num_retained = len(self._rows) * 3 // 4
        is_retained = self._rows < num_retained
        self._hashes, self._rows = self._hashes[is_retained], self._rows[is_retained]
        self._words, self._ids = self._words[:num_retained], self._ids[:num_retained]

    def ids_of(
        self, words: pa.Array, encode: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return the packed ids of the given distinct words, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > self._most_bytes:
            self._make_room()
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order], side="right")
        rows = np.empty(len(words), np.int32)
        rows[order] = self._rows[positions - 1]
        is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )[order]
        miss_indices = order[is_miss]
        rows[miss_indices] = len(self._rows) + np.arange(len(miss_indices))
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[miss_indices])
        self._rows = np.insert(self._rows, positions[is_miss], rows[miss_indices])
        self._words = pa.concat_arrays([self._words, words.take(miss_indices)])
        self._ids = pa.concat_arrays(
            [self._ids, encode(words.take(miss_indices).to_pylist())]
        )
        return self._ids.take(rows)


class _Encoder:
    """Wraps a tokenizer, encoding each distinct word once if the tokenizer discards whitespace."""

    def __init__(self, path: str | Path):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache()
        probe = " One word,\tthen  another 12 \n's "
        text_ids, *word_ids = self._encode_texts([probe, *probe.split()]).to_pylist()
        self._by_word = text_ids == b"".join(word_ids)

    def _encode_texts(self, texts: list[str]) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        packed = (np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings)
        return pa.array(packed, pa.large_binary())

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids, counts = [], []
        for batch in batched(words, WORDS_PER_BATCH):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        arrays = (lengths_to_offsets(counts) * ID_TYPE.itemsize, np.array(ids, ID_TYPE))
        buffers = [None, *map(pa.py_buffer, arrays)]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and each text's offset into them."""
        if self._by_word:
            tokenized = TokenizedTexts(texts)
            distinct_words, word_indices = tokenized.distinct()
            data, offsets = get_string_buffers(
                self._cache.ids_of(distinct_words, self._encode_words).take(
                    word_indices
                )
            )
            offsets = offsets[tokenized.offsets]
        else:
            data, offsets = get_string_buffers(self._encode_texts(texts.to_pylist()))
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: SequenceCapacity = SequenceCapacity(),
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per document piece, with its `sequence_id` and its `offset` in that sequence.

    Each document is encoded as its token ids followed by `eos_id`, so a null or empty text has
    length 1. Only documents too long for a sequence are split, into maximum-length pieces and a
    remainder. `piece` is zero-based, `start` is the piece's token offset in the document, and
    `ids_crc32` is the checksum of its ids as little-endian 32-bit integers. Duplicate rows are each
    packed. If `with_ids` is false, only the plan is returned and `ids` are not stored or shuffled.
    Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    if min(capacity.longest_piece, capacity.documents) < 1:
        raise ValueError("Every capacity must be at least 1.")
    encoder_bc = broadcast_model(documents, _Encoder(tokenizer_path))
    max_length = capacity.longest_piece

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            ids, offsets = encoder_bc.value.encode(chunk["text"])
            ids, doc_lengths = np.insert(ids, offsets[1:], eos_id), np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_length)
            doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * max_length, max_length
            )
            piece_offsets = lengths_to_offsets(lengths)
            columns = {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_length,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(piece_ids)
                    for piece_ids in np.split(ids, piece_offsets[1:-1])
                ],
            }
            if with_ids:
                columns["ids"] = to_list_array(ids.astype(np.int32), piece_offsets)
            yield pa.record_batch(columns)

    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    with small_batches(documents):
        return pack_pieces(
            materialize(select_texts(documents).mapInArrow(split_into_pieces, schema)),
            capacity,
        )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have `doc_id`, `piece` and `length` columns.

    Pieces of equal length are placed in `doc_id` and `piece` order, and best-fit ties go to the
    older sequence, so the result doesn't depend on the input's partitioning or row order.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    num_pools = pieces_df.count() // pool_pieces + 1
    pooled_df = pieces_df.withColumns(
        {
            "sequence_id": pmod(xxhash64("doc_id", "piece"), lit(num_pools)),
            "offset": lit(0).cast("long"),
        }
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        pool = pool.sort_by(sort_keys)
        sequence_indices, offsets = pack_best_fit(pool["length"].to_numpy(), capacity)
        sequence_ids = sequence_indices * num_pools + pool["sequence_id"].to_numpy()
        return (
            pool.drop_columns(["sequence_id", "offset"])
            .append_column("sequence_id", pa.array(sequence_ids))
            .append_column("offset", pa.array(offsets))
        )

    return pooled_df.groupBy("sequence_id").applyInArrow(
        pack_pool, pooled_df.schema.toNullable()
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces by best fit in the given order, returning their sequence indices and offsets."""
    limits = np.array(capacity[:3], float)
    weights = np.array(capacity.weights) / limits**2
    demands = np.stack([lengths, np.ones(len(lengths)), lengths**2], axis=1)
    if (demands > limits).any():
        raise ValueError("A piece is too long for an empty sequence.")
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    num_open = 0
    for index, demand in enumerate(demands):
        candidates = np.flatnonzero(
            (remaining[:, :num_open] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            best = candidates[
                np.argmin(weights @ (remaining[:, candidates] - demand[:, None]) ** 2)
            ]
        else:
            best, num_open = num_open, num_open + 1
        sequence_indices[index], offsets[index] = (
            best,
            capacity.tokens - remaining[0, best],
        )
        remaining[:, best] -= demand
    return sequence_indices, offsets


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' ordered `doc_ids` and `lengths`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
