"""Flat-array views of the Arrow record batches processed by Python workers."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are about 10x the size of the input text, so process it in bounded chunks.
CHUNK_BYTES = 2 * 1024 * 1024
SPACE, NEWLINE = ord(" "), ord("\n")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`, returning zero for empty segments."""
    is_nonempty = offsets[1:] > offsets[:-1]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a list into slices whose total size, excluding the last item, is under `limit`."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batches with about `limit` bytes of `text` each, never splitting a row."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class TokenizedTexts:
    """A batch of texts tokenized into words on ASCII whitespace.

    `data` holds the concatenated bytes with a newline after each text, and `text_offsets` holds
    each text's offset in `data`. Word i is `data[starts[i]:ends[i]]`. Text j has `counts[j]` words,
    starting at word index `offsets[j]`.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = get_string_buffers(texts)
        self.data = np.insert(data, offsets[1:], NEWLINE)
        self.text_offsets = offsets + np.arange(len(offsets))
        self._in_word = (self.data != SPACE) & ((self.data < 9) | (self.data > 13))
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        offsets = lengths_to_offsets(self.ends - self.starts)
        word_bytes = self.data[self._in_word]
        words = pa.LargeStringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        ).dictionary_encode()
        return words.dictionary.cast(pa.string()), words.indices.to_numpy()

    def phrases(
        self, word_starts: np.ndarray, word_stops: np.ndarray
    ) -> Iterator[bytes]:
        """Return the words in each half-open range of word indices, joined by single spaces."""
        normalized = self.data.copy()
        keep_mask = self._in_word.copy()
        normalized[self.ends], keep_mask[self.ends] = SPACE, True
        joined = normalized[keep_mask].tobytes()
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        slices = map(
            slice, offsets[word_starts].tolist(), (offsets[word_stops] - 1).tolist()
        )
        return map(joined.__getitem__, slices)
