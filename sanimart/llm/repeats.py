"""Deduplicates passages across the corpus using sliding spans of sentences.

A span is a run of consecutive sentences that is too long to recur by chance. The shortest span
starting at each sentence and the shortest span ending there are hashed; together they cover every
sentence of any longer run. The hashes are matched across the corpus, and the sentences of every
occurrence except the first are removed. Each hash is shuffled at most once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    length,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from sanimart.llm.batches import NEWLINE, TokenizedTexts, rechunk_batches
from sanimart.llm.corpus import (
    TEXT_KEY,
    bind_once,
    apply_edits,
    has_words,
    with_text_key,
    small_batches,
    select_texts,
)
from sanimart.operators.joins import salts_by_key, broadcast_if_small
from sanimart.sources.scratch import materialize, materialized

SENTENCE_TERMINATORS = list(b".!?")
CLOSING_PUNCTUATION = list(b"\"')]")
HASH_COLUMNS = ["high", "low"]


class MinSpanSize(NamedTuple):
    """A span needs at least `sentences` sentences and `words` words, or `words_alone` words."""

    sentences: int = 3
    words: int = 16
    words_alone: int = 24


def find_duplicate_spans(
    documents: DataFrame, size: MinSpanSize = MinSpanSize()
) -> DataFrame:
    """Return each row's `doc_id`, its `text` with duplicate spans removed, and the `cuts` applied.

    Cuts are (`start`, `end`) offsets into the original text's UTF-8 bytes. A sentence ends at a
    line break, or with a word ending in `.`, `!` or `?` and an optional closing quote or bracket.
    It includes its trailing whitespace. Span comparison ignores whitespace differences and ASCII
    case. The first occurrence is the earliest one in the lowest `doc_id`, so rows that share an id
    are not deduplicated against each other. Null texts become empty; long texts are not truncated.
    Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    texts = with_text_key(select_texts(documents))
    cuts = col("cuts")
    return texts.join(
        broadcast_if_small(_find_cuts(texts, size)), TEXT_KEY, "left"
    ).select(
        "doc_id",
        when(cuts.isNull(), col("text"))
        .otherwise(_apply_cuts(col("text"), cuts))
        .alias("text"),
        coalesce(cuts, array()).alias("cuts"),
    )


def remove_duplicate_spans(
    documents: DataFrame, size: MinSpanSize = MinSpanSize()
) -> DataFrame:
    """Remove duplicate spans as in `find_duplicate_spans`, preserving all document columns.

    Documents that lose all their words are dropped. Those without cuts are unchanged, even if their
    text is null.
    """

    def rewrite_text(text: Column, cuts: Column) -> Column:
        return bind_once(
            _apply_cuts(text, cuts),
            lambda remaining: when(has_words(remaining), remaining),
        )

    cuts = _find_cuts(with_text_key(select_texts(documents)), size)
    return apply_edits(documents, cuts.withColumnRenamed("cuts", "edits"), rewrite_text)


def _apply_cuts(text: Column, cuts: Column) -> Column:
    def join_segments(text_bytes: Column) -> Column:
        def get_segment_after(cut: Column, index: Column) -> Column:
            segment_end = coalesce(get(cuts, index + 1).start, length(text_bytes))
            return substr(text_bytes, cut.end + 1, segment_end - cut.end).cast("string")

        prefix = substr(text_bytes, lit(1), cuts[0].start).cast("string")
        return concat(prefix, array_join(transform(cuts, get_segment_after), ""))

    return bind_once(text.cast("binary"), join_segments)


@materialized
def _find_cuts(texts: DataFrame, size: MinSpanSize) -> DataFrame:
    """Return the sorted, non-overlapping `cuts` of each text that contains duplicate spans."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_hash_spans(batch, size) for batch in rechunk_batches(batches))

    schema = "doc_id long, text_hash int, high long, low long, start int, end int, again boolean"
    with small_batches(texts):
        spans = materialize(texts.mapInArrow(hash_batches, schema))
    cross_doc_duplicates = _with_first_doc_id(spans.filter(~col("again"))).filter(
        col("doc_id") != col("first_doc_id")
    )
    span_columns = [*TEXT_KEY, "start", "end"]
    duplicates = cross_doc_duplicates.select(span_columns).unionByName(
        spans.filter("again").select(span_columns)
    )

    offset_window = Window.partitionBy(TEXT_KEY).orderBy("start", "end")
    max_prev_end = F.max("end").over(
        offset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn("opens", coalesce(col("start") > max_prev_end, lit(True)))
        .withColumn("cut", count_if("opens").over(offset_window))
        .groupBy(*TEXT_KEY, "cut")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(TEXT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("cuts"))
    )


def _with_first_doc_id(spans: DataFrame) -> DataFrame:
    """Add `first_doc_id`, the lowest id among all spans with the same hash.

    Equal hashes are co-located by a single shuffle. Hot keys that would skew a task (at most a few
    per shuffle partition) are instead aggregated map-side and joined back by broadcast.
    """
    min_doc_id = F.min("doc_id")
    min_doc_id_per_hash = min_doc_id.over(Window.partitionBy(HASH_COLUMNS))
    hot_keys = list(salts_by_key(spans, HASH_COLUMNS))
    if not hot_keys:
        return spans.withColumn("first_doc_id", min_doc_id_per_hash)
    is_hot = xxhash64(*HASH_COLUMNS).isin(hot_keys)
    hot_first_ids = (
        spans.filter(is_hot).groupBy(HASH_COLUMNS).agg(min_doc_id.alias("first_doc_id"))
    )
    unskewed_spans = spans.filter(~is_hot).withColumn(
        "first_doc_id", min_doc_id_per_hash
    )
    return unskewed_spans.unionByName(
        spans.join(broadcast(hot_first_ids), HASH_COLUMNS)
    )


def _sentence_offsets(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte_pos = words.ends - 1
    last_byte_pos -= np.isin(words.data[last_byte_pos], CLOSING_PUNCTUATION) & (
        last_byte_pos > words.starts
    )
    is_sentence_start = np.concatenate(
        [[True], np.isin(words.data[last_byte_pos], SENTENCE_TERMINATORS)]
    )
    is_sentence_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == NEWLINE))
    ] = True
    return np.flatnonzero(is_sentence_start)


def _shortest_span_ends(offsets: np.ndarray, size: MinSpanSize) -> np.ndarray:
    """Return the exclusive end sentence index of the shortest span starting at each sentence."""
    end_by_sentences = np.arange(len(offsets) - 1) + size.sentences
    end_by_words = np.searchsorted(offsets, offsets[:-1] + size.words)
    end_by_words_alone = np.searchsorted(offsets, offsets[:-1] + size.words_alone)
    return np.minimum(np.maximum(end_by_sentences, end_by_words), end_by_words_alone)


def _hash_spans(batch: pa.RecordBatch, size: MinSpanSize) -> pa.RecordBatch:
    """Return the texts' spans with 128-bit hashes; `again` flags duplicates within this batch."""
    words = TokenizedTexts(pc.ascii_lower(batch["text"]))
    offsets = _sentence_offsets(words)
    n_sentences = len(offsets) - 1
    sentence_to_text = np.searchsorted(words.offsets, offsets[:-1], side="right") - 1

    forward_ends = _shortest_span_ends(offsets, size)
    backward_starts = (
        n_sentences - _shortest_span_ends(offsets[-1] - offsets[::-1], size)[::-1]
    )
    sentence_ids = np.arange(n_sentences)
    is_backward_only = (backward_starts >= 0) & (
        forward_ends[np.maximum(backward_starts, 0)] != sentence_ids + 1
    )
    span_starts = np.concatenate(
        [sentence_ids[forward_ends <= n_sentences], backward_starts[is_backward_only]]
    )
    span_ends = np.concatenate(
        [forward_ends[forward_ends <= n_sentences], sentence_ids[is_backward_only] + 1]
    )
    within_text = np.flatnonzero(
        sentence_to_text[span_starts] == sentence_to_text[span_ends - 1]
    )
    span_order = within_text[np.argsort(span_starts[within_text], kind="stable")]
    text_indices = sentence_to_text[span_starts[span_order]]
    span_starts = offsets[span_starts[span_order]]
    span_ends = offsets[span_ends[span_order]]

    digests = b"".join(
        map(xxhash.xxh3_128_digest, words.phrases(span_starts, span_ends))
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    doc_ids = batch["doc_id"].to_numpy()[text_indices]
    digest_order = np.lexsort((doc_ids, high))
    same_high, same_low, same_text, same_id = (
        np.diff(values[digest_order]) == 0
        for values in (high, low, text_indices, doc_ids)
    )
    is_duplicate = np.zeros(len(text_indices), bool)
    is_duplicate[digest_order[1:]] = same_high & same_low & (same_text | ~same_id)

    text_start = words.text_offsets[text_indices]
    text_end = words.text_offsets[text_indices + 1] - 1
    next_word_start = np.append(words.starts, len(words.data))[span_ends]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text_hash": batch["text_hash"].take(text_indices),
            "high": high,
            "low": low,
            "start": (words.starts[span_starts] - text_start).astype(np.int32),
            "end": (np.minimum(next_word_start, text_end) - text_start).astype(
                np.int32
            ),
            "again": is_duplicate,
        }
    )
