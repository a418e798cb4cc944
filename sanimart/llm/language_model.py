"""Scores documents with a gated recurrent language model trained on the corpus itself.

Tokens are words, with A-Z lowercased, plus one end-of-sequence (EOS) token per text. The network
predicts symbols: EOS, one of the most frequent words, or a spelling group, which buckets all other
words by a hash of their prefix. Within a group, a word's probability is its share of the add-one
smoothed counts, with one extra count reserved for unseen words.

Training is data-parallel. Each phase uses a shard of the training documents: every task trains its
own copy of the network, and Spark averages the weights. Every training token is used.
"""

import math
import zlib
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from sanimart.llm.batches import (
    TokenizedTexts,
    rechunk_batches,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)
from sanimart.llm.corpus import broadcast_model, small_batches, select_texts
from sanimart.llm.recurrent import EOS_ID, FLOAT_DTYPE, Network, Trainer
from sanimart.operators.joins import lookup_join
from sanimart.sources.scratch import materialize, materialized

# EOS is counted as the empty word, which cannot occur in any text.
EOS_WORD = ""
SPELLING_PREFIX_LENGTH = 3
CHUNK_BYTES = 6 * 1024 * 1024
CHUNKS_PER_SCORING_BATCH = 6
# Weights are averaged as fixed-point integers so the result is independent of summation order.
FIXED_POINT_SCALE = 2.0**44


class Settings(NamedTuple):
    # The network has `classes` squared symbols, a quarter of which are spelling groups.
    classes: int = 32
    units: int = 16
    window: int = 16
    phases: int = 4
    learning_rate: float = 0.01
    # Maximum number of word counts to broadcast. The remaining counts are looked up with a join.
    listed_words: int = 200_000

    @property
    def groups(self) -> int:
        return self.classes**2 // 4


class _Tokens(NamedTuple):
    """Dictionary-encoded texts: distinct `words`, each token's index into them, and text offsets."""

    words: pa.Array
    which: np.ndarray
    offsets: np.ndarray


def _tokenize(texts: pa.Array) -> _Tokens:
    tokenized = TokenizedTexts(pc.ascii_lower(texts))
    distinct_words, word_indices = tokenized.distinct()
    return _Tokens(
        pa.concat_arrays([distinct_words, pa.array([EOS_WORD])]),
        np.insert(word_indices, tokenized.offsets[1:], len(distinct_words)),
        lengths_to_offsets(tokenized.counts + 1),
    )


def _assign_spelling_groups(words: pa.Array, num_groups: int) -> np.ndarray:
    prefixes = pc.utf8_slice_codeunits(
        words, 0, SPELLING_PREFIX_LENGTH
    ).dictionary_encode()
    hashes = [
        zlib.crc32(prefix.encode()) % num_groups
        for prefix in prefixes.dictionary.to_pylist()
    ]
    return np.array(hashes, np.int32)[prefixes.indices.to_numpy()]


def _select_top_words(counts_df: DataFrame, max_words: int) -> pa.Table:
    """Return EOS, then the words above the lowest count threshold that keeps at most `max_words`.

    The threshold comes from a small histogram of the counts, so no task has to merge the top words
    of every partition.
    """
    histogram = counts_df.groupBy("count").agg(count("*").alias("words"))
    histogram = histogram.orderBy(desc("count")).limit(max_words + 1).toArrow()
    exceeds_limit = np.cumsum(histogram["words"].to_numpy()) > max_words
    threshold = int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
    is_eos = col("word") == EOS_WORD
    top_words = (
        counts_df.filter(is_eos | (col("count") > threshold))
        .withColumn("is_end", is_eos)
        .toArrow()
    )
    return top_words.sort_by("word").sort_by(
        [("is_end", "descending"), ("count", "descending")]
    )


class _Vocabulary:
    """The size-bounded subset of the word counts that is broadcast to every task."""

    def __init__(self, counts_df: DataFrame, settings: Settings):
        top_words = _select_top_words(counts_df, settings.listed_words)
        group_totals = (
            counts_df.groupBy("group").agg(F.sum("count"), count("*")).collect()
        )
        self.tokens = sum(num_tokens for _, num_tokens, _ in group_totals)
        self.mass = (
            self.tokens + sum(num_distinct for *_, num_distinct in group_totals) + 1
        )

        self._groups = settings.groups
        self._first_group = settings.classes**2 - settings.groups
        self._words = top_words["word"].combine_chunks()
        self._counts = np.append(top_words["count"].to_numpy(), 0)
        # A symbol's mass is the sum of the add-one counts of the words mapped to it.
        self.masses = np.ones(settings.classes**2)
        for group, num_tokens, num_distinct in group_totals:
            self.masses[self._first_group + group] += num_tokens + num_distinct
        for symbol, row in enumerate(top_words.slice(0, self._first_group).to_pylist()):
            self.masses[symbol] = row["count"] + 1
            self.masses[self._first_group + row["group"]] -= row["count"] + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count (0 if not broadcast). The last word must be EOS."""
        ranks = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        group_symbols = self._first_group + _assign_spelling_groups(words, self._groups)
        symbols = np.where(
            (ranks >= 0) & (ranks < self._first_group), ranks, group_symbols
        )
        symbols[-1] = EOS_ID
        return symbols.astype(np.min_scalar_type(len(self.masses))), self._counts[ranks]


@materialized
def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute each row's log10 probability under the network and an add-one unigram baseline.

    Both models are trained on all rows except those where `held_out` is true. The result has
    `score` (network), `base_score` (baseline), `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens
    seen in training) and `train_tokens`. A null or empty text is a single EOS token. Texts are
    never truncated, and duplicate rows are each counted and scored. Without training data, the
    network predicts a uniform distribution over its symbols.
    Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts_df = select_texts(documents, is_held_out.alias("held_out"))
    train_df = texts_df.filter(~col("held_out"))

    with small_batches(texts_df, CHUNK_BYTES):
        counts_df = materialize(_count_words(train_df, settings.groups))
        vocab_bc = broadcast_model(texts_df, _Vocabulary(counts_df, settings))
        scored_df = _score_texts(
            texts_df, vocab_bc, _train_network(train_df, vocab_bc, settings)
        )
        scored_df = materialize(
            scored_df.withColumn("row", monotonically_increasing_id())
        )

    unlisted_df = scored_df.select("row", explode("unlisted").alias("word"))
    unlisted_totals_df = (
        lookup_join(
            unlisted_df, counts_df.drop("group"), "word", spread_by="row", how="inner"
        )
        .groupBy("row")
        .agg(
            count("*").alias("late_known"), F.sum(log10(col("count") + 1)).alias("late")
        )
    )
    log_counts = col("log_counts") + coalesce("late", lit(0.0))
    return scored_df.join(unlisted_totals_df, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_listed") + coalesce("late_known", lit(0))).alias("n_known"),
        lit(vocab_bc.value.tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * math.log10(vocab_bc.value.mass)).alias(
            "base_score"
        ),
        (log_counts + col("log_rates")).alias("score"),
    )


def _count_words(train_df: DataFrame, num_groups: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, CHUNK_BYTES):
            words, word_indices, _ = _tokenize(chunk["text"])
            columns = [
                words,
                _assign_spelling_groups(words, num_groups),
                np.bincount(word_indices),
            ]
            yield pa.record_batch(columns, ["word", "group", "count"])

    partial_counts_df = train_df.select("text").mapInArrow(
        count_partition, "word string, group int, count long"
    )
    return partial_counts_df.groupBy("word").agg(
        F.max("group").alias("group"), F.sum("count").alias("count")
    )


def _train_network(
    train_df: DataFrame, vocab_bc: Broadcast, settings: Settings
) -> Network:
    masses = vocab_bc.value.masses
    network = Network.predicting(
        masses / masses.sum(), settings.classes, settings.units
    )
    for phase in range(settings.phases):
        shard_df = train_df.filter(
            pmod(xxhash64("doc_id"), lit(settings.phases)) == phase
        )
        learning_rate = settings.learning_rate * (1 - phase / settings.phases)
        network = _train_and_average(
            shard_df, vocab_bc, Trainer(network, settings.window, learning_rate)
        )
    return network


def _train_and_average(
    texts_df: DataFrame, vocab_bc: Broadcast, trainer: Trainer
) -> Network:
    """Train a copy of the network in each task and average the copies, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_tokens = 0
        for chunk in rechunk_batches(batches, CHUNK_BYTES):
            words, word_indices, _ = _tokenize(chunk["text"])
            trainer.learn(vocab_bc.value.look_up(words)[0][word_indices])
            num_tokens += len(word_indices)
        if num_tokens:
            # The appended 1 sums across tasks to the denominator of the weighted average.
            entries = np.append(trainer.network.weights.astype(float), 1)
            weighted = np.rint(
                entries * num_tokens / vocab_bc.value.tokens * FIXED_POINT_SCALE
            )
            columns = {
                "index": np.arange(len(entries)),
                "part": weighted.astype(np.int64),
            }
            yield pa.record_batch(columns)

    task_weights_df = texts_df.select("text").mapInArrow(
        train_partition, "index long, part long"
    )
    sums = task_weights_df.groupBy("index").agg(F.sum("part").alias("sum")).toArrow()
    if not len(sums):
        return trainer.network
    sums = sums.sort_by("index")["sum"].to_numpy()
    return trainer.network.with_weights((sums[:-1] / sums[-1]).astype(FLOAT_DTYPE))


def _score_texts(
    texts_df: DataFrame, vocab_bc: Broadcast, network: Network
) -> DataFrame:
    """Compute each text's score terms that need no join, and the `unlisted` words that need one.

    A token's probability is (count + 1) * P(symbol) / mass of the symbol. `log_counts` sums the log
    of the first factor over the broadcast words, and `log_rates` that of the rest over all tokens.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_masses = np.log10(vocab_bc.value.masses)
        for chunks in batched(
            rechunk_batches(batches, CHUNK_BYTES), CHUNKS_PER_SCORING_BATCH
        ):
            symbols, term_batches = [], []
            for chunk in chunks:
                words, word_indices, offsets = _tokenize(chunk["text"])
                word_symbols, word_counts = vocab_bc.value.look_up(words)
                is_unlisted = (word_counts == 0)[word_indices]
                num_unlisted = segment_sums(is_unlisted, offsets)
                symbols.append(word_symbols[word_indices])
                columns = {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "n_tokens": np.diff(offsets),
                    "n_listed": np.diff(offsets) - num_unlisted,
                    "log_counts": segment_sums(
                        np.log10(word_counts + 1)[word_indices], offsets
                    ),
                    "unlisted": to_list_array(
                        words.take(word_indices[is_unlisted]),
                        lengths_to_offsets(num_unlisted),
                    ),
                    "log_masses": segment_sums(log_masses[symbols[-1]], offsets),
                }
                term_batches.append(pa.record_batch(columns))
            # Score several chunks at once so that long texts are batched at each time step.
            terms = pa.concat_batches(term_batches)
            offsets = lengths_to_offsets(terms["n_tokens"].to_numpy())
            log_probs = network.log_likelihoods(
                np.concatenate(symbols), offsets
            ) / np.log(10)
            log_rates = pa.array(log_probs - terms["log_masses"].to_numpy())
            yield terms.drop_columns("log_masses").append_column("log_rates", log_rates)

    return texts_df.mapInArrow(
        score_partition,
        "doc_id long, held_out boolean, n_tokens long, n_listed long, log_counts double, "
        "unlisted array<string>, log_rates double",
    )
