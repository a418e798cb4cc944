"""Detect toxic passages as maximal scoring segments and use them to score documents.

A token's score is its log odds of occurring in a toxic rather than a clean document, under a
Dirichlet prior from both classes (Monroe, Colaresi and Quinn: Fightin' words, 2008). Tokens without
significant odds share a slightly negative background score. A linear scan finds all maximal
segments (Ruzzo and Tompa, 1999). In clean text of n tokens, the maximum segment score grows as ln n
with a Gumbel tail (Karlin and Altschul, 1990), so a segment is measured by its excess over ln n. A
Gumbel CDF, fitted to out-of-fold excesses, converts that to the probability the document is toxic.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from sanimart.llm.batches import (
    TokenizedTexts,
    rechunk_batches,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
)
from sanimart.llm.corpus import (
    TEXT_KEY,
    broadcast_model,
    with_text_key,
    small_batches,
    select_texts,
)
from sanimart.operators.joins import lookup_join, broadcast_if_small
from sanimart.sources.scratch import discarding_scratch, materialize

PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
STEM_LENGTH = 5
NUM_FOLDS = 5
MINHASH_SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
SHINGLE_WORDS = 5
# Bin width and upper limit of the histogram of excesses used for calibration.
EXCESS_STEP, EXCESS_LIMIT = 0.1, 30.0
PASSAGE_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("log_odds", pa.float64())]
)


class Settings(NamedTuple):
    # Larger training sets are downsampled to about this many documents by a hash of the id.
    max_training_documents: int = 500_000
    max_lexicon: int = 200_000
    # The prior's weight is this fraction of the data, plus `flat_prior` pseudocounts per token.
    prior_share: float = 0.01
    flat_prior: float = 0.1
    # Significance thresholds for a token: log odds, toxic documents and likelihood-ratio statistic.
    min_log_odds: float = 2.0
    min_documents: float = 2.0
    min_deviance: float = 12.0


class Lexicon(NamedTuple):
    """Sorted word and stem hashes, their log odds, and the background score for other tokens."""

    features: np.ndarray
    log_odds: np.ndarray
    background: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the higher log odds of each word and its stem, or 0 if neither is significant."""
        indices = np.searchsorted(self.features, features)
        in_lexicon = np.append(self.features, 0)[indices] == features
        return np.where(in_lexicon, np.append(self.log_odds, 0)[indices], 0).max(
            axis=0, initial=0
        )


class Model(NamedTuple):
    lexicon: Lexicon
    location: float
    scale: float

    def chance(self, excess: Column) -> Column:
        return F.exp(-F.exp((self.location - excess) / self.scale))


def fit(
    documents: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> Model:
    """Train a model on the documents that have a `toxic` label (1 or 0) in `labels`.

    Null labels are ignored, and conflicting labels resolve to toxic. Near-duplicates, including
    duplicate rows, share the weight of one document. Without toxic examples, nothing is scored
    as toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") > 0).alias("toxic")
    )
    with discarding_scratch(), small_batches(documents):
        doc_labels = doc_labels.dropna()
        fraction = settings.max_training_documents / max(doc_labels.count(), 1)
        doc_labels = materialize(
            doc_labels.filter(pmod(xxhash64("doc_id"), lit(2**32)) < fraction * 2**32)
        )
        examples = materialize(
            _with_weight_and_fold(
                with_text_key(
                    select_texts(documents).join(
                        broadcast_if_small(doc_labels), "doc_id"
                    )
                )
            )
        )
        lexicons = _train_lexicons(materialize(_count_features(examples)), settings)
        histogram = _out_of_fold_excesses(examples, lexicons[:NUM_FOLDS])
    return Model(lexicons[NUM_FOLDS], *_fit_gumbel(histogram))


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` from 0 to 1, and significant `passages`.

    Passages are (`start`, `end`, `log_odds`), with code point offsets and an exclusive end. The
    score depends only on the text, which is never truncated. A text with no positive-scoring token,
    such as a null or empty one, scores 0. Consecutive repeats of a word count once. Duplicate rows
    are each scored, and ties between segments go to the shorter one.
    Rows with a null id are dropped, other columns are ignored, and empty input gives an empty result.
    """
    with small_batches(documents):
        return materialize(_score_texts(documents, model).drop("text_hash"))


def drop_toxic(documents: DataFrame, model: Model, threshold: float) -> DataFrame:
    """Return the documents that score below the threshold, with all their columns."""
    is_toxic = col("score") >= threshold
    with small_batches(documents):
        toxic_keys = materialize(
            _score_texts(documents, model).filter(is_toxic).select(TEXT_KEY)
        )
    rows = with_text_key(select_texts(documents, struct("*").alias("row")))
    return rows.join(broadcast_if_small(toxic_keys), TEXT_KEY, "left_anti").select(
        "row.*"
    )


def _score_texts(documents: DataFrame, model: Model) -> DataFrame:
    broadcast_lexicon = broadcast_model(documents, model.lexicon)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            excesses, passages = _scan_texts(chunk["text"], broadcast_lexicon.value)
            keys = chunk.select(TEXT_KEY)
            yield keys.append_column("excess", excesses).append_column(
                "passages", passages
            )

    scanned = with_text_key(select_texts(documents)).mapInArrow(
        scan_batches,
        "doc_id long, text_hash int, excess double, "
        "passages array<struct<start: int, end: int, log_odds: double>>",
    )
    score = coalesce(model.chance(col("excess")), lit(0.0))
    return scanned.select(*TEXT_KEY, score.alias("score"), "passages")


def find_maximal_segments(
    lows: list[float], highs: list[float]
) -> list[tuple[int, int, float]]:
    """Return the first and last positive token index and the score of every maximal segment.

    `lows` and `highs` are the cumulative scores just before and just after each positive token.
    Each segment points to the nearest earlier one that starts lower, which keeps the scan linear.
    """
    stack: list[tuple[int, int, int]] = []
    for last in range(len(lows)):
        first, lower_idx = last, len(stack) - 1
        while True:
            while lower_idx >= 0 and lows[stack[lower_idx][0]] >= lows[first]:
                lower_idx = stack[lower_idx][2]
            if lower_idx < 0 or highs[stack[lower_idx][1]] >= highs[last]:
                break
            first, _, prev_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = prev_idx
        stack.append((first, last, lower_idx))
    return [(first, last, highs[last] - lows[first]) for first, last, _ in stack]


def _extract_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary's word hashes (row 0) and stem hashes (row 1), and each token's column."""
    vocabulary, token_ids = words.distinct()
    normalized = pc.utf8_trim(
        pc.utf8_lower(vocabulary), PUNCTUATION
    ).dictionary_encode()
    stems = pc.utf8_slice_codeunits(
        normalized.dictionary, 0, STEM_LENGTH
    ).dictionary_encode()
    stem_hashes = ~hash_strings(stems.dictionary)[stems.indices.to_numpy()]
    features = np.stack([hash_strings(normalized.dictionary), stem_hashes]).view(
        np.int64
    )
    return features, normalized.indices.to_numpy()[token_ids]


def _scan_texts(texts: pa.Array, lexicon: Lexicon) -> tuple[pa.Array, pa.Array]:
    """Return each text's excess (null if no token scores positive) and its passages.

    The excess is summed over the segments that exceed ln n, falling back to the best segment's.
    """
    words = TokenizedTexts(texts)
    features, token_ids = _extract_features(words)
    scores = lexicon.scores(features)[token_ids]
    is_run_start = np.diff(token_ids, prepend=-1) != 0
    is_run_start[words.offsets[:-1][words.counts > 0]] = True
    positive_tokens = np.flatnonzero((scores > 0) & is_run_start)
    bounds = np.searchsorted(positive_tokens, words.offsets)
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)

    excesses = [None] * len(texts)
    passages = [[] for _ in range(len(texts))]
    for text_idx in np.flatnonzero(np.diff(bounds)):
        tokens = positive_tokens[bounds[text_idx] : bounds[text_idx + 1]]
        background_counts = tokens - tokens[0] - np.arange(len(tokens))
        highs = np.cumsum(scores[tokens]) + lexicon.background * background_counts
        segments = find_maximal_segments(
            (highs - scores[tokens]).tolist(), highs.tolist()
        )
        baseline = np.log(words.counts[text_idx])
        significant = [segment for segment in segments if segment[2] > baseline]
        selected = significant or [max(segments, key=lambda segment: segment[2])]
        excesses[text_idx] = sum(score - baseline for *_, score in selected)
        for first, last, score in significant:
            first, last = tokens[[first, last]]
            byte_offsets = [
                words.text_offsets[text_idx],
                words.starts[first],
                words.ends[last],
            ]
            text_start, start, end = byte_offsets - np.searchsorted(
                continuation_bytes, byte_offsets
            )
            passages[text_idx].append((start - text_start, end - text_start, score))
    return pa.array(excesses, pa.float64()), pa.array(passages, pa.list_(PASSAGE_TYPE))


def _with_weight_and_fold(examples: DataFrame) -> DataFrame:
    """Add a `weight`, the inverse of the text's near-duplicate count, and a `fold` that they share.

    Near-duplicates are detected by the MinHash signatures of their shingles.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            words = TokenizedTexts(chunk["text"])
            features, token_ids = _extract_features(words)
            hashes, positions = features[0].view(np.uint64)[token_ids], np.arange(
                len(token_ids)
            )
            last_positions = np.repeat(words.offsets[1:] - 1, words.counts)
            shingles = sum(
                hashes[np.minimum(positions + step, last_positions)] * (2 * step + 1)
                for step in range(SHINGLE_WORDS)
            )
            min_hashes = np.zeros((len(chunk), len(MINHASH_SEEDS)), np.uint64)
            has_words = words.counts > 0
            for column, seed in enumerate(MINHASH_SEEDS):
                starts = words.offsets[:-1][has_words]
                min_hashes[has_words, column] = np.minimum.reduceat(
                    shingles * np.uint64(seed), starts
                )
            offsets = lengths_to_offsets(np.full(len(chunk), len(MINHASH_SEEDS)))
            signatures = to_list_array(min_hashes.view(np.int64).ravel(), offsets)
            yield chunk.select(TEXT_KEY).append_column("sketch", signatures)

    signatures = examples.mapInArrow(
        compute_signatures, "doc_id long, text_hash int, sketch array<long>"
    )
    min_hashes = materialize(
        signatures.select(*TEXT_KEY, explode("sketch").alias("low"))
    )
    weights = materialize(
        lookup_join(
            min_hashes.distinct(),
            min_hashes.groupBy("low").count(),
            "low",
            spread_by="doc_id",
        )
        .groupBy(TEXT_KEY)
        .agg(F.max(struct("count", "low")).alias("copies"))
        .select(
            *TEXT_KEY,
            (1 / col("copies.count")).alias("weight"),
            pmod(F.hash("copies.low"), lit(NUM_FOLDS)).alias("fold"),
        )
    )
    return examples.join(broadcast_if_small(weights), TEXT_KEY).drop(*TEXT_KEY)


def _count_features(examples: DataFrame) -> DataFrame:
    """Return each `feature`'s weighted `toxic` and `clean` document frequencies, per fold."""
    column_names = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            words = TokenizedTexts(chunk["text"])
            features, token_ids = _extract_features(words)
            unique_features, feature_ids = np.unique(features, return_inverse=True)
            text_ids = np.repeat(np.arange(len(chunk)), words.counts)
            pairs = np.sort(
                feature_ids[:, token_ids] * len(chunk) + text_ids, axis=None
            )
            feature_idx, text_idx = np.divmod(
                pairs[np.diff(pairs, prepend=-1) != 0], len(chunk)
            )
            column_idx = (
                chunk["toxic"].to_numpy(zero_copy_only=False) * NUM_FOLDS
                + chunk["fold"].to_numpy()
            )
            sums = np.zeros((len(column_names), len(unique_features)))
            flat_indices = column_idx[text_idx] * len(unique_features) + feature_idx
            np.add.at(sums.ravel(), flat_indices, chunk["weight"].to_numpy()[text_idx])
            yield pa.record_batch([unique_features, *sums], ["feature", *column_names])

    schema = ", ".join(["feature long", *(f"{name} double" for name in column_names)])
    sums = [F.round(F.sum(name), 6) for name in column_names]
    return (
        examples.mapInArrow(count_batches, schema)
        .groupBy("feature")
        .agg(
            array(*sums[:NUM_FOLDS]).alias("clean"),
            array(*sums[NUM_FOLDS:]).alias("toxic"),
        )
    )


def _train_lexicons(counts: DataFrame, settings: Settings) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by the lexicon trained on all folds."""

    def sum_training_folds(label: str) -> Column:
        total = sum(col(label)[fold] for fold in range(NUM_FOLDS))
        return greatest(total - coalesce(get(label, col("fold")), lit(0.0)), lit(0.0))

    counts = counts.withColumn(
        "fold", explode(lit(list(range(NUM_FOLDS + 1))))
    ).withColumns({label: sum_training_folds(label) for label in ("toxic", "clean")})
    totals = np.ones((2, NUM_FOLDS + 1))
    for fold, *sums in counts.groupBy("fold").sum("toxic", "clean").collect():
        totals[:, fold] += np.round(sums, 3)

    toxic, clean = col("toxic"), col("clean")
    toxic_fraction = lit((totals[0] / totals.sum(axis=0)).tolist())[col("fold")]
    expected = [
        (toxic + clean) * toxic_fraction,
        (toxic + clean) * (1 - toxic_fraction),
    ]
    # Compare the posterior mean of each class's rate, expressed as a multiple of the pooled rate.
    prior = settings.prior_share + settings.flat_prior / (toxic + clean)
    log_odds = log((toxic / expected[0] + prior) / (clean / expected[1] + prior))
    deviance_terms = (
        obs * log(obs / exp) for obs, exp in zip((toxic, clean), expected)
    )
    deviance = 2 * sum(map(zeroifnull, deviance_terms))
    significant = (
        counts.filter(toxic >= settings.min_documents)
        .withColumns({"log_odds": log_odds, "deviance": deviance})
        .filter(col("log_odds") >= settings.min_log_odds)
        .filter(col("deviance") >= settings.min_deviance)
        .orderBy(desc("deviance"), "feature", "fold")
        .limit(settings.max_lexicon * (NUM_FOLDS + 1))
        .toArrow()
    )

    def build_lexicon(fold: int) -> Lexicon:
        entries = significant.filter(pc.field("fold") == fold)[: settings.max_lexicon]
        entries = entries.sort_by("feature")
        lexicon_totals = np.array(
            [entries[label].to_numpy().sum() for label in ("toxic", "clean")]
        )
        toxic_oov_rate, clean_oov_rate = 1 - lexicon_totals / totals[:, fold]
        background = float(np.log(toxic_oov_rate / clean_oov_rate))
        return Lexicon(
            entries["feature"].to_numpy(), entries["log_odds"].to_numpy(), background
        )

    return [build_lexicon(fold) for fold in range(NUM_FOLDS + 1)]


def _out_of_fold_excesses(examples: DataFrame, lexicons: list[Lexicon]) -> pa.Table:
    """Sum `weight` by label and `excess`, scoring each example with the lexicon that held it out."""
    broadcast_lexicons = broadcast_model(examples, lexicons)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(broadcast_lexicons.value):
                for chunk in rechunk_batches(
                    [batch.filter(pc.equal(batch["fold"], fold))]
                ):
                    excesses, _ = _scan_texts(chunk["text"], lexicon)
                    yield chunk.select(["toxic", "weight"]).append_column(
                        "excess", excesses
                    )

    excess_bin = F.round(least("excess", lit(EXCESS_LIMIT)) / EXCESS_STEP) * EXCESS_STEP
    return (
        examples.mapInArrow(scan_batches, "toxic boolean, weight double, excess double")
        .dropna()
        .groupBy("toxic", excess_bin.alias("excess"))
        .agg(F.round(F.sum("weight"), 6).alias("weight"))
        .toArrow()
        .sort_by([("toxic", "ascending"), ("excess", "ascending")])
    )


def _fit_gumbel(histogram: pa.Table) -> tuple[float, float]:
    """Grid-search the MAP location and scale of the Gumbel CDF that models P(toxic | excess).

    A weak prior regularizes them toward their theoretical values, 0 and 1, and the likelihood
    allows for 0.1% label noise. This keeps the fit finite with few or perfectly separated examples.
    """
    toxic, excess, weight = (column.to_numpy() for column in histogram.columns)
    locations = np.arange(-10, 20, EXCESS_STEP)
    scales = np.exp(np.linspace(-2, 3, 51))

    def compute_log_posteriors(scale: float) -> np.ndarray:
        standardized = np.minimum((locations[:, None] - excess) / scale, EXCESS_LIMIT)
        probabilities = 0.001 + 0.998 * np.exp(-np.exp(standardized))
        log_likelihoods = (
            np.log(np.where(toxic, probabilities, 1 - probabilities)) @ weight
        )
        return log_likelihoods - (locations / 3) ** 2 / 2 - np.log(scale) ** 2 / 2

    grid = np.array([compute_log_posteriors(scale) for scale in scales])
    scale_idx, location_idx = np.unravel_index(grid.argmax(), grid.shape)
    return float(locations[location_idx]), float(scales[scale_idx])
