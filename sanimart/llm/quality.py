"""Scores document quality by divergence from a language reference, using only DataFrame functions.

Each document has two histograms: one over character classes and one over the most frequent words
of its language. Each is compared with the language's reference by Jensen-Shannon distance. The
references are learned from the corpus: the mean over all documents that pass the base filters,
recomputed once without outliers. Texts are never shuffled; only word counts and histograms are.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    zip_with,
)

from sanimart.llm.corpus import WHITE_SPACE, bind_once, has_words, select_texts
from sanimart.operators.joins import (
    is_broadcastable,
    lookup_join,
    broadcast_if_small,
    without,
)
from sanimart.sources.scratch import materialize, materialized

SYMBOLS = "#*$%&|<>"
# The histogram has three additional bins: whitespace, lowercase letters and everything else.
CHARACTER_CLASSES = (SYMBOLS, r"\p{Lu}\p{Lt}", r"\p{N}", ".,;:", "!?")
LOWERCASE_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
NGRAM_SIZE = 3
# Each language's words are hashed into WORD_BUCKETS buckets. The top-n search starts with buckets
# that reach SEARCH_MARGIN times the nth highest bucket count. Neither value affects the results.
WORD_BUCKETS, SEARCH_MARGIN = 4096, 0.5
HISTOGRAM_COLUMNS = ("characters", "common_words")
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityRules(NamedTuple):
    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 16
    max_character_distance: float = 0.25
    max_word_distance: float = 0.28
    # A language with fewer valid documents gets no reference of its own.
    min_reference_documents: int = 10


@materialized
def judge_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, METRIC_COLUMNS, `base_failed`, `kept` and two distances (0 to 1).

    `word_chars` counts the code points in words and `n_symbols` those in SYMBOLS. `n_dup_lines`
    counts non-blank lines that duplicate an earlier line, and `n_repeat_words` the words covered by
    trigrams that occur more than once in the text. `base_failed` flags texts that are null, empty,
    too short or too repetitive. Any other text is kept if its two distances, corrected for sampling
    noise at that text length, lie within the ellipse whose semi-axes are the two thresholds.

    If `lang` is null or has no reference, characters are compared with a reference pooled over all
    languages and words are not compared. Long texts are not truncated. Duplicate rows are each
    scored, but count only once in the references.
    Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    texts = select_texts(documents, col("lang").cast("string").alias("lang"))
    common_words = materialize(_find_common_words(texts, rules.common_words))
    profiles = materialize(
        _profile_texts(lookup_join(texts, common_words, "lang", spread_by="doc_id"))
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive

    valid_profiles = materialize(
        profiles.filter(~base_failed).select("lang", *HISTOGRAM_COLUMNS).distinct()
    )
    inliers = _compare_to_reference(valid_profiles, valid_profiles, rules).filter(
        "conforms"
    )
    return _compare_to_reference(profiles, inliers, rules).select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & col("conforms")).alias("kept"),
        "character_distance",
        "word_distance",
    )


def _words() -> Column:
    return array_remove(split("text", f"[{WHITE_SPACE}]"), "")


def _find_common_words(texts: DataFrame, count: int) -> DataFrame:
    """Return each language's `common` words by document frequency, so no single text dominates.

    Counting every word would shuffle each task's whole vocabulary, so words are counted by hash
    bucket first. A bucket's count is an upper bound for its words, so low-count buckets are pruned.
    """
    words = (
        texts.dropna(subset="lang")
        .select("lang", explode(array_distinct(_words())).alias("word"))
        .withColumn("bucket", pmod(F.hash("word"), lit(WORD_BUCKETS)))
    )
    buckets = materialize(words.groupBy("lang", "bucket").count())
    searched_buckets = _filter_frequent_buckets(buckets, buckets, count, SEARCH_MARGIN)
    top_words = _top_words_in_buckets(words, searched_buckets, count)
    # Only these buckets can contain a word that outranks or ties with one of the current top words.
    candidate_buckets = _filter_frequent_buckets(buckets, top_words, count)
    if not without(candidate_buckets, searched_buckets).isEmpty():
        top_words = _top_words_in_buckets(words, candidate_buckets, count)
    return top_words.groupBy("lang").agg(
        sort_array(collect_list("word")).alias("common")
    )


def _filter_frequent_buckets(
    buckets: DataFrame, counts: DataFrame, nth: int, share: float = 1
) -> DataFrame:
    """Return the buckets that reach `share` times the nth highest of their language's `counts`.

    `counts` has at most one row per bucket or common word, so each collected list is small.
    """
    top_counts = F.slice(sort_array(collect_list("count"), asc=False), 1, nth)
    thresholds = counts.groupBy("lang").agg(
        (array_min(top_counts) * share).alias("floor")
    )
    frequent = buckets.join(broadcast_if_small(thresholds), "lang").filter(
        col("count") >= col("floor")
    )
    return materialize(frequent.select("lang", "bucket"))


def _top_words_in_buckets(
    words: DataFrame, buckets: DataFrame, count: int
) -> DataFrame:
    """Return the top words in `buckets`, or in all buckets if it is too large to broadcast."""
    if is_broadcastable(buckets):
        words = words.join(broadcast(buckets), buckets.columns, "left_semi")
    return materialize(_leaders(words.groupBy("lang", "word").count(), count))


def _leaders(word_counts: DataFrame, count: int) -> DataFrame:
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    ranked = word_counts.withColumn("rank", row_number().over(frequency_window))
    return ranked.filter(col("rank") <= count)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes equal n-grams adjacent."""

    def count_covered_words(ngrams: Column) -> Column:
        def find_duplicate_positions(ngram: Column, index: Column) -> Column:
            next_ngram = get(ngrams, index + 1)
            prefix = concat(substring_index(ngram, " ", NGRAM_SIZE), lit(" "))
            starts = (
                substring_index(entry, " ", -1).cast("int")
                for entry in (ngram, next_ngram)
            )
            covered = (sequence(start, start + NGRAM_SIZE - 1) for start in starts)
            return when(next_ngram.startswith(prefix), concat(*covered))

        return size(
            array_distinct(
                flatten(array_compact(transform(ngrams, find_duplicate_positions)))
            )
        )

    def encode_ngram(word: Column, position: Column) -> Column:
        next_words = (words[position + offset] for offset in range(1, NGRAM_SIZE))
        return concat_ws(" ", word, *next_words, position)

    start_words = F.slice(words, 1, greatest(size(words) - NGRAM_SIZE + 1, lit(0)))
    return bind_once(
        sort_array(transform(start_words, encode_ngram)), count_covered_words
    )


def _profile_texts(texts: DataFrame) -> DataFrame:
    """Compute each text's metrics and histograms."""
    text = col("text")

    def compute_word_metrics(words: Column) -> Column:
        common_words = coalesce("common", array())
        n_words = size(words)
        counts = transform(
            common_words, lambda word: n_words - size(array_remove(words, word))
        )
        return struct(
            n_words.alias("n_words"),
            length(array_join(words, "")).alias("word_chars"),
            _count_repeated_ngram_words(words).alias("n_repeat_words"),
            counts.alias("common_counts"),
        )

    def count_char_classes(chars: Column) -> Column:
        class_chars = (
            regexp_replace(chars, f"[^{char_class}]+", "")
            for char_class in CHARACTER_CLASSES
        )
        return struct(
            length(chars).alias("not_small"),
            array(*map(length, class_chars)).alias("class_counts"),
        )

    def count_duplicate_lines(lines: Column) -> Column:
        return size(lines) - size(array_distinct(lines))

    non_lowercase_chars = regexp_replace(
        text, f"[{WHITE_SPACE}{LOWERCASE_LETTERS}]+", ""
    )
    metrics = struct(
        length(text).alias("chars"),
        bind_once(_words(), compute_word_metrics).alias("words"),
        bind_once(non_lowercase_chars, count_char_classes).alias("rest"),
        bind_once(F.filter(split(text, "\n"), has_words), count_duplicate_lines).alias(
            "n_dup_lines"
        ),
    )
    # A generator (inline) prevents the optimizer from recomputing the struct for each field.
    profiles = texts.select("doc_id", "lang", inline(array(metrics)))
    profiles = profiles.select(
        "doc_id", "lang", "chars", "n_dup_lines", "words.*", "rest.*"
    )
    extra_bins = array(
        col("chars") - col("word_chars"),
        col("word_chars") - col("not_small"),
        col("not_small") - _array_sum("class_counts").cast("int"),
    )
    uncommon_count = col("n_words") - _array_sum("common_counts").cast("int")
    return profiles.withColumn("n_symbols", col("class_counts")[0]).select(
        "doc_id",
        "lang",
        *(col(name).cast("long") for name in METRIC_COLUMNS),
        concat("class_counts", extra_bins).alias("characters"),
        array_append("common_counts", uncommon_count).alias("common_words"),
    )


def _normalize_histogram(counts: Column) -> Column:
    return bind_once(
        _array_sum(counts),
        lambda total: transform(counts, lambda n: try_divide(n, total)),
    )


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the distance between two histograms, from 0 to 1; null if either is null or empty."""

    def js_term(p: Column, q: Column) -> Column:
        def half_kl_term(share: Column) -> Column:
            return when(share == 0, 0.0).otherwise(
                share * log2(2 * share / (p + q)) / 2
            )

        return half_kl_term(p) + half_kl_term(q)

    return sqrt(
        F.abs(
            _array_sum(
                zip_with(
                    _normalize_histogram(counts),
                    _normalize_histogram(reference),
                    js_term,
                )
            )
        )
    )


def _compare_to_reference(
    profiles: DataFrame, examples: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add each profile's distances from the mean of its language's examples, and `conforms`."""
    bin_counts = {
        "characters": len(CHARACTER_CLASSES) + 3,
        "common_words": rules.common_words + 1,
    }

    def sum_histograms(name: str) -> Column:
        frequencies = (
            get(name, i).cast("decimal(10, 9)") for i in range(bin_counts[name])
        )
        return array_compact(array(*map(F.sum, frequencies))).cast("array<double>")

    references = materialize(
        examples.select(
            "lang",
            *(
                _normalize_histogram(col(name)).alias(name)
                for name in HISTOGRAM_COLUMNS
            ),
        )
        .groupBy("lang")
        .agg(
            F.count("*").alias("examples"),
            *(sum_histograms(n).alias(f"usual_{n}") for n in HISTOGRAM_COLUMNS),
        )
    )
    pooled = array(
        *(F.sum(col("usual_characters")[i]) for i in range(bin_counts["characters"]))
    )
    has_enough_examples = F.sum("examples") >= rules.min_reference_documents
    pooled = lit(references.agg(when(has_enough_examples, pooled)).first()[0]).cast(
        "array<double>"
    )
    references = references.filter(col("examples") >= rules.min_reference_documents)

    def scale_squared_distance(
        histogram_col: str, distance_col: str, threshold: float
    ) -> Column:
        # Sampling noise alone gives n draws over b bins a squared distance of about b / (8 n ln 2).
        noise = try_divide(
            size(histogram_col), 8 * math.log(2) * _array_sum(histogram_col)
        )
        return greatest(col(distance_col) ** 2 - noise, lit(0.0)) / threshold**2

    character_score = scale_squared_distance(
        "characters", "character_distance", rules.max_character_distance
    )
    word_score = scale_squared_distance(
        "common_words", "word_distance", rules.max_word_distance
    )
    distances = {
        "character_distance": jensen_shannon_distance(
            col("characters"), coalesce("usual_characters", pooled)
        ),
        "word_distance": jensen_shannon_distance(
            col("common_words"), col("usual_common_words")
        ),
    }
    return (
        lookup_join(profiles, references, "lang", spread_by="characters")
        .withColumns(distances)
        .withColumn("conforms", character_score + word_score <= 1)
    )
