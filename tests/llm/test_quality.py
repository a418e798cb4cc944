"""Test quality metrics against a reference implementation, and predictions against labels."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from sanimart.llm import quality
from sanimart.llm.corpus import select_texts
from sanimart.llm.jobs import quality_verdicts
from sanimart.llm.quality import jensen_shannon_distance, judge_quality
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    drop_null_ids,
    split_words,
)
from tests.support import NO_BROADCAST, collect_sorted_rows, create_isolated_session


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    basic_counts = len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return *basic_counts, len(lines) - len(set(lines)), len(repeated_positions), failed


def test_metrics_match_reference_and_low_quality_text_is_rejected(spark):
    rng = random.Random(0)
    clean_rows = [(n, generate_text(n, 50 + 9 * n)) for n in range(1, 60)]
    # Deliberately corrupted texts. The first is duplicated enough to dominate the corpus.
    corrupted_rows = [
        (100 + n, generate_text(1, 300).replace(" ", " | ")) for n in range(100)
    ]
    corrupted_rows += [
        (200, generate_text(2, 300).upper()),
        (201, generate_text(3, 300, ["der", "die", "und"])),
    ]
    fragments = ["a", "a", "b", "1", "a!", "\x01", "é#", " ", " ", " ", "\n", "\r\n"]
    noise_rows = [
        (300 + n, "".join(rng.choices(fragments, k=n % 90))) for n in range(300)
    ]
    rows = [*clean_rows, *corrupted_rows, *noise_rows, *make_edge_case_rows()]
    actual = collect_sorted_rows(
        judge_quality(documents(spark, rows, langs={7: None, 8: "rare", 200: None}))
    )
    assert [row[:7] for row in actual] == sorted(
        (doc_id, *reference_metrics(text)) for doc_id, text in drop_null_ids(rows)
    )
    assert {row[0] for row in actual if row[7]} == {*dict(clean_rows), 9007}


def test_predictions_agree_with_sample_labels(spark, sample):
    actual = collect_sorted_rows(quality_verdicts(spark, sample))
    rows = read_rows(sample, "documents", "doc_id", "text")
    assert [row[:7] for row in actual] == sorted(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    labels = dict(read_rows(sample, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(row[0]), row[7]) for row in actual if not row[6]
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def common_words(spark, rows, top_k, langs=None):
    texts_df = select_texts(documents(spark, rows, langs), "lang")
    return dict(collect_sorted_rows(quality._find_common_words(texts_df, top_k)))


@pytest.mark.parametrize("broadcasts", [True, False])
def test_common_words_are_exact_with_pruning_before_shuffle(
    spark, monkeypatch, broadcasts
):
    rows = [*((n, generate_text(n, 100)) for n in range(100)), *make_edge_case_rows()]
    langs = {0: None, 9000: "silent", 9003: "terse", 9004: "tied"}
    counts_by_lang = {lang: Counter() for lang in ("en", "terse", "tied")}
    for doc_id, text in drop_null_ids(rows):
        counts_by_lang.get(langs.get(doc_id, "en"), Counter()).update(
            set(split_words(text))
        )
    ranked_row_counts = []
    original_top_words = quality._leaders

    def spy_top_words(word_counts_df, top_k):
        ranked_row_counts.append(word_counts_df.count())
        return original_top_words(word_counts_df, top_k)

    monkeypatch.setattr(quality, "_leaders", spy_top_words)
    session = create_isolated_session(spark, {} if broadcasts else NO_BROADCAST)
    assert common_words(session, rows, 6, langs) == {
        lang: sorted(
            word for _, word in sorted((-n, word) for word, n in counts.items())[:6]
        )
        for lang, counts in counts_by_lang.items()
    }
    assert not broadcasts or sum(ranked_row_counts) < len(counts_by_lang["en"]) / 20


def test_finds_common_word_when_rare_words_fill_largest_hash_bucket(spark, monkeypatch):
    monkeypatch.setattr(quality, "WORD_BUCKETS", 2)
    bucketed_words = collect_sorted_rows(
        spark.range(60).selectExpr("pmod(hash(string(id)), 2)", "string(id)")
    )
    rare_words = [word for bucket, word in bucketed_words if bucket == 0]
    common_word = bucketed_words[-1][1]
    rows = [(1, " ".join(rare_words)), (2, common_word), (3, common_word)]
    assert common_words(spark, rows, 1) == {"en": [common_word]}


def test_jensen_shannon_distance(spark):
    pairs = [([1, 3], [2, 6]), ([1, 0], [0, 5]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs)
    )
    assert tuple(distances_df.first()) == (0, 1, pytest.approx(0.557923), None)
