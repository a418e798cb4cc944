"""Test span deduplication against a brute-force search over all sentence spans."""

import random
import re

from sanimart.llm import repeats
from sanimart.llm.jobs import repeated_passages
from sanimart.llm.repeats import (
    MinSpanSize,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from sanimart.operators.joins import salts_by_key
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    read_rows,
    split_words,
)
from tests.support import NO_BROADCAST, create_isolated_session


def reference_remove_repeats(texts, min_size):
    """Yield each sentence list as text, without previously seen spans of at least `min_size`."""
    seen = set()
    for sentences in texts:
        normalized, removed_indices = [
            tuple(split_words(sentence.lower())) for sentence in sentences
        ], set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = sum(normalized[start:end], ())
                meets_both_minimums = (
                    end - start >= min_size.sentences and len(span) >= min_size.words
                )
                if meets_both_minimums or len(span) >= min_size.words_alone:
                    removed_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
        yield "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )


def test_removes_later_occurrences_of_spans_meeting_min_size(spark):
    rng = random.Random(0)
    min_size = MinSpanSize(sentences=3, words=6, words_alone=9)
    sentences = [
        "A.",
        "a.",
        "é b!",
        "é  B!",
        'c "d?"',
        "e f 😀 g.",
        "h i j k l m.",
        "n.",
        "o p q.",
    ]
    texts = [
        [
            rng.choice(sentences) + rng.choice([" ", "\n", " \t"])
            for _ in range(rng.randint(0, 14))
        ]
        for _ in range(250)
    ]
    rows = rng.sample(list(enumerate(map("".join, texts))), len(texts))
    actual = records(
        find_duplicate_spans(
            documents(create_isolated_session(spark, NO_BROADCAST), rows), min_size
        )
    )
    expected = dict(enumerate(reference_remove_repeats(texts, min_size)))
    assert {row["doc_id"]: row["text"] for row in actual} == expected


def test_keeps_first_occurrence_and_leaves_other_rows_unchanged(spark):
    passage = generate_text(1, 56)
    unique_text = generate_text(2, 40)
    unpunctuated = re.sub(r"\.", "", generate_text(3, 60))
    rows = [
        (1, f"{passage}\n{unpunctuated}"),
        (2, f"{passage} {unique_text}\n{unpunctuated}"),
        (3, f" {passage}"),
    ]
    input_df = documents(spark, [*rows, rows[1], *make_edge_case_rows()])
    expected = [row for row in records(input_df) if row["doc_id"] not in (None, 3)]
    for row in (row for row in expected if row["doc_id"] == 2):
        row.update(text=f"{unique_text}\n", n_chars=len(unique_text) + 1)
    assert sorted(records(remove_duplicate_spans(input_df)), key=str) == sorted(
        expected, key=str
    )


def test_deduplicates_skewed_passage_with_salting(spark, monkeypatch):
    hot_key_salts = {}

    def spy_salts_by_key(*args):
        hot_key_salts.update(salts_by_key(*args))
        return hot_key_salts

    monkeypatch.setattr(repeats, "salts_by_key", spy_salts_by_key)
    common_text = generate_text(1, 24)
    rare_text = generate_text(2, 24)
    rows = [
        (9, rare_text),
        *[(7, common_text)] * 6000,
        (3, common_text),
        (3, common_text),
        (8, rare_text),
    ]
    actual = records(find_duplicate_spans(documents(spark, rows)))
    assert len(hot_key_salts) == 1 and len(actual) == len(rows)
    non_empty_rows = sorted(
        (row["doc_id"], row["text"]) for row in actual if row["text"]
    )
    assert non_empty_rows == [(3, common_text), (3, common_text), (8, rare_text)]


def test_sample_duplicates_are_emptied_and_most_documents_are_unchanged(spark, sample):
    results_by_id = {
        row["doc_id"]: row for row in records(repeated_passages(spark, sample))
    }
    seen = set()
    for doc_id, text in sorted(read_rows(sample, "documents", "doc_id", "text")):
        row = results_by_id[doc_id]
        assert len(row["text"].encode()) + row["removed_bytes"] == len(text.encode())
        assert (
            text not in seen
            or len(split_words(text)) < 24
            or not split_words(row["text"])
        )
        seen.add(text)
    assert sum(not row["cuts"] for row in results_by_id.values()) > 0.7 * len(
        results_by_id
    )
