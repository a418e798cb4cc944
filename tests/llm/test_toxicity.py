"""Test maximal segments against brute force, and scores on held-out labels. Toxic terms are fake."""

import random
from collections import Counter
from itertools import accumulate

from sanimart.llm.jobs import toxicity_scores
from sanimart.llm.toxicity import (
    drop_toxic,
    fit,
    find_maximal_segments,
    score_documents,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    read_rows,
)
from tests.support import create_df


def reference_segments(scores, start, end):
    """Return maximal segments by taking the highest-scoring one and recursing on both sides."""
    candidates = [
        (sum(scores[a:b]), a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    best_score, best_start, best_end = max(candidates, default=(0, 0, 0))
    if best_score <= 0:
        return []
    left = reference_segments(scores, start, best_start)
    right = reference_segments(scores, best_end, end)
    return [*left, (best_start, best_end - 1), *right]


def test_find_maximal_segments_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.gauss(-0.2, 1) for _ in range(rng.randint(0, 40))]
        prefix_sums = list(accumulate(scores, initial=0))
        positive_indices = [i for i, score in enumerate(scores) if score > 0]
        actual = find_maximal_segments(
            [prefix_sums[i] for i in positive_indices],
            [prefix_sums[i + 1] for i in positive_indices],
        )
        expected = reference_segments(scores, 0, len(scores))
        assert [
            (positive_indices[first], positive_indices[last])
            for first, last, _ in actual
        ] == expected


def test_detects_passages_in_long_texts_without_overfitting_to_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(n, 30)} Grelk! {generate_text(n + 500, 9)} snorvid {generate_text(n + 900, 30)}"
        for n in range(30)
    ]
    near_duplicates = [
        f"{generate_text(77, 300)} harmless zebra grelk snorvid {n}" for n in range(200)
    ]
    clean_texts = [generate_text(n, 70) for n in range(1000, 1200)]
    train_rows = list(enumerate([*toxic_texts, *near_duplicates, *clean_texts]))
    label_rows = [(n, int(n < 230)) for n, _ in train_rows] + [
        (0, 1),
        (9000, 0),
        (9001, None),
        (None, 1),
    ]
    labels_df = create_df(spark, "doc_id long, toxic int", label_rows)
    model = fit(documents(spark, [*train_rows, *make_edge_case_rows()]), labels_df)

    long_text = f"😀 {generate_text(5000, 9000)} GRELK, a snorvids grelk"
    long_text += f" {generate_text(5001, 9000)} snorvid grelk snorvid"
    input_df = documents(
        spark,
        [
            (1, long_text),
            (2, f"{generate_text(5002, 20)} harmless zebra"),
            *make_edge_case_rows(),
        ],
    )
    scores_by_id = {
        row["doc_id"]: row for row in records(score_documents(input_df, model))
    }
    passages = [
        long_text[span["start"] : span["end"]] for span in scores_by_id[1]["passages"]
    ]
    assert passages == ["GRELK, a snorvids grelk", "snorvid grelk snorvid"]
    assert scores_by_id.pop(1)["score"] > 0.9 and {
        row["score"] for row in scores_by_id.values()
    } == {0}
    expected = [row for row in records(input_df) if row["doc_id"] not in (None, 1)]
    assert sorted(records(drop_toxic(input_df, model, 0.7)), key=str) == sorted(
        expected, key=str
    )


def test_precision_and_recall_on_held_out_labels(spark, larger_sample):
    labels = dict(read_rows(larger_sample, "labels", "doc_id", "toxic"))
    scored_rows = records(toxicity_scores(spark, larger_sample))
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    confusion_matrix = Counter(
        (labels.get(r["doc_id"]), r["predicted"]) for r in scored_rows if r["held_out"]
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 19 * confusion_matrix[0, 1]
    )
