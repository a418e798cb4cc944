"""Test unigram scores and the recurrent network against reference implementations."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sanimart.llm.corpus import in_fold
from sanimart.llm.jobs import language_model_scores
from sanimart.llm.language_model import Settings, score_documents
from sanimart.llm.recurrent import EOS_ID, Network
from tests.llm.corpora import (
    ASCII_LOWER,
    documents,
    make_edge_case_rows,
    records,
    read_rows,
    drop_null_ids,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_scores(rows):
    docs = [
        (
            doc_id,
            zlib.crc32(str(doc_id).encode()) % 7 == 2,
            [*split_words(text.translate(ASCII_LOWER)), None],
        )
        for doc_id, text in drop_null_ids(rows)
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()
    for doc_id, held_out, tokens in docs:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def assert_base_scores(actual, input_rows):
    for row, expected in zip(actual, sorted(reference_scores(input_rows)), strict=True):
        assert row[:5] == expected[:5] and row[5] == pytest.approx(
            expected[5], rel=1e-10
        )
        assert -math.inf < row[6] < 0


def reference_log_likelihood(network, token_ids):
    def log_softmax(layer, state):
        logits = network.outward[layer] @ state + network.prior[layer, :, 0]
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(network.units), 0
    for prev_id, token_id in zip([EOS_ID, *token_ids], token_ids):
        input_proj = np.split(
            network.inward @ network.embedding[:, prev_id] + network.bias[:, 0], 3
        )
        hidden_proj = np.split(network.onward @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-2 * (input_proj[gate] + hidden_proj[gate])))
            for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, index_in_class = divmod(token_id, network.classes)
        total += (
            log_softmax(network.classes, state)[class_id]
            + log_softmax(class_id, state)[index_in_class]
        )
    return total


@pytest.fixture
def network():
    return Network(
        3, 4, np.random.default_rng(0).normal(0, 0.6, len(Network(3, 4).weights))
    )


def test_hidden_state_persists_across_windows_within_each_sequence(network):
    rng = np.random.default_rng(1)
    sequences = [[*rng.integers(1, 9, size), EOS_ID] for size in (0, 5000, 3, 2500, 3)]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, seq) for seq in sequences]
    )


def test_backpropagation_agrees_with_finite_differences(network):
    sequences = [[3, 8, EOS_ID], [1, EOS_ID], [5, 5, 2, 7, EOS_ID]]
    targets = np.concatenate(sequences)
    window = (ids.reshape(2, 5).T for ids in (np.roll(targets, 1), targets))
    gradient, _ = network.gradient(*window, np.zeros((4, 2)))

    def loss(delta):
        perturbed = network.with_weights(network.weights + delta)
        return -sum(
            reference_log_likelihood(perturbed, seq) for seq in sequences
        ) / len(targets)

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_network_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    actual = collect_sorted_rows(language_model_scores(spark, sample))
    assert_base_scores(actual, read_rows(sample, "documents", "doc_id", "text"))
    held_out_totals = np.array([row for row in actual if row[1]]).sum(axis=0)
    assert (held_out_totals[6] - held_out_totals[5]) / held_out_totals[2] > 0.2


def test_learns_word_order_without_training_on_held_out_text(spark):
    words = "one two three four five six".split() * 10
    shuffled = " ".join(random.Random(0).sample(words, len(words)))
    rows = [(n, " ".join(words)) for n in range(-1, 200)] + [
        (-n, shuffled) for n in range(2, 400)
    ]
    scored_df = score_documents(
        documents(spark, rows), col("doc_id") < 0, Settings(classes=4)
    )
    scores_by_id = {row["doc_id"]: row for row in records(scored_df)}
    assert scores_by_id[-1]["base_score"] == pytest.approx(
        scores_by_id[-2]["base_score"]
    )
    assert (
        scores_by_id[-2]["score"]
        < scores_by_id[-1]["base_score"]
        < 4 * scores_by_id[-1]["score"]
    )


def test_counts_are_exact_for_edge_cases_and_out_of_vocabulary_words(spark):
    rows = [*make_edge_case_rows(), *make_edge_case_rows(20)]
    settings = Settings(classes=4, phases=1, listed_words=20)
    actual = collect_sorted_rows(
        score_documents(documents(spark, rows), in_fold(7, 2), settings)
    )
    assert_base_scores(actual, rows)


def test_scores_documents_with_empty_training_set(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b")]), lit(True), Settings(4, phases=1)
    )
    assert collect_sorted_rows(scored_df) == [
        (1, True, 3, 0, 0, 0.0, pytest.approx(3 * math.log10(1 / 16)))
    ]
