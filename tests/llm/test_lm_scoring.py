import random
from dataclasses import replace
from math import log10

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    make_docs_with_invalid_ids,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm import lm_scoring
from tillhouse.llm.arrays import Lists, sizes_to_offsets
from tillhouse.llm.attention import IGNORE_INDEX, Architecture, ForwardPass, RmsProp
from tillhouse.llm.corpus import held_out
from tillhouse.llm.lm_scoring import LanguageModel
from tillhouse.llm.statements import UNIGRAM_SCORES_SQL
from tillhouse.llm.unigrams import unigram_scores

TINY_ARCHITECTURE = Architecture(window=6, width=4, hidden=5, classes=4, embedded=7)
VOCAB_SIZE = 12


@pytest.fixture
def model() -> LanguageModel:
    untrained_model = LanguageModel.from_counts(
        np.arange(VOCAB_SIZE) ** 2, TINY_ARCHITECTURE
    )
    return replace(
        untrained_model,
        weights=np.random.default_rng(1).normal(0, 0.7, len(untrained_model.weights)),
    )


def as_lists(sequences) -> Lists:
    return Lists(np.concatenate(sequences), sizes_to_offsets(list(map(len, sequences))))


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp2(logits) / np.exp2(logits).sum()


def reference_log_likelihood(
    model: LanguageModel, token_ids: np.ndarray, overlap: int
) -> float:
    weights = TINY_ARCHITECTURE.named(model.weights)
    inputs = [TINY_ARCHITECTURE.start_row, *model.rows[token_ids]]
    total = 0.0
    for position, token in enumerate(token_ids):
        window_start = (
            max(0, position - overlap)
            // (TINY_ARCHITECTURE.window - overlap)
            * (TINY_ARCHITECTURE.window - overlap)
        )
        context = weights.embedding[inputs[window_start : position + 1]]
        attention = softmax(
            context @ (context[-1] @ weights.query)
            + weights.distance_bias[: len(context)][::-1]
        )
        hidden = np.tanh(
            weights.hidden @ np.concatenate([context[-1], attention @ context])
        )
        total += log10(softmax(weights.output @ [*hidden, 1])[model.classes[token]])
    return total + model.log10_shares[token_ids].sum()


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_batched_windows_score_each_token_once_with_causal_context(model, overlap):
    sequences = [
        np.random.default_rng(size).integers(0, VOCAB_SIZE, size)
        for size in (1, 5, 6, 7, 10, 11, 1700)
    ]
    expected = [
        reference_log_likelihood(model, token_ids, overlap) for token_ids in sequences
    ]
    assert model.log10_probabilities(as_lists(sequences), overlap) == pytest.approx(
        expected
    )


def test_fixed_length_sequence_probabilities_sum_to_one(model):
    sequences = list(np.ndindex(VOCAB_SIZE, VOCAB_SIZE, VOCAB_SIZE))
    assert (
        10 ** model.log10_probabilities(as_lists(sequences), 2)
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(2)
    inputs = rng.integers(0, TINY_ARCHITECTURE.start_row + 1, (3, 6))
    targets = rng.integers(IGNORE_INDEX, TINY_ARCHITECTURE.classes, (3, 6))

    def loss(weights: np.ndarray) -> float:
        log_probs = ForwardPass(
            TINY_ARCHITECTURE, TINY_ARCHITECTURE.named(weights), inputs, targets
        ).log10_probabilities()
        return -log_probs.sum() * np.log2(10) / (targets != IGNORE_INDEX).sum()

    steps = 1e-6 * np.eye(len(model.weights))
    expected = [
        (loss(model.weights + step) - loss(model.weights - step)) / 2e-6
        for step in steps
    ]
    assert ForwardPass(
        TINY_ARCHITECTURE, TINY_ARCHITECTURE.named(model.weights), inputs, targets
    ).gradient() == pytest.approx(expected, abs=1e-6)


def test_each_token_seen_in_training_has_its_own_embedding():
    counts = np.append(np.arange(5000, 0, -1), [0, 0])
    large_model = LanguageModel.from_counts(counts, Architecture())
    assert (
        len(set(large_model.rows[:5001])) == 5001
        and large_model.rows[5000]
        == large_model.rows[5001]
        < large_model.architecture.start_row
    )
    large_model = replace(
        large_model,
        weights=np.random.default_rng(1).normal(0, 0.7, len(large_model.weights)),
    )
    log_probs = large_model.log10_probabilities(
        as_lists([[4998, 0], [4998], [4999, 0], [4999]]), 0
    )
    assert log_probs[0] - log_probs[1] != pytest.approx(log_probs[2] - log_probs[3])


def test_sparse_embedding_updates_match_dense_updates(model):
    dense_weights = model.weights.copy()
    sparse_optimizer = RmsProp(model.weights.copy(), 0.02)
    mean_squared_grad = 0
    for step in range(1, 150):
        rng = np.random.default_rng(step)
        batch = rng.integers(0, TINY_ARCHITECTURE.start_row + 1, (1, 6)), rng.integers(
            0, TINY_ARCHITECTURE.classes, (1, 6)
        )
        gradient = ForwardPass(
            TINY_ARCHITECTURE, TINY_ARCHITECTURE.named(dense_weights), *batch
        ).gradient()
        mean_squared_grad += max(1 / step, 0.01) * (
            gradient**2 + 1e-10 - mean_squared_grad
        )
        dense_weights -= (
            0.02 / (1 + step / 100) ** 0.5 * gradient / np.sqrt(mean_squared_grad)
        )
        sparse_optimizer.step(
            *ForwardPass(
                TINY_ARCHITECTURE,
                TINY_ARCHITECTURE.named(sparse_optimizer.weights),
                *batch,
            ).sparse_gradient()
        )
    assert sparse_optimizer.weights == pytest.approx(dense_weights)


def test_training_learns_dependency_that_requires_attention(spark):
    """In these synthetic sentences, the first word determines the last and the middle word is uninformative."""
    rng = random.Random(3)
    pairs = [("cat", "milk"), ("dog", "bone")]
    texts = [
        " ".join("{} likes {} .".format(*rng.choice(pairs)) for _ in range(250))
        for _ in range(1200)
    ]
    training_docs = lm_scoring.encode_subwords(documents(spark, texts))
    trained_model = lm_scoring.train(training_docs, epochs=2)
    unseen_texts = [
        "cat likes milk . dog likes bone .",
        "cat likes bone . dog likes milk .",
    ]
    correct_row, swapped_row = sorted(
        lm_scoring.score(
            lm_scoring.encode_subwords(documents(spark, unseen_texts)), trained_model
        ).collect()
    )
    assert correct_row.n_subwords == swapped_row.n_subwords == 9
    assert correct_row.score > swapped_row.score + 2


def test_untrained_model_scores_edge_case_rows_with_uniform_probabilities(spark):
    empty_docs = lm_scoring.encode_subwords(documents(spark, []))
    untrained_model = lm_scoring.train(empty_docs)
    assert lm_scoring.score(empty_docs, untrained_model).isEmpty()
    docs = documents(spark, EDGE_CASE_TEXTS).union(make_docs_with_invalid_ids(spark))
    rows = lm_scoring.score(lm_scoring.encode_subwords(docs), untrained_model).collect()
    assert (
        len(rows) == len(EDGE_CASE_TEXTS) + 6
        and sum(row.n_subwords == 1 for row in rows) == 4
    )
    assert [row.score / row.n_subwords for row in rows] == pytest.approx(
        [-log10(49_409)] * len(rows)
    )


@pytest.mark.parametrize("broadcast_words", [0, 300, 10**6])
def test_unigram_scores_are_independent_of_broadcast_size(spark, broadcast_words):
    docs = documents(
        spark, EDGE_CASE_TEXTS + [generate_text(seed, 80, "abC") for seed in range(40)]
    )
    result = unigram_scores(
        docs, docs.where(~held_out(10)), broadcast_words=broadcast_words
    )
    assert_same_rows(
        result, run_sql(UNIGRAM_SCORES_SQL, documents=docs).drop_columns("held_out")
    )


def test_unigram_scores_handle_invalid_ids_and_empty_training_set(spark):
    result = unigram_scores(make_docs_with_invalid_ids(spark), documents(spark, []))
    assert collect_sorted_rows(result) == [(1, 31, 0, 0, 0.0), (2, 31, 0, 0, 0.0)]
