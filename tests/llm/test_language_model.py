import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    random_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import gru
from tillhouse.llm.language_model import fit_language_model, score_documents
from tillhouse.llm.ragged import lengths_to_offsets


def sequential_text(seed: int, n_words: int = 60) -> str:
    """Generate text in which each word determines the next."""
    return " ".join(f"n{(seed + step) % 20}" for step in range(n_words))


# The many single-occurrence words collide in the lexicon, so some appear only in the counts table.
TRAINING_TEXTS = [
    *(sequential_text(seed) for seed in range(600)),
    " ".join(f"once{index}" for index in range(6000)),
    None,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(
            documents(spark, enumerate(TRAINING_TEXTS), partitions=2)
        )
    )


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial_weights = gru.initial_weights(np.ones(gru.SYMBOLS), 4, 5, seed=0)
    return {
        name: values + rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }


def stepwise_log_likelihood(weights: gru.Weights, symbols: np.ndarray) -> float:
    state, total = np.zeros(5), 0.0
    for previous, symbol in zip([gru.END, *symbols], symbols):
        input_proj = (
            weights["input"] @ weights["embeddings"][previous]
            + weights["gate_bias"][:, 0]
        ).reshape(3, -1)
        hidden_proj = (weights["recurrent"] @ state).reshape(3, -1)
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_index, member_index = divmod(symbol, gru.CLASS_SIZE)
        class_logits = weights["classes"] @ state + weights["class_bias"][:, 0]
        member_logits = (
            weights["members"][class_index] @ state
            + weights["member_bias"][class_index, :, 0]
        )
        total += class_logits[class_index] - np.logaddexp.reduce(class_logits)
        total += member_logits[member_index] - np.logaddexp.reduce(member_logits)
    return total


def test_hidden_state_carries_across_windows_until_document_end(weights):
    rng = np.random.default_rng(1)
    sizes = [0, 4500, *rng.integers(0, 40, 300)]
    sequences = [
        np.append(rng.integers(1, gru.SYMBOLS, size), gru.END) for size in sizes
    ]
    actual = gru.log_likelihoods(
        weights,
        np.concatenate(sequences),
        lengths_to_offsets([len(seq) for seq in sequences]),
    )
    assert actual == pytest.approx(
        [stepwise_log_likelihood(weights, seq) for seq in sequences], rel=1e-9
    )


def test_gradients_match_finite_differences(weights):
    symbols = np.array([5, 700, 0, 33, 5, 0, 9, 9, 1000, 64, 3, 0])
    offsets = np.array([0, 3, 6, 12])
    inputs, targets = (seq.reshape(2, 6).T for seq in (np.roll(symbols, 1), symbols))
    gradients, _ = gru.window_gradients(weights, inputs, targets, np.zeros((5, 2)))
    for name, values in weights.items():
        perturbation = 1e-6 * np.random.default_rng(2).normal(size=values.shape)
        perturbed_weights = (
            {**weights, name: values + delta} for delta in (perturbation, -perturbation)
        )
        loglik_plus, loglik_minus = (
            gru.log_likelihoods(params, symbols, offsets).sum()
            for params in perturbed_weights
        )
        assert (gradients[name] * perturbation).sum() == pytest.approx(
            (loglik_minus - loglik_plus) / 2, rel=1e-5
        ), name


def test_counts_and_base_scores_of_edge_case_rows_match_brute_force(spark, model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*split_words(text), None]
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert np.count_nonzero(model.lexicon.value.counts) < len(counts)
    rows = [
        (None, "N1 n2"),
        (1, None),
        (2, ""),
        (3, "new n3"),
        (3, "new n3"),
        (4, TRAINING_TEXTS[-2]),
        (5, random_text(1, 30_000)),
    ]
    actual = collect_sorted_rows(
        score_documents(with_conflicting_columns(documents(spark, rows)), model)
    )
    for (doc_id, text), (*exact_fields, base_score, score) in zip(
        rows, actual, strict=True
    ):
        token_counts = [counts[token] for token in [*split_words(text), None]]
        assert (
            exact_fields == [doc_id, len(token_counts), sum(map(bool, token_counts))]
            and -math.inf < score < 0
        )
        total = counts.total() + 0.5 * (len(counts) + 1)
        assert base_score == pytest.approx(
            sum(math.log10((count + 0.5) / total) for count in token_counts), rel=1e-12
        )


def test_model_learns_word_order(spark, model):
    ordered = sequential_text(7, 200)
    shuffled = " ".join(random.Random(0).sample(ordered.split(), 200))
    ordered_row, shuffled_row = (
        score_documents(documents(spark, [(1, ordered), (2, shuffled)]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < 4 * ordered_row.score


def test_single_word_text_probabilities_sum_to_less_than_one(spark, model):
    words = {word for text in TRAINING_TEXTS for word in split_words(text)}
    scores_df = score_documents(
        documents(spark, enumerate([*words, "", "unseen"])), model
    )
    assert 0 < scores_df.selectExpr("sum(pow(10, score))").first()[0] < 1


def test_empty_tables(spark):
    untrained_model = fit_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), untrained_model).collect() == []
    (row,) = score_documents(documents(spark, [(1, "a b")]), untrained_model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and row.score < 0
