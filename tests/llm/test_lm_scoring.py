"""Tests that the GRU language model matches a reference implementation and learns word order."""

import random
from dataclasses import replace

import numpy as np
import pytest

from lakemirror.llm import gru
from lakemirror.llm.gru import END, Gru
from lakemirror.llm.lm_scoring import (
    TrainingConfig,
    select_top_k_candidates,
    count_histogram,
    fit_recurrent_lm,
    score_documents,
)
from tests.llm.support import collect_sorted_by_id, documents, prose
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def network():
    initial = Gru.initial(np.arange(12.0, 0, -1), hidden=4, classes=4)
    return replace(
        initial, weights=np.random.default_rng(0).normal(size=len(initial.weights))
    )


def reference_log_likelihood(network, tokens):
    def log_softmax(matrix, state, target):
        logits = matrix @ np.append(state, 1)
        return logits[target] - np.logaddexp.reduce(logits)

    layers, state, total = network.layers(), np.zeros(network.hidden), 0.0
    for prev_token, token in zip([END, *tokens], tokens):
        input_proj = np.split(
            layers.feed @ np.append(layers.embedding[prev_token], 1), 3
        )
        hidden_proj = np.split(layers.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(network.class_bounds, token, "right") - 1
        low, high = network.class_bounds[class_id : class_id + 2]
        total += log_softmax(layers.class_output, state, class_id)
        total += log_softmax(layers.token_output[low:high], state, token - low)
    return total


@pytest.mark.parametrize("window", [1, 7, 1000])
def test_log_likelihoods_match_reference_for_any_window_size(
    network, monkeypatch, window
):
    monkeypatch.setattr(gru, "_SCORING_TOKENS", window)
    rng = random.Random(0)
    texts = [[*rng.choices(range(1, 12), k=size), END] for size in (5, 0, 40, 5, 1)]
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [reference_log_likelihood(network, text) for text in texts]
    float32_network = replace(network, weights=network.weights.astype(np.float32))
    for model in (network, float32_network):
        log_likelihoods = model.log_likelihoods(np.concatenate(texts), offsets)
        assert log_likelihoods == pytest.approx(expected, rel=1e-4)


@pytest.mark.filterwarnings("error")
def test_large_weights_do_not_overflow(network):
    scaled_network = replace(
        network, weights=(network.weights * 500).astype(np.float32)
    )
    assert (
        -np.inf
        < scaled_network.log_likelihoods(np.array([5, 11, END]), np.array([0, 3]))[0]
        < 0
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(0, 12, (2, 6, 3))
    inputs[3, 1], state = END, rng.normal(size=(4, 3))

    def loss(delta):
        perturbed = replace(network, weights=network.weights + delta)
        return perturbed.backpropagate(inputs, targets, state)[0]

    numerical_grad = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in np.eye(len(network.weights)) * 1e-6
    ]
    assert network.backpropagate(inputs, targets, state)[1] == pytest.approx(
        numerical_grad, abs=1e-5
    )


def test_hidden_state_carries_across_windows_and_resets_on_end_token(network):
    first, second = [3, 4, 5, 6, 7, END], [8, 9, END]
    targets = np.array([*first, *second])[:, None]
    inputs = np.roll(targets, 1)
    state = np.ones((4, 1))
    total = 0
    for window in (slice(0, 4), slice(4, 9)):
        loss, _, state = network.backpropagate(inputs[window], targets[window], state)
        total -= loss
    assert total == pytest.approx(
        sum(reference_log_likelihood(network, text) for text in (first, second))
    )


def test_model_learns_long_range_dependency(spark):
    """In this synthetic language, the first and last words of each phrase share a topic."""

    def generate_text(seed, closing_topic_fn):
        topics = random.Random(seed).choices(range(4), k=30)
        return " ".join(
            f"open{topic} and then close{closing_topic_fn(topic)}" for topic in topics
        )

    train_df = documents(
        spark, [generate_text(seed, lambda topic: topic) for seed in range(300)]
    )
    test_df = documents(
        spark,
        [
            generate_text(-1, lambda topic: topic),
            generate_text(-1, lambda topic: 3 - topic),
        ],
    )
    valid_score, invalid_score = collect_sorted_by_id(
        score_documents(test_df, fit_recurrent_lm(train_df)), "score"
    )
    assert valid_score > invalid_score + 20


def test_scores_do_not_depend_on_which_counts_are_broadcast(spark):
    docs_df = documents(
        spark, [prose(seed, 300) for seed in range(12)] + [None, "y" * 100, "y" * 100]
    )
    base_config = TrainingConfig(shortlist=20, periods=1)
    results = [
        collect_sorted_rows(
            score_documents(
                docs_df, fit_recurrent_lm(docs_df.filter("doc_id > 2"), config)
            )
        )
        for config in (base_config, replace(base_config, common_words=25))
    ]
    assert np.array(results[1]) == pytest.approx(np.array(results[0]))


def test_model_fit_on_empty_corpus_returns_valid_scores(spark):
    scores_df = score_documents(
        documents(spark, ["a b", None]), fit_recurrent_lm(documents(spark, []))
    )
    assert collect_sorted_rows(
        scores_df, "n_tokens", "n_known", "round(base_score, 9)", "score < 0"
    ) == [
        (1, 0, 0, True),
        (3, 0, 0, True),
    ]


@pytest.mark.parametrize("wanted", [1, 200, 30_000])
def test_broadcast_candidates_include_top_k_words_with_few_extras(spark, wanted):
    counts_df = spark.range(1, 20_000).selectExpr(
        "if(id = 1, '', string(id)) AS word", "20000 DIV id AS n"
    )
    candidates = collect_sorted_rows(
        select_top_k_candidates(counts_df, count_histogram(counts_df), wanted),
        "-n",
        "word",
    )
    assert (
        candidates[:wanted]
        == collect_sorted_rows(counts_df.filter("word != ''"), "-n", "word")[:wanted]
    )
    assert len(candidates) <= 1.1 * wanted
