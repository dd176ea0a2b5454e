"""Test the line labeller against brute-force enumeration and on held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemirror.llm.corpus import Corpus
from lakemirror.llm.crf import ChainCrf
from lakemirror.llm.quality import (
    UNTRAINED_LABELLER,
    fit_line_labeller,
    evaluate_quality,
)
from tests.llm.support import collect_sorted_by_id, documents, prose, words
from tests.support.sessions import get_sample_capture_path


def path_score(model, features, labels):
    transition_score = sum(
        model.transitions[int(a), int(b)] for a, b in pairwise(labels)
    )
    return (features @ model.weights) @ labels + transition_score


def make_menu_text(seed, count=20):
    return " | ".join(words(seed, count))


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_the_best_path_of_each_sequence(seed):
    rng = np.random.default_rng(seed)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(12, 3))
    bounds = np.array([0, 7, 7, 8, 12])
    decoded = model.decode(features, bounds)
    for start, end in pairwise(bounds):
        paths = product([False, True], repeat=end - start)
        best_path = max(
            paths, key=lambda path: path_score(model, features[start:end], path)
        )
        assert tuple(decoded[start:end]) == best_path


def test_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3, 5, 2))
    labels = rng.random((3, 5)) > 0.5

    def brute_force_loss(params):
        model = ChainCrf(params[:2], params[2:].reshape(2, 2))
        return sum(
            np.logaddexp.reduce(
                [
                    path_score(model, seq_features, path)
                    for path in product([0, 1], repeat=5)
                ]
            )
            - path_score(model, seq_features, seq_labels)
            for seq_features, seq_labels in zip(features, labels)
        )

    params = rng.normal(size=6)
    loss, gradient = ChainCrf(params[:2], params[2:].reshape(2, 2)).loss(
        features, labels
    )
    numerical_gradient = [
        (brute_force_loss(params + step) - brute_force_loss(params - step)) / 2e-6
        for step in np.eye(6) * 1e-6
    ]
    assert loss == pytest.approx(brute_force_loss(params))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.fixture(scope="module")
def corpus(spark):
    return Corpus(spark, get_sample_capture_path("sf0.01"))


@pytest.fixture(scope="module")
def labeller(corpus):
    return fit_line_labeller(
        corpus.documents(), corpus.labels().filter("doc_id % 2 = 0")
    )


def test_held_out_predictions_match_labels(corpus, labeller):
    quality_df = evaluate_quality(corpus.documents(), labeller).filter(
        "NOT base_failed"
    )
    held_out_df = quality_df.join(corpus.labels().filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.15


def test_ambiguous_line_gets_label_of_adjacent_lines(spark, labeller):
    texts = [
        f"{prose(1, 20)}\nMore.\n{prose(2, 20)}",
        f"{make_menu_text(1)}\nMore.\n{make_menu_text(2)}",
    ]
    labels = collect_sorted_by_id(
        evaluate_quality(documents(spark, texts), labeller), "line_is_content"
    )
    assert labels == [[True] * 3, [False] * 3]


@pytest.mark.parametrize("trained", [True, False])
def test_filters_documents_by_content_share(spark, labeller, trained):
    texts = [
        f"{make_menu_text(1)}\n{prose(1, 100)}",
        f"{make_menu_text(1, 100)}\n{prose(1, 20)}",
        prose(1, 49),
        None,
    ]
    quality_df = evaluate_quality(
        documents(spark, texts), labeller if trained else UNTRAINED_LABELLER
    )
    assert collect_sorted_by_id(quality_df, "kept") == [True, False, False, False]
    assert collect_sorted_by_id(quality_df, "content_share") == pytest.approx(
        [0.8, 0.15, 1, 0], abs=0.05
    )
