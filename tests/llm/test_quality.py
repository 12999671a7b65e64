"""Tests for the quality classifier, its word vectors and its calibration."""

import math
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from statcube.llm import quality
from statcube.llm.learning import fit_temperature, sigmoid
from statcube.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from statcube.llm.random_indexing import WordVectors, token_rows
from tests.llm.plain import generate_text, table


def make_labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, label int").selectExpr(
        "*", "'x' AS text"
    )


def made_up(doc_id: int) -> str:
    """Generate clean text for an even ID and deliberately corrupted text for an odd ID."""
    text = generate_text(doc_id, 40 + doc_id % 50, vocabulary=300)
    corrupted = (
        text.replace(" ", "### ")
        if doc_id % 4 == 1
        else f"{generate_text(doc_id, 1)} " * 60
    )
    return corrupted if doc_id % 2 else text


@pytest.fixture(scope="module")
def model(spark):
    documents_df = table(
        spark, [(i, made_up(i)) for i in [0, *range(400)]] + [(None, None)]
    )
    label_rows = [(i, 1 - i % 2) for i in range(300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    return fit_quality_model(
        documents_df, make_labels(spark, label_rows), max_labelled=250, steps=500
    )


def test_filters_unseen_documents_by_text_quality(spark, model):
    documents_df = table(spark, [(i + 1, made_up(i)) for i in range(1000, 1100)])
    filtered_df = filter_by_quality_score(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(1001, 1101, 2)
    )


def test_scores_edge_case_rows_without_truncating_text(spark, model):
    rows = [(1, None), (2, ""), (3, made_up(0)), (3, made_up(0)), (None, "…")]
    rows += [(4, made_up(0) + " junk###" * 600_000)]
    actual = score_quality(table(spark, rows), model).collect()
    scores = {row.doc_id: row.score for row in actual}
    assert len(actual) == len(rows) and len(set(actual)) == len(rows) - 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert scores[1] == scores[2] and scores[4] < 0.5 < scores[3]
    assert score_quality(table(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0.5), ([(1, "a"), (2, "b c")], 0.75)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, rows, expected):
    model = fit_quality_model(table(spark, rows), make_labels(spark, [(1, 1), (2, 1)]))
    assert model.probabilities(pa.array(["", "a z"])) == pytest.approx([expected] * 2)


def test_word_vectors_capture_shared_context_regardless_of_partitioning(spark):
    rows = list(
        enumerate(["the cat sleeps", "the dog sleeps", "seven green pears"] * 3)
    )
    first, second = (WordVectors.learn(table(spark, rows, n)).table for n in (1, 4))
    cat, dog, green = first[token_rows(pa.array(["cat dog green"]), len(first))[0]]
    assert np.array_equal(first, second)
    # Half of each vector is word-specific, so identical contexts give a similarity of about 0.5.
    assert cat @ dog == pytest.approx(0.5, abs=0.15) and abs(cat @ green) < 0.25


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.06)


def reference_score(model, text: str) -> float:
    """Score a text with a naive implementation of tokenization, pooling and both layers."""
    tokens = []
    for word in text.split():
        stem = word.rstrip(string.punctuation)
        tokens += filter(None, [stem, word[len(stem) :]])
    vectors = model.vectors.table.astype(float)
    indices = [
        xxhash.xxh3_64_intdigest(token.encode()) % len(vectors) for token in tokens
    ]
    pooled = [
        *sum(vectors[index] for index in indices) / len(indices),
        *sum(vectors[index] for index in set(indices)) / len(set(indices)),
        sum(vectors[a] @ vectors[b] for a, b in pairwise(indices)) / len(indices),
        math.log(len(indices)),
        math.log(len(indices) / len(set(indices))),
    ]
    inputs = [
        (x - mean) / scale for x, mean, scale in zip(pooled, model.mean, model.spread)
    ]
    weights, (logit,) = model.weights, model.weights["output_bias"]
    for unit_weights, bias, output_weight in zip(
        weights["hidden"].T, weights["hidden_bias"], weights["output"]
    ):
        logit += output_weight * max(0, math.sumprod(unit_weights, inputs) + bias)
    return 1 / (1 + math.exp(-logit / model.temperature))


def test_scores_match_reference_implementation(spark, model):
    texts = [
        *map(made_up, range(500, 508)),
        "one",
        "Olá, mundo!! ... fim",
        generate_text(1, 20_000),
    ]
    actual = sorted(
        score_quality(table(spark, list(enumerate(texts))), model).collect()
    )
    expected = [reference_score(model, text) for text in texts]
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-3)


def test_log_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {"hidden": (5, 4), "hidden_bias": 4, "output": 4, "output_bias": 1}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(30, 5))
    targets = rng.integers(2, size=30)

    def compute_loss(name: str, delta: np.ndarray) -> float:
        _, logits = quality._forward(weights | {name: weights[name] + delta}, inputs)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in quality._compute_gradients(weights, inputs, targets).items():
        deltas = 1e-6 * np.eye(gradient.size).reshape(-1, *gradient.shape)
        numerical_gradient = [
            (compute_loss(name, delta) - compute_loss(name, -delta)) / 2e-6
            for delta in deltas
        ]
        assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)
