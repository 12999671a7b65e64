"""Aggregate noisy votes into labels and train a linear classifier that can be applied in SQL.

Spark reduces the candidates to vote pattern counts and a bounded sample. This module only does the
numerical work on those two small summaries.
"""

from collections.abc import Sequence

import numpy as np

from statcube.llm.learning import train_adamw, sigmoid

_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
_MAX_ITERATIONS = 100_000


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each row is positive, given votes of +1, -1 or 0 (abstain)."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy on the rows it votes on, by expectation-maximisation.

    Row ``i`` of ``votes`` occurred ``counts[i]`` times. Labeler errors are assumed independent.
    Rows with a single vote say nothing about accuracy, so a labeler that never overlaps with
    another keeps the prior.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        posteriors = compute_posteriors(votes, reliabilities)
        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        updated = (correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            total_votes + _PRIOR_VOTES
        )
        if np.abs(updated - reliabilities).max() < 1e-7:
            return updated
        reliabilities = updated
    raise RuntimeError("the labelers' reliabilities did not converge")


def fit_linear_classifier(
    examples: Sequence[Sequence[int]],
    targets: np.ndarray,
    n_features: int,
    steps: int = 2_000,
) -> np.ndarray:
    """Fit logistic regression on soft ``targets``; each example lists its active feature ids."""
    weights = {"features": np.zeros(n_features + 1)}
    if len(examples):
        padded = np.full((len(examples), max(map(len, examples))), n_features)
        for row, features in zip(padded, examples):
            row[: len(features)] = features

        def compute_gradients(rows: np.ndarray) -> dict[str, np.ndarray]:
            errors = (
                sigmoid(weights["features"][padded[rows]].sum(axis=1)) - targets[rows]
            )
            grad_sums = np.bincount(
                padded[rows].ravel(), errors.repeat(padded.shape[1]), n_features + 1
            )
            return {"features": np.append(grad_sums[:-1], 0) / len(rows)}

        train_adamw(
            weights, compute_gradients, len(examples), steps, rate=1e-2, decay=0.1
        )
    return weights["features"][:-1]
