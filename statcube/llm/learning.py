"""Shared utilities for the small NumPy models: sigmoid, AdamW and temperature scaling."""

from collections.abc import Callable, Iterable

import numpy as np

Weights = dict[str, np.ndarray]

TEMPERATURES = np.geomspace(0.1, 10, 201)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def train_adamw(
    weights: Weights,
    gradient_fn: Callable[[np.ndarray], Weights],
    n_rows: int,
    steps: int,
    batch_rows: int = 128,
    rate: float = 3e-3,
    decay: float = 1e-2,
) -> None:
    """Train ``weights`` in place with AdamW, passing each batch's row indices to ``gradient_fn``."""
    rng = np.random.default_rng(0)
    batches = (rng.integers(n_rows, size=batch_rows) for _ in range(steps))
    train_adamw_on_batches(weights, gradient_fn, batches, rate, decay)


def train_adamw_on_batches(
    weights: Weights,
    gradient_fn: Callable[[np.ndarray], Weights],
    batches: Iterable[np.ndarray],
    rate: float,
    decay: float = 1e-2,
) -> None:
    """Like :func:`train_adamw`, but take one step per given batch of row indices."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step, row_indices in enumerate(batches, start=1):
        for name, gradient in gradient_fn(row_indices).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
            weights[name] -= rate * (
                first_moments[name] / (1 - 0.9**step) / denominator
                + decay * weights[name]
            )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out logits, or 1 if there are none.

    Labels are smoothed as in Platt scaling, so the result reflects the uncertainty of the sample
    size even when every row is classified correctly.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.mean(np.logaddexp(0, scaled) - targets * scaled)

    return float(min(TEMPERATURES, key=log_loss))
