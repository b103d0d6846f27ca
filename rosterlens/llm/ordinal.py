"""Cumulative-link ordinal regression on sparse features (McCullagh, "Regression Models for Ordinal Data", 1980).

Each example has a single score, the weighted sum of its features, and ordered thresholds separate the classes:
P(label <= k) = sigmoid(thresholds[k] - score).
"""

from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 200
TOLERANCE = 1e-3


class SparseMatrix(NamedTuple):
    """Sparse feature matrix in COO format, sorted by feature. Example and feature indices are zero-based."""

    features: np.ndarray
    examples: np.ndarray
    values: np.ndarray


def fit_cumulative_logit(
    matrix: SparseMatrix, labels: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood, using coordinate descent with Newton steps.

    ``labels`` are the examples' ordinal classes, numbered consecutively from 0. Weights are constrained to be
    non-negative, and ``l1_penalty`` drives most of them to zero.
    """
    cum_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    thresholds = np.concatenate(
        [[-np.inf], np.log(cum_probs / (1 - cum_probs)), [np.inf]]
    )
    offsets = np.append(0, np.cumsum(np.bincount(matrix.features)))
    weights = np.zeros(len(offsets) - 1)
    scores = np.zeros(len(labels))

    for _ in range(MAX_ITERATIONS):
        weight_gradients = np.bincount(
            matrix.features,
            _derivatives(scores, labels, thresholds)[0][matrix.examples]
            * matrix.values,
        )
        steps = [0.0]
        for feature in np.flatnonzero((weights > 0) | (weight_gradients < -l1_penalty)):
            rows, values = (
                column[offsets[feature] : offsets[feature + 1]] for column in matrix[1:]
            )
            gradient, hessian = _derivatives(scores[rows], labels[rows], thresholds)
            steps.append(
                max(
                    _newton_step(gradient @ values + l1_penalty, hessian @ values**2),
                    -weights[feature],
                )
            )
            weights[feature] += steps[-1]
            scores[rows] += steps[-1] * values
        for k in range(1, len(thresholds) - 1):
            steps.append(
                _threshold_step(
                    scores[labels == k - 1],
                    scores[labels == k],
                    *thresholds[k - 1 : k + 2]
                )
            )
            thresholds[k] += steps[-1]
        if np.abs(steps).max() < TOLERANCE:
            break
    return weights, thresholds[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _newton_step(gradient: float, hessian: float) -> float:
    return min(max(-gradient / max(hessian, 1e-9), -1.0), 1.0)


def _derivatives(
    scores: np.ndarray, labels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of each example's negative log-likelihood with respect to its score."""
    lower = _sigmoid(thresholds[labels] - scores)
    upper = _sigmoid(thresholds[labels + 1] - scores)
    return 1 - lower - upper, lower * (1 - lower) + upper * (1 - upper)


def _threshold_step(
    lower_scores: np.ndarray,
    upper_scores: np.ndarray,
    prev_threshold: float,
    threshold: float,
    next_threshold: float,
) -> float:
    """Compute a threshold's Newton step from the scores of its adjacent classes, clipped to keep thresholds ordered."""
    p_above = _sigmoid(lower_scores - threshold)
    p_below = _sigmoid(threshold - upper_scores)
    prev_odds_ratio = np.exp(prev_threshold - threshold)
    next_odds_ratio = np.exp(threshold - next_threshold)
    gradient = (
        p_below.sum()
        - p_above.sum()
        - len(lower_scores) * prev_odds_ratio / (1 - prev_odds_ratio)
        + len(upper_scores) * next_odds_ratio / (1 - next_odds_ratio)
    )
    hessian = (
        (p_above * (1 - p_above)).sum()
        + (p_below * (1 - p_below)).sum()
        + len(lower_scores) * prev_odds_ratio / (1 - prev_odds_ratio) ** 2
        + len(upper_scores) * next_odds_ratio / (1 - next_odds_ratio) ** 2
    )
    return min(
        max(_newton_step(gradient, hessian), (prev_threshold - threshold) / 2),
        (next_threshold - threshold) / 2,
    )
