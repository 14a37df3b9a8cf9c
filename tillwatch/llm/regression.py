"""Logistic regression solvers for fitting the text classifiers on size-limited samples."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_SWEEPS = 100
_TOLERANCE = 1e-3
# Pseudo-counts (0.1 positive, 1 negative) keep the bias finite when only one class is present.
_PRIOR_POSITIVES, _PRIOR_EXAMPLES = 0.1, 1.1


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with entries sorted by column."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, n_columns: int) -> Self:
        """Build a matrix from a table with per-row ``columns`` and ``values`` lists."""
        rows = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
        )
        columns, values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
        )
        order = np.argsort(columns, kind="stable")
        return cls(
            (len(table), n_columns),
            rows[order],
            columns[order].astype(int),
            values[order],
        )

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and values of a column's stored entries."""
        entries = slice(*np.searchsorted(self.columns, [index, index + 1]))
        return self.rows[entries], self.values[entries]

    def column_totals(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the vector-matrix product ``row_weights @ matrix``."""
        return np.bincount(
            self.columns, row_weights[self.rows] * self.values, self.shape[1]
        )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
) -> np.ndarray:
    """Fit weights for a small set of dense features using Newton's method with an L2 penalty."""
    weights = np.zeros(features.shape[1])
    penalty = ridge * np.eye(features.shape[1])
    for _ in range(_MAX_SWEEPS):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ weights
        )
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def fit_paired_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    pair_penalties: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias using coordinate descent.

    Minimizes the log loss, plus ``l1_penalty`` times the sum of the weights, plus each pair's
    penalty times its squared logit difference. ``pair_diffs`` holds the pairs' feature differences.
    """
    weights, bias = np.zeros(examples.shape[1]), 0.0
    logits, logit_diffs = np.zeros(examples.shape[0]), np.zeros(pair_diffs.shape[0])
    pair_curvature = 2 * pair_penalties

    def update_weight(feature: int) -> float:
        (rows, values), (pairs, signs) = examples.column(feature), pair_diffs.column(
            feature
        )
        probs = sigmoid(logits[rows])
        gradient = values @ (probs - labels[rows]) + signs @ (
            pair_curvature[pairs] * logit_diffs[pairs]
        )
        curvature = values**2 @ (probs * (1 - probs)) + signs**2 @ pair_curvature[pairs]
        step = max(_newton_step(gradient + l1_penalty, curvature), -weights[feature])
        weights[feature] += step
        logits[rows] += step * values
        logit_diffs[pairs] += step * signs
        return abs(step)

    for _ in range(_MAX_SWEEPS):
        probs, base_prob = sigmoid(logits), sigmoid(bias)
        step = _newton_step(
            (probs - labels).sum() + _PRIOR_EXAMPLES * base_prob - _PRIOR_POSITIVES,
            probs @ (1 - probs) + _PRIOR_EXAMPLES * base_prob * (1 - base_prob),
        )
        bias += step
        logits += step
        gradients = examples.column_totals(sigmoid(logits) - labels)
        gradients = gradients + pair_diffs.column_totals(pair_curvature * logit_diffs)
        active_features = np.flatnonzero((weights > 0) | (gradients < -l1_penalty))
        if max([abs(step), *map(update_weight, active_features)]) < _TOLERANCE:
            break
    return weights, bias


def _newton_step(gradient: float, curvature: float) -> float:
    """Return a Newton step, damped because log loss has little curvature far from its minimum."""
    return -gradient / max(curvature, abs(gradient), 1e-12)
