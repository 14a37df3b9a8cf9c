"""Logistic regression for a small number of features, fitted with Newton's method.

Each iteration is one aggregation with no large shuffle. Unlike MLlib's quasi-Newton solver, it is
not slowed by long-tailed features, and it returns the Hessian needed to warm-start online learning.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.functions import risk
from tillwatch.operators.staging import StagedDataFrame

_MAX_PASSES = 100
# Perfectly separable data has no finite optimum, so stop once the loss is negligible.
_SEPARATION_LOSS_THRESHOLD = 1e-4
# Approximate relative error between repeated evaluations of a large floating-point sum.
_EPSILON = 1e-12


def log_odds(weights: Sequence[float] | Column, feature_cols: Sequence[str]) -> Column:
    """Return the intercept plus the weighted features. ``weights`` may be an array column."""
    terms = (
        F.col(name) * weights[index] for index, name in enumerate(feature_cols, start=1)
    )
    return sum(terms, F.lit(weights[0]))


def probability(logit: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-logit))


@dataclass(frozen=True)
class LossStats:
    """Label counts and the total log loss, gradient and Hessian at a given set of weights."""

    labels: int
    frauds: int
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


class LogLoss:
    """Computes the log loss of ``is_fraud`` given ``feature_cols``, ignoring unlabelled rows."""

    def __init__(self, feature_cols: Sequence[str]):
        logit = F.col("odds")
        prob = F.col("chance")
        label = F.col("is_fraud")
        terms = [F.lit(1.0), *map(F.col, feature_cols)]
        error, variance = prob - label, prob * (1 - prob)
        loss = (
            F.greatest(logit, F.lit(0.0))
            - label * logit
            - F.log(F.greatest(prob, 1 - prob))
        )
        pairs = combinations_with_replacement(terms, 2)
        self._odds = F.when(label.isNotNull(), log_odds(F.col("weights"), feature_cols))
        self._sums = (
            F.count(label).alias("labels"),
            risk.fraud_count().alias("frauds"),
            F.sum(loss).alias("loss"),
            F.array(*(F.sum(error * term) for term in terms)).alias("gradient"),
            F.array(*(F.sum(variance * left * right) for left, right in pairs)).alias(
                "triangle"
            ),
        )

    def overall(self, df: DataFrame, weights: np.ndarray) -> LossStats:
        """Aggregate the loss statistics at ``weights`` over all rows."""
        return _to_loss_stats(self._predict(df, weights).agg(*self._sums).first())

    def _predict(self, df: DataFrame, weights: np.ndarray) -> DataFrame:
        # Use a scalar subquery: codegen would inline literal weights and recompile every iteration.
        weights_df = df.sparkSession.range(0, 1, numPartitions=1).select(
            F.lit(weights.tolist())
        )
        with_logit = df.withColumn("weights", weights_df.scalar()).withColumn(
            "odds", self._odds
        )
        return with_logit.withColumn("chance", probability(F.col("odds")))


def _to_loss_stats(sums: Row) -> LossStats:
    gradient = np.array([value or 0.0 for value in sums.gradient])
    upper = np.zeros((len(gradient), len(gradient)))
    upper[np.triu_indices_from(upper)] = [value or 0.0 for value in sums.triangle]
    hessian = upper + np.triu(upper, 1).T
    return LossStats(sums.labels, sums.frauds, sums.loss or 0.0, gradient, hessian)


def fit(
    training: StagedDataFrame,
    feature_cols: Sequence[str],
    l2_penalty: float = 0.0,
    tolerance: float = _EPSILON,
) -> tuple[np.ndarray, LossStats]:
    """Return the intercept and weights that minimise the loss, with their loss statistics.

    Features must be non-null. ``l2_penalty`` shrinks the weights towards 0. Iteration stops once
    the expected decrease from the next step is at most ``tolerance`` times the loss.
    """
    num_weights = len(feature_cols) + 1
    iterations = descend(
        LogLoss(feature_cols),
        training.rows,
        np.zeros(num_weights),
        l2_penalty * np.eye(num_weights),
    )
    for weights, stats, _, expected_decrease in iterations:
        is_separated = stats.loss <= _SEPARATION_LOSS_THRESHOLD * stats.frauds
        if is_separated or expected_decrease <= tolerance * stats.loss:
            break
    return weights, stats


def descend(
    log_loss: LogLoss, df: DataFrame, prior_mean: np.ndarray, precision: np.ndarray
) -> Iterator[tuple[np.ndarray, LossStats, np.ndarray, float]]:
    """Run Newton's method under a Gaussian prior, starting from ``prior_mean``.

    Yields the weights, their loss statistics, the next Newton step and its expected decrease in the
    objective. Steps that overshoot are reduced by backtracking.
    """

    def compute_objective(weights: np.ndarray, stats: LossStats) -> float:
        return (
            stats.loss + (weights - prior_mean) @ precision @ (weights - prior_mean) / 2
        )

    weights, step, best_objective = prior_mean, np.zeros(len(prior_mean)), math.inf
    for _ in range(_MAX_PASSES):
        stats = log_loss.overall(df, weights + step)
        if compute_objective(weights + step, stats) <= best_objective * (1 + _EPSILON):
            weights = weights + step
            best_objective = compute_objective(weights, stats)
            gradient = stats.gradient + precision @ (weights - prior_mean)
            step = newton_step(gradient, stats.curvature + precision)
            yield weights, stats, step, -gradient @ step / 2
        else:
            step = step / 4


def newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Solve for the Newton step by least squares, which handles constant or duplicate features."""
    scale = np.sqrt(np.diag(hessian))
    scale[scale == 0] = 1.0
    scaled_hessian = hessian / np.outer(scale, scale)
    solution, *_ = np.linalg.lstsq(scaled_hessian, -gradient / scale, rcond=_EPSILON)
    return solution / scale
