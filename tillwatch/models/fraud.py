"""Logistic regression fraud model based on deviations from user and merchant behaviour profiles."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import files
from tillwatch.functions import risk
from tillwatch.models import logistic
from tillwatch.models.habits import Habits
from tillwatch.operators.auc import area_under_roc
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import filter_valid_timestamps, filter_not_null
from tillwatch.sources.sinks import write_table

log = logging.getLogger(__name__)

INPUT_FEATURES = (
    "size",
    "size_for_user",
    "size_for_merchant",
    "abroad",
    "night",
    "weekend",
    "merchant_lift",
)
HOLDOUT_START = datetime(2023, 3, 1, tzinfo=UTC)
# Keeps the weights finite when there are few labels or only one class.
L2_PENALTY = 0.1

# Pseudo-count for smoothing each merchant's fraud rate towards the global rate.
_RATE_PRIOR = 50
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Belief:
    """Posterior estimate of the intercept and weights, with its ``precision`` matrix."""

    weights: np.ndarray
    precision: np.ndarray
    labels_learnt: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Belief":
        """Load a posterior written by ``save``."""
        document = files.read_json(spark, path)
        weights = [document["weights"][name] for name in ("intercept", *INPUT_FEATURES)]
        return cls(
            np.array(weights),
            np.array(document["precision"]),
            document["labels_learnt"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the posterior as JSON."""
        document = {
            "weights": dict(
                zip(("intercept", *INPUT_FEATURES), self.weights.tolist(), strict=True)
            ),
            "precision": self.precision.tolist(),
            "labels_learnt": self.labels_learnt,
        }
        files.write_json(spark, path, document)

    def probability(self) -> Column:
        """Return the fraud probability as an expression over the ``INPUT_FEATURES`` columns."""
        return logistic.probability(
            logistic.log_odds(self.weights.tolist(), INPUT_FEATURES)
        )


@dataclass(frozen=True)
class FraudModel:
    """Behaviour profiles and fitted weights. Scores depend only on these and the unlabelled record."""

    habits: Habits
    belief: Belief

    @classmethod
    def fit(cls, transactions: DataFrame) -> "FraudModel":
        """Fit the model on the labelled transactions."""
        labelled = filter_not_null(transactions, "is_fraud")
        profiles = Habits.of(labelled)
        training = stage(
            with_model_features(labelled, profiles, in_habits=True).select(
                "is_fraud", *INPUT_FEATURES
            )
        )
        weights, fit_stats = logistic.fit(
            training, INPUT_FEATURES, L2_PENALTY, _TOLERANCE
        )
        return cls(profiles, Belief(weights, fit_stats.curvature, fit_stats.labels))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        """Load a model written by ``save``."""
        return cls(Habits.load(spark, path), Belief.load(spark, f"{path}/weights.json"))

    @classmethod
    def load_or_fit(cls, transactions: DataFrame, path: str) -> "FraudModel":
        """Load the model at ``path``, fitting and saving it first if it does not exist."""
        spark = transactions.sparkSession
        if not files.json_exists(spark, f"{path}/weights.json"):
            cls.fit(transactions).save(spark, path)
        return cls.load(spark, path)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a folder. The weights are written last to act as a completion marker."""
        self.habits.save(spark, path)
        self.belief.save(spark, f"{path}/weights.json")

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``fraud_probability``, which is never null."""
        probability = self.belief.probability().alias("fraud_probability")
        return with_model_features(transactions, self.habits).select(
            *transactions.columns, probability
        )


def with_model_features(
    transactions: DataFrame, profiles: Habits, in_habits: bool = False
) -> DataFrame:
    """Add the model's feature columns, filling missing values with a neutral zero.

    Set ``in_habits`` for rows that were used to build ``profiles``. Each row's own label is then
    excluded from the merchant's fraud rate (leave-one-out) to prevent target leakage.
    """
    fraud_count = F.zeroifnull("merchant_frauds")
    label_count = F.zeroifnull("merchant_labelled")
    if in_habits:
        fraud_count = fraud_count - F.col("is_fraud")
        label_count = label_count - 1
    base_rate = (profiles.overall.frauds + 0.5) / (profiles.overall.labelled + 1)
    merchant_rate = (fraud_count + _RATE_PRIOR * base_rate) / (
        label_count + _RATE_PRIOR
    )
    features = profiles.describe(transactions).withColumns(
        {
            "size": F.col("size") - profiles.overall.mean_size,
            "night": risk.is_night(F.col("hour_of_day")),
            "weekend": risk.is_weekend(F.col("day_of_week")),
            "merchant_lift": F.log(merchant_rate / base_rate),
        }
    )
    return features.withColumns(
        {name: F.zeroifnull(name).cast("double") for name in INPUT_FEATURES}
    )


def train_and_backtest(
    transactions: DataFrame, output_path: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Fit on transactions before ``holdout_start`` and score the rest as a holdout set.

    Writes the model, the holdout scores and their ROC AUC to ``output_path``.
    """
    spark = transactions.sparkSession
    valid_transactions = filter_valid_timestamps(transactions)
    is_holdout = F.col("event_ts") >= F.lit(holdout_start)
    model = FraudModel.fit(valid_transactions.filter(~is_holdout))
    model.save(spark, f"{output_path}/model")

    output_columns = (
        "transaction_id",
        "user_id",
        "merchant_id",
        "amount",
        "timestamp",
        "is_fraud",
    )
    predictions = model.score(valid_transactions.filter(is_holdout)).select(
        *output_columns, "fraud_probability"
    )
    scores = write_table(predictions, f"{output_path}/scores").rows
    evaluation = area_under_roc(scores, "fraud_probability").first().asDict()
    files.write_json(spark, f"{output_path}/evaluation.json", evaluation)
    log.info("area under the ROC curve on the held-out payments: %s", evaluation["auc"])
    return scores
