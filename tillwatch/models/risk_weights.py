"""Fit the weights of the three risk score features to the fraud labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import risk
from tillwatch.models import logistic
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import filter_not_null

_INPUT_FEATURES = ("spend_vs_avg", "merchant_fraud_rate", "time_risk_score")
_FIT_RESULT_COLUMNS = (
    "intercept",
    "spend_weight",
    "merchant_weight",
    "time_weight",
    "log_loss",
)


def fit_risk_weights(scored: DataFrame) -> DataFrame:
    """Fit an unregularised logistic regression and return its weights and mean loss as one row.

    The weights and loss are null unless both classes are present.
    """
    training = stage(
        filter_not_null(scored, "is_fraud", *_INPUT_FEATURES).select(
            "is_fraud", *_INPUT_FEATURES
        )
    )
    counts = stage(
        training.rows.agg(
            F.count("*").alias("train_rows"), risk.fraud_count().alias("fraud_rows")
        )
    ).rows
    fit_results = [None] * len(_FIT_RESULT_COLUMNS)
    if 0 < counts.first().fraud_rows < training.row_count:
        weights, stats = logistic.fit(training, _INPUT_FEATURES)
        fit_results = [*weights.tolist(), stats.loss / stats.labels]
    return counts.withColumns(
        {
            name: F.lit(value).cast("double")
            for name, value in zip(_FIT_RESULT_COLUMNS, fit_results, strict=True)
        }
    )
