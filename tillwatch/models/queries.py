"""Entry points that run the model jobs on the tables in a data directory.

Jobs that save a model accept an ``output`` path, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.files import new_output_path
from tillwatch.models import anomalies, forecast, fraud, live, risk_weights, segments
from tillwatch.plans import features
from tillwatch.sources.tables import EVENTS, HISTORY
from tillwatch.streaming.consumer import DEFAULT_TRIGGER, Consumer, Pace
from tillwatch.streaming.feed import read_ordered_events, read_unordered_stream


def fit_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights of the three risk score features to the fraud labels."""
    return risk_weights.fit_risk_weights(
        features.score_transactions(HISTORY.read(spark, data_dir))
    )


def fraud_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a fraud model on transactions before March 2023 and score the later ones."""
    output = output or new_output_path(spark, "classifier")
    return fraud.train_and_backtest(HISTORY.read(spark, data_dir), output)


def model_score_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Train and save a fraud model on historical data, then score the event stream."""
    consumer = Consumer.at(spark, output, pace)
    events = read_unordered_stream(consumer, EVENTS, data_dir)
    return live.write_model_scores(events, HISTORY.read(spark, data_dir), consumer)


def online_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Score the event stream and update the model online from the labels."""
    consumer = Consumer.at(spark, output, pace)
    events = read_ordered_events(consumer, data_dir)
    return live.learn_online(events, HISTORY.read(spark, data_dir), consumer)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by spending behaviour."""
    return segments.user_segments(HISTORY.read(spark, data_dir))


def category_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily transaction counts per category for the last two weeks of March 2023."""
    return forecast.forecast_category_volume(HISTORY.read(spark, data_dir))


def transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction."""
    return anomalies.score_transaction_anomalies(HISTORY.read(spark, data_dir))
