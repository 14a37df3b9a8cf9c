"""Streaming fraud scoring, with either a static model or online learning."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import files
from tillwatch.functions import times
from tillwatch.models import logistic
from tillwatch.models.fraud import (
    INPUT_FEATURES,
    L2_PENALTY,
    Belief,
    FraudModel,
    with_model_features,
)
from tillwatch.models.logistic import LogLoss
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.validity import filter_valid_records
from tillwatch.sources.sinks import write_table
from tillwatch.streaming.consumer import Consumer

_SCORE_SCHEMA = (
    "seq bigint, transaction_id string, is_fraud bigint, fraud_probability double"
)
_ONLINE_SCORE_SCHEMA = f"{_SCORE_SCHEMA}, frozen_probability double, arrival_ts timestamp, labels_learnt bigint"
# The loss is nearly quadratic over a step this small, so no line search is needed.
_MAX_SAFE_STEP = 0.25


def write_model_scores(
    events: DataFrame, history: DataFrame, consumer: Consumer
) -> DataFrame:
    """Score each valid event with the job's saved model and append it to the scores table."""
    model = FraudModel.load_or_fit(history, f"{consumer.folder}/model")
    scores = consumer.table("scores", _SCORE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        scores.write(batch_id, model.score(batch))

    consumer.run(
        consumer.each_batch(_select_model_columns(events), "scores", process_batch)
    )
    return scores.read_all()


def learn_online(
    events: DataFrame,
    history: DataFrame,
    consumer: Consumer,
    update_interval_s: int = 300,
    decay_horizon: int = 50_000,
) -> DataFrame:
    """Score each valid event, then train on its label. Weights persist across restarts.

    Weights are initialised from the model fitted on ``history`` and updated after each arrival-time
    period and each micro-batch, so an event's label never leaks into its own score.
    ``frozen_probability`` is the initial model's prediction, included as a baseline.
    """
    spark = consumer.spark
    model = FraudModel.load_or_fit(history, f"{consumer.folder}/model")
    scores = consumer.table("scores", _ONLINE_SCORE_SCHEMA)
    log_loss = LogLoss(INPUT_FEATURES)
    # Cap the effective sample size of the history at ``decay_horizon`` events.
    prior_scale = decay_horizon / max(decay_horizon, model.belief.labels_learnt)
    initial_prior = Belief(
        model.belief.weights, model.belief.precision * prior_scale, labels_learnt=0
    )

    def get_state_path(batch_id: int) -> str:
        return f"{consumer.folder}/beliefs/{batch_id}.json"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        period_col = times.period_index(F.col("arrival_ts"), update_interval_s).alias(
            "period"
        )
        passthrough_cols = ("seq", "transaction_id", "is_fraud", "arrival_ts")
        features = with_model_features(batch, model.habits).select(
            *passthrough_cols, *INPUT_FEATURES, period_col
        )
        # Partition by period so that each update scans only its own labels.
        rebalanced = features.hint("rebalance", "period")
        temp_path = files.new_output_path(spark, "batch")
        staged = write_table(rebalanced, temp_path, partition_by=["period"])
        periods = sorted(
            row.period for row in staged.rows.select("period").distinct().collect()
        )

        states = [
            (
                Belief.load(spark, get_state_path(batch_id - 1))
                if batch_id
                else initial_prior
            )
        ]
        for period in periods:
            period_df = staged.rows.filter(F.col("period") == period)
            states.append(
                _update_posterior(states[-1], log_loss, period_df, decay_horizon)
            )

        scored = _score_by_period(
            staged.rows, dict(zip(periods, states[:-1], strict=True))
        )
        scores.write(
            batch_id,
            scored.withColumn("frozen_probability", initial_prior.probability()),
        )
        states[-1].save(spark, get_state_path(batch_id))
        files.remove(spark, temp_path)

    consumer.run(
        consumer.each_batch(_select_model_columns(events), "scores", process_batch)
    )
    return scores.read_all()


def _select_model_columns(events: DataFrame) -> DataFrame:
    unused_cols = (
        "run_id",
        "merchant_name",
        "category",
        "currency",
        "timestamp",
        "event_ts",
    )
    return filter_valid_records(events).drop(*unused_cols)


def _update_posterior(
    prior: Belief, log_loss: LogLoss, df: DataFrame, decay_horizon: int
) -> Belief:
    """Update ``prior`` with new rows, decaying its precision over ``decay_horizon`` new labels."""
    prior_precision = prior.precision + L2_PENALTY * np.eye(len(prior.weights))
    for weights, stats, step, _ in logistic.descend(
        log_loss, df, prior.weights, prior_precision
    ):
        if np.abs(step).max() <= _MAX_SAFE_STEP:
            weights = weights + step
            break
    precision = (
        prior.precision * math.exp(-stats.labels / decay_horizon) + stats.curvature
    )
    return Belief(weights, precision, prior.labels_learnt + stats.labels)


def _score_by_period(df: DataFrame, priors: dict[int, Belief]) -> DataFrame:
    """Score each row with the model weights as of the start of its period."""
    lookup_data = {
        "period": pa.array(list(priors), pa.int64()),
        "weights": pa.array(
            [prior.weights for prior in priors.values()], pa.list_(pa.float64())
        ),
        "labels_learnt": pa.array(
            [prior.labels_learnt for prior in priors.values()], pa.int64()
        ),
    }
    with_weights = lookup_join(
        df, df.sparkSession.createDataFrame(pa.table(lookup_data)), ["period"]
    )
    logit = logistic.log_odds(F.col("weights"), INPUT_FEATURES)
    return with_weights.withColumn("fraud_probability", logistic.probability(logit))
