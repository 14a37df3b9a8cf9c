"""Tests that evaluate the models on held-out data or against a brute-force optimum."""

import json
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    append_parquet_file,
    at,
    make_event,
    make_dataframe,
    make_payment,
    collect_sorted_tuples,
)
from tests.comparing import run_sql
from tillwatch.functions import times
from tillwatch.models import anomalies, forecast, fraud, queries, risk_weights, segments
from tillwatch.plain_sql import load_statement
from tillwatch.sources.tables import EVENTS, HISTORY

SCORE_INPUTS = "spend_vs_avg double, merchant_fraud_rate double, time_risk_score double"


def to_pandas(df):
    return df.toArrow().to_pandas()


def auc(scores_pdf, score_col):
    labelled_pdf = scores_pdf.dropna(subset="is_fraud")
    fraud_count = labelled_pdf.is_fraud.sum()
    rank_sum = labelled_pdf[score_col].rank()[labelled_pdf.is_fraud == 1].sum()
    return (rank_sum - fraud_count * (fraud_count + 1) / 2) / (
        fraud_count * (len(labelled_pdf) - fraud_count)
    )


def test_fitted_risk_weights_minimize_log_loss(spark, data_dir):
    columns = "is_fraud, 1e0, spend_vs_avg, merchant_fraud_rate, time_risk_score"
    table = run_sql(
        f"SELECT {columns} FROM ({load_statement('fraud_features')})", data_dir
    )
    training_data = table.to_pandas().dropna().to_numpy()
    labels = training_data[:, 0]
    features = training_data[:, 1:]

    def compute_log_loss(weights):
        return np.mean(
            np.logaddexp(0, features @ weights) - labels * (features @ weights)
        )

    optimal_weights = np.zeros(4)
    for _ in range(100):
        probabilities = 1 / (1 + np.exp(-features @ optimal_weights))
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        optimal_weights -= 0.5 * np.linalg.solve(
            hessian, features.T @ (probabilities - labels)
        )

    train_rows, fraud_rows, *weights, log_loss = queries.fit_risk_weights(
        spark, data_dir
    ).first()
    assert (train_rows, fraud_rows) == (len(labels), labels.sum())
    assert log_loss == pytest.approx(compute_log_loss(np.array(weights)), rel=1e-9)
    assert log_loss == pytest.approx(compute_log_loss(optimal_weights), rel=1e-5)


def test_risk_weights_handle_separable_and_single_class_data(spark):
    def fit_weights(rows):
        train_df = make_dataframe(spark, f"is_fraud bigint, {SCORE_INPUTS}", rows)
        return risk_weights.fit_risk_weights(train_df).first()

    non_fraud_rows = [(0, 1.0, 0.1, 0.0), (0, 1.5, 0.1, 0.4)]
    assert fit_weights([*non_fraud_rows, (1, 1.6, 0.1, 0.4)]).log_loss < 0.001
    assert fit_weights([*non_fraud_rows, (1, None, 0.1, 0.4)]) == (
        2,
        0,
        None,
        None,
        None,
        None,
        None,
    )


def test_risk_weights_converge_with_extreme_spend_ratio(spark):
    def compute_total_loss(rows):
        train_df = make_dataframe(spark, f"is_fraud bigint, {SCORE_INPUTS}", rows)
        return risk_weights.fit_risk_weights(train_df).first().log_loss * len(rows)

    normal_rows = [
        (int(n % 10 < ratio), float(ratio), 0.02, 0.0)
        for ratio in (1, 5)
        for n in range(100)
    ]
    assert compute_total_loss([*normal_rows, (1, 1e8, 0.02, 0.0)]) == pytest.approx(
        compute_total_loss(normal_rows), rel=1e-4
    )


def test_classifier_auc_and_calibration_on_held_out_payments(spark, data_dir, tmp_path):
    scores_pdf = to_pandas(queries.fraud_classifier(spark, data_dir, str(tmp_path)))
    labelled_pdf = scores_pdf.dropna(subset="is_fraud")
    assert scores_pdf.fraud_probability.between(0, 1).all()
    assert auc(scores_pdf, "fraud_probability") > 0.8
    assert (
        0.7 < labelled_pdf.fraud_probability.mean() / labelled_pdf.is_fraud.mean() < 1.4
    )
    metrics = json.loads((tmp_path / "evaluation.json").read_text())
    assert metrics["auc"] == pytest.approx(
        auc(scores_pdf, "fraud_probability"), rel=1e-12
    )


def test_held_out_labels_do_not_leak_into_classifier(spark, odd_dir, tmp_path):
    history_df = HISTORY.read(spark, odd_dir)
    cutoff = at(5 * 86_400)
    is_held_out = times.parse_instant(F.col("timestamp")) >= F.lit(cutoff)
    relabelled_df = history_df.withColumn(
        "is_fraud", F.when(is_held_out, 1).otherwise(F.col("is_fraud"))
    )
    original_scores, relabelled_scores = (
        collect_sorted_tuples(
            fraud.train_and_backtest(df, f"{tmp_path}/{index}", cutoff),
            "fraud_probability",
        )
        for index, df in enumerate([history_df, relabelled_df])
    )
    assert len(original_scores) == history_df.where(is_held_out).count()
    assert np.allclose(original_scores, relabelled_scores, rtol=1e-6)


def test_saved_model_scores_valid_stream_events(spark, data_dir):
    scores_pdf = to_pandas(queries.model_score_stream(spark, data_dir))
    valid_events = run_sql(load_statement("valid_events"), data_dir)
    assert sorted(scores_pdf.seq) == sorted(valid_events["seq"].to_pylist())
    assert scores_pdf.fraud_probability.between(0, 1).all()
    assert auc(scores_pdf, "fraud_probability") > 0.72


def test_redelivered_event_gets_same_score_after_restart(spark, odd_rows, tmp_path):
    append_parquet_file(tmp_path, HISTORY, odd_rows[HISTORY])
    cold_start_event = make_event(
        1, 0, user_id=404, merchant_id=404, country=None, hour_of_day=None
    )
    append_parquet_file(tmp_path, EVENTS, [cold_start_event])
    queries.model_score_stream(spark, tmp_path, f"{tmp_path}/job")

    append_parquet_file(tmp_path, HISTORY, [make_payment(is_fraud=1)] * 100)
    append_parquet_file(
        tmp_path, EVENTS, [cold_start_event | {"seq": 2, "is_fraud": 1}]
    )
    scores_df = queries.model_score_stream(spark, tmp_path, f"{tmp_path}/job")
    (first_score,), (second_score,) = collect_sorted_tuples(
        scores_df, "fraud_probability"
    )
    assert 0 < first_score == second_score < 1


def test_online_model_adapts_to_concept_drift_across_restarts(spark, tmp_path):
    rng = random.Random(5)

    def sample_fields(night_fraud_rate):
        hour = rng.choice([3, 12])
        is_fraud = int(rng.random() < (night_fraud_rate if hour == 3 else 0.05))
        return {
            "hour_of_day": hour,
            "is_fraud": is_fraud,
            "merchant_id": rng.randrange(40),
        }

    append_parquet_file(
        tmp_path,
        HISTORY,
        [make_payment(**sample_fields(night_fraud_rate=0.05)) for _ in range(1_000)],
    )
    for seq_range in (range(1_500), range(1_500, 3_000)):
        append_parquet_file(
            tmp_path,
            EVENTS,
            [
                make_event(seq, seq, **sample_fields(night_fraud_rate=0.4))
                for seq in seq_range
            ],
        )
        scores = queries.online_fraud_model(spark, tmp_path, f"{tmp_path}/job")

    scores = to_pandas(scores).sort_values("seq")
    assert list(scores.labels_learnt) == [seq // 300 * 300 for seq in range(3_000)]
    head_pdf, tail_pdf = scores[:300], scores[-600:]
    assert np.allclose(head_pdf.fraud_probability, head_pdf.frozen_probability)
    squared_errors = (
        tail_pdf[["fraud_probability", "frozen_probability"]].sub(
            tail_pdf.is_fraud, axis=0
        )
        ** 2
    )
    assert (
        squared_errors.fraud_probability.mean()
        < 0.85 * squared_errors.frozen_probability.mean()
    )


def test_online_model_scores_match_for_one_and_four_batches(spark, tmp_path):
    rng = random.Random(6)

    def sample_fields(night_fraud_rate):
        hour = rng.choice([3, 12])
        is_fraud = int(rng.random() < (night_fraud_rate if hour == 3 else 0.02))
        return {
            "hour_of_day": hour,
            "is_fraud": is_fraud,
            "merchant_id": rng.randrange(40),
        }

    append_parquet_file(
        tmp_path,
        HISTORY,
        [make_payment(**sample_fields(night_fraud_rate=0.02)) for _ in range(1_000)],
    )
    events = [
        make_event(seq, seq * 0.4, **sample_fields(night_fraud_rate=0.6))
        for seq in range(6_000)
    ]
    for start in range(0, 6_000, 1_500):
        append_parquet_file(tmp_path, EVENTS, events[start : start + 1_500])
        incremental_df = queries.online_fraud_model(spark, tmp_path, f"{tmp_path}/job")
    single_batch_df = queries.online_fraud_model(spark, tmp_path)

    scores = np.array(
        collect_sorted_tuples(single_batch_df, "seq", "fraud_probability")
    )
    assert np.allclose(
        scores,
        collect_sorted_tuples(incremental_df, "seq", "fraud_probability"),
        rtol=1e-6,
    )
    recent_night_seqs = [row["seq"] for row in events[-750:] if row["hour_of_day"] == 3]
    assert scores[recent_night_seqs, 1].mean() == pytest.approx(0.6, abs=0.1)


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, data_dir):
    users_pdf = to_pandas(queries.user_segments(spark, data_dir))
    features_pdf = users_pdf.drop(columns=["user_id", "segment"]).assign(
        txn_count=np.log(users_pdf.txn_count)
    )
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std()
    centroids = scaled_pdf.groupby(users_pdf.segment).mean()
    squared_distances = (
        (scaled_pdf.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() > 0.97
    squared_errors = squared_distances[np.arange(len(users_pdf)), users_pdf.segment]
    assert squared_errors.sum() < 0.55 * (scaled_pdf**2).to_numpy().sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, kinds):
    rows = [
        make_payment(user_id=user_id, amount=1.0 + user_id % kinds)
        for user_id in range(6)
    ]
    users_df = segments.user_segments(make_dataframe(spark, HISTORY, rows))
    assert len(set(collect_sorted_tuples(users_df, "segment"))) == kinds
    assert (
        len(set(collect_sorted_tuples(users_df, "segment", "avg_amount_log"))) == kinds
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    history_pdf = run_sql(load_statement("timed_history"), data_dir).to_pandas()
    daily_counts = history_pdf.groupby(["category", "txn_date"]).size()
    rows = queries.category_volume_forecast(spark, data_dir).collect()

    def get_baseline_date(day):
        return day - timedelta(weeks=1 + (day - forecast.FORECAST_START).days // 7)

    baseline = pd.Series(
        daily_counts.get((r.category, get_baseline_date(r.txn_date)), 0) for r in rows
    )
    actual, predicted = (
        pd.Series(r[column] for r in rows)
        for column in ("actual_count", "forecast_count")
    )
    assert list(actual) == [
        daily_counts.get((row.category, row.txn_date), 0) for row in rows
    ]
    assert len(rows) == 140
    assert (predicted - actual).abs().sum() < 0.9 * (baseline - actual).abs().sum()


def test_forecast_ignores_future_data_spike_and_isolated_old_payment(spark):
    start = date(2024, 3, 1)
    volumes = {start + timedelta(day): 20 if day < 0 else 300 for day in range(-56, 3)}
    volumes[start - timedelta(30)] = 2_000
    volumes[start - timedelta(170)] = 1
    rows = [
        make_payment(timestamp=f"{day} 12:00:00")
        for day, n in volumes.items()
        for _ in range(n)
    ]
    forecast_df = forecast.forecast_category_volume(
        make_dataframe(spark, HISTORY, rows), start
    )
    for category, predicted in collect_sorted_tuples(
        forecast_df, "category", "forecast_count"
    ):
        assert predicted == pytest.approx(20 if category == "grocery" else 0, rel=0.2)


def test_forecast_uses_full_year_of_history(spark):
    start = date(2024, 3, 1)

    def forecast_next_day(early_volume):
        volumes = {
            start + timedelta(d): early_volume if d < -200 else 9
            for d in range(-365, 0)
        }
        rows = [
            make_payment(timestamp=f"{d} 12:00:00")
            for d, n in volumes.items()
            for _ in range(n)
        ]
        forecast_df = forecast.forecast_category_volume(
            make_dataframe(spark, HISTORY, rows), start, 1
        )
        return dict(collect_sorted_tuples(forecast_df, "category", "forecast_count"))[
            "grocery"
        ]

    assert forecast_next_day(early_volume=9) == pytest.approx(9)
    assert forecast_next_day(early_volume=2) > 9.5


def test_injected_anomalies_score_highest_and_report_main_aspect(spark):
    rng = random.Random(2)
    normal_rows = [
        make_payment(user_id=n % 20, amount=rng.uniform(8, 12)) for n in range(600)
    ]
    normal_rows.append(make_payment(amount=None, country=None))
    anomalous_rows = [
        make_payment(transaction_id="a", country="JP"),
        make_payment(transaction_id="b", hour_of_day=3),
        make_payment(transaction_id="c", amount=40_000.0),
    ]
    scores_df = anomalies.score_transaction_anomalies(
        make_dataframe(spark, HISTORY, normal_rows + anomalous_rows)
    )
    top_scores_df = scores_df.orderBy(F.desc("anomaly_score")).limit(3)
    aspect_by_id = dict(
        collect_sorted_tuples(top_scores_df, "transaction_id", "main_aspect")
    )
    assert (aspect_by_id["a"], aspect_by_id["b"], aspect_by_id["c"][:6]) == (
        "country_for_user",
        "hour",
        "amount",
    )


def test_unsupervised_anomaly_scores_predict_fraud(spark, data_dir):
    scores_pdf = to_pandas(queries.transaction_anomalies(spark, data_dir))
    assert len(scores_pdf) == HISTORY.read(spark, data_dir).count()
    assert (scores_pdf.anomaly_score >= 0).all()
    assert auc(scores_pdf, "anomaly_score") > 0.7


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (queries.fit_risk_weights, 1),
        (queries.fraud_classifier, 0),
        (queries.online_fraud_model, 0),
        (queries.user_segments, 0),
        (queries.category_volume_forecast, 140),
        (queries.transaction_anomalies, 0),
    ],
)
def test_models_handle_empty_tables(spark, empty_dir, job, rows):
    assert len(job(spark, empty_dir).collect()) == rows
