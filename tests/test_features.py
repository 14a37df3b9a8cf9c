"""Tests for the feature job and its data quality checks, using hand-calculated expected values."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    append_parquet_file,
    make_dataframe,
    iso_timestamp,
    make_payment,
    collect_sorted_tuples,
)
from tillwatch import settings
from tillwatch.functions.risk import STANDARD_RULES
from tillwatch.plans import features, quality
from tillwatch.sources.tables import HISTORY

INPUTS = ("user_id", "merchant_id", "amount", "is_fraud", "hour_of_day", "day_of_week")
OUTPUTS = (
    "amount_bin",
    "amount_log",
    "spend_vs_avg",
    "is_weekend",
    "is_night",
    "fraud_risk_score",
)
WORKED_EXAMPLE = {
    (1, 10, 9.99, 0, 6, 4): ("micro", 2.396986, 0.249785, 0, 1, 0.294936),
    (1, 10, 10.00, 1, 7, 5): ("small", 2.397895, 0.250035, 1, 0, 0.235011),
    (1, 20, 99.99, 0, 21, 6): ("small", 4.615022, 2.500104, 1, 0, 0.810031),
    (2, 20, 100.00, 0, 22, 5): ("medium", 4.615121, 0.142858, 1, 1, 0.222857),
    (2, 10, 999.99, 0, 23, 0): ("medium", 6.908745, 1.428562, 0, 1, 0.648569),
    (2, 10, 1000.00, 0, 0, 3): ("large", 6.908755, 1.428576, 0, 1, 0.648573),
    (3, 30, 50000.00, 1, 12, 2): ("large", 10.819798, 1.000000, 0, 0, 0.700000),
    (4, 20, 0.01, 0, 12, 1): ("micro", 0.009950, 0.909091, 0, 0, 0.272727),
}


def test_features_match_worked_example(spark):
    rows = [
        make_payment(**dict(zip(INPUTS, values, strict=True)))
        for values in WORKED_EXAMPLE
    ]
    actual = collect_sorted_tuples(
        features.add_features(make_dataframe(spark, HISTORY, rows)), *INPUTS, *OUTPUTS
    )
    expected = sorted(inputs + outputs for inputs, outputs in WORKED_EXAMPLE.items())
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]


def test_features_handle_nulls_and_division_by_zero(spark):
    rows = [
        make_payment(user_id=None, amount=None),
        make_payment(user_id=None, amount=4.0, transaction_id=None, hour_of_day=None),
        make_payment(user_id=0, amount=-0.001),
    ]
    features_df = features.add_features(make_dataframe(spark, HISTORY, rows))
    columns = (
        "amount",
        "amount_bin",
        "user_txn_count",
        "user_avg_spend",
        "fraud_risk_score",
    )
    assert collect_sorted_tuples(features_df, *columns) == [
        (None, "large", 1, 4.0, None),
        (-0.001, "micro", 1, -0.001, None),
        (4.0, "micro", 1, 4.0, None),
    ]


def test_thresholds_and_weights_are_configurable(spark):
    rules = replace(
        STANDARD_RULES, first_night_hour=12, spend_weight=0.0, time_weight=1.0
    )
    features_df = features.add_features(
        make_dataframe(spark, HISTORY, [make_payment(hour_of_day=12)]), rules
    )
    assert collect_sorted_tuples(features_df, "is_night", "fraud_risk_score") == [
        (1, 0.4)
    ]


def test_plan_avoids_shuffle_and_pushes_down_filters(spark, data_dir, capsys):
    features_df = features.add_features(HISTORY.read(spark, data_dir))
    features_df.filter(F.col("country") == "JP").select("fraud_risk_score").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(country,JP)" in plan
    assert not any(
        token in plan for token in ("hashpartitioning", "Python", "merchant_name")
    )


def test_job_overwrites_output_and_respects_partition_count(spark, odd_dir, tmp_path):
    input_path = HISTORY.path(odd_dir)
    features.run_feature_job(spark, input_path, str(tmp_path), partitions=5)
    output = features.run_feature_job(spark, input_path, str(tmp_path), partitions=2)
    assert len(output.data_files()) == 2
    assert (
        output.row_count == output.rows.count() == HISTORY.read(spark, odd_dir).count()
    )


def test_job_rejects_output_directory_containing_input(spark, tmp_path):
    append_parquet_file(tmp_path, HISTORY, [make_payment()])
    with pytest.raises(ValueError, match="input"):
        features.run_feature_job(spark, HISTORY.path(tmp_path), str(tmp_path))
    assert HISTORY.read(spark, tmp_path).count() == 1


def test_write_partitions_by_date_and_keeps_null_dates(spark, tmp_path):
    rows = [
        make_payment(timestamp=iso_timestamp(0)),
        make_payment(timestamp=iso_timestamp(86_400)),
        make_payment(timestamp=None),
    ]
    features_df = features.add_features(make_dataframe(spark, HISTORY, rows))
    output = features.write_by_date(features_df, str(tmp_path))
    assert len(list(tmp_path.glob("txn_date=*"))) == output.row_count == 3
    partition_df = spark.read.parquet(f"{tmp_path}/txn_date=2024-01-02")
    assert (
        len(partition_df.columns),
        collect_sorted_tuples(partition_df, "user_txn_count"),
    ) == (26, [(3,)])


def test_validation_reports_failed_rules_and_excludes_invalid_rows(spark, tmp_path):
    rows = [
        make_payment(category=None),
        make_payment(amount=6e4, timestamp="soon"),
        make_payment(amount=None),
    ]
    result = quality.run_validated_feature_job(
        make_dataframe(spark, HISTORY, rows), str(tmp_path)
    )
    assert (result.features.row_count, result.quarantine.row_count) == (1, 2)
    assert collect_sorted_tuples(
        result.features.rows, "user_total_spend", "user_txn_count"
    ) == [(10.0, 1)]
    assert collect_sorted_tuples(result.quarantine.rows, "broken_rules") == [
        (["amount.in_range", "timestamp.well_formed"],),
        (["amount.not_null"],),
    ]


def test_validation_rejects_schema_mismatch(spark, tmp_path):
    invalid_df = (
        make_dataframe(spark, HISTORY, [make_payment()])
        .drop("country")
        .withColumn("amount", F.lit("10"))
    )
    with pytest.raises(
        ValueError, match="amount should be double but is string; country"
    ):
        quality.run_validated_feature_job(invalid_df, str(tmp_path))


def test_job_repartitions_single_input_file_evenly(spark, tmp_path):
    append_parquet_file(
        tmp_path, HISTORY, [make_payment(user_id=user_id) for user_id in range(30)]
    )
    with settings.overridden(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        output = features.run_feature_job(
            spark, HISTORY.path(tmp_path), f"{tmp_path}/out", 3
        )
    assert [spark.read.parquet(path).count() for path in output.data_files()] == [
        10
    ] * 3
