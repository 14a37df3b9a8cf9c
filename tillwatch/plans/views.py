"""Narrow views that each expose a single feature or streaming metric.

Each view reads only the columns it needs and persists nothing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions import risk, times
from tillwatch.operators import windows
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.validity import filter_valid_records
from tillwatch.plans import features
from tillwatch.plans.profiles import compute_merchant_stats, compute_user_stats
from tillwatch.sources.tables import EVENTS, HISTORY


def _row_view(history: DataFrame, feature: Column, *input_columns: str) -> DataFrame:
    return history.select("transaction_id", *input_columns, feature)


def _user_view(history: DataFrame, metric: str) -> DataFrame:
    user_stats = compute_user_stats(history).select("user_id", metric)
    return lookup_join(
        history.select("transaction_id", "user_id", "amount"), user_stats, ["user_id"]
    )


def _merchant_view(history: DataFrame, metric: str) -> DataFrame:
    merchant_stats = compute_merchant_stats(history).select("merchant_id", metric)
    return lookup_join(
        history.select("transaction_id", "merchant_id"), merchant_stats, ["merchant_id"]
    )


def _arrival_window() -> Column:
    return windows.time_window("arrival_ts", windows.WINDOW_S)


def amount_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ln(1 + amount) for each payment."""
    feature = risk.amount_log(F.col("amount")).alias("amount_log")
    return _row_view(HISTORY.read(spark, data_dir), feature, "amount")


def amount_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each payment's amount as micro, small, medium or large."""
    feature = risk.amount_bin(F.col("amount")).alias("amount_bin")
    return _row_view(HISTORY.read(spark, data_dir), feature, "amount")


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments made on a Saturday or Sunday."""
    feature = risk.is_weekend(F.col("day_of_week")).alias("is_weekend")
    return _row_view(HISTORY.read(spark, data_dir), feature, "day_of_week")


def is_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments made at night (hours 22 to 6)."""
    feature = risk.is_night(F.col("hour_of_day")).alias("is_night")
    return _row_view(HISTORY.read(spark, data_dir), feature, "hour_of_day")


def time_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's time risk score, based on its hour and day of week."""
    input_columns = ("hour_of_day", "day_of_week")
    feature = risk.time_risk_score(*map(F.col, input_columns)).alias("time_risk_score")
    return _row_view(HISTORY.read(spark, data_dir), feature, *input_columns)


def user_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its user's total spend."""
    return _user_view(HISTORY.read(spark, data_dir), "user_total_spend")


def user_avg_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its user's mean spend."""
    return _user_view(HISTORY.read(spark, data_dir), "user_avg_spend")


def user_txn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its user's payment count."""
    return _user_view(HISTORY.read(spark, data_dir), "user_txn_count")


def user_max_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its user's maximum payment amount."""
    return _user_view(HISTORY.read(spark, data_dir), "user_max_spend")


def spend_vs_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each payment's amount to its user's mean spend."""
    ratio = risk.spend_vs_avg(F.col("amount"), F.col("user_avg_spend"))
    return user_avg_spend(spark, data_dir).withColumn("spend_vs_avg", ratio)


def merchant_txn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its merchant's payment count."""
    return _merchant_view(HISTORY.read(spark, data_dir), "merchant_txn_count")


def merchant_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its merchant's mean amount."""
    return _merchant_view(HISTORY.read(spark, data_dir), "merchant_avg_amount")


def merchant_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its merchant's fraud rate."""
    return _merchant_view(HISTORY.read(spark, data_dir), "merchant_fraud_rate")


def fraud_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's risk score with its three input features."""
    input_columns = ("spend_vs_avg", "merchant_fraud_rate", "time_risk_score")
    scored = features.score_transactions(HISTORY.read(spark, data_dir))
    return scored.select("transaction_id", *input_columns, "fraud_risk_score")


def event_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's arrival latency in milliseconds."""
    latency = times.millis_between(F.col("event_ts"), F.col("arrival_ts")).alias(
        "latency_ms"
    )
    return filter_valid_records(EVENTS.read(spark, data_dir)).select(
        "seq", "event_ts", "arrival_ts", latency
    )


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid event to a ten-second tumbling window by arrival time."""
    events = filter_valid_records(EVENTS.read(spark, data_dir)).select(
        "seq", "arrival_ts", _arrival_window()
    )
    return events.select("seq", "arrival_ts", *windows.window_bounds())


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total amount and fraud count per arrival window, including the last."""
    return windows.window_totals(
        filter_valid_records(EVENTS.read(spark, data_dir)), _arrival_window()
    )


def window_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and the total, mean and maximum amount per arrival window and category."""
    return windows.category_stats(
        filter_valid_records(EVENTS.read(spark, data_dir)), _arrival_window()
    )


def running_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative count of valid events at the end of each arrival window."""
    counts = window_totals(spark, data_dir).select("window_start", "total_txns")
    return windows.with_total_processed(counts, "total_txns")
