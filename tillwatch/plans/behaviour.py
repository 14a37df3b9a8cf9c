"""User and merchant behaviour over time, as of each payment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import risk, times
from tillwatch.functions.risk import STANDARD_RULES, RiskRules
from tillwatch.operators.running import (
    running_count_if,
    running_max,
    running,
    running_sum,
)
from tillwatch.operators.validity import filter_valid_timestamps, filter_not_null


def point_in_time_features(
    transactions: DataFrame, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Compute each payment's features and risk score from strictly earlier payments, for backtests."""
    passthrough_columns = ("transaction_id", "user_id", "merchant_id", "amount")
    amount, label = F.col("amount"), F.col("is_fraud")
    txn_count = running_count_if(F.col("transaction_id").isNotNull())
    time_risk = risk.time_risk_score(F.col("hour_of_day"), F.col("day_of_week"), rules)
    payments = filter_valid_timestamps(transactions).select(
        *passthrough_columns,
        label,
        F.unix_micros("event_ts").alias("at"),
        time_risk.alias("time_risk_score"),
    )

    merchant_measures = {
        "merchant_txn_count": txn_count,
        "frauds": running_sum(label),
        "labelled": running_count_if(label.isNotNull()),
    }
    payments = (
        running(payments, ["merchant_id"], ["at"], merchant_measures, earlier_only=True)
        .withColumn("merchant_fraud_rate", F.try_divide("frauds", "labelled"))
        .drop("is_fraud", "frauds", "labelled")
    )
    user_measures = {
        "user_txn_count": txn_count,
        "spend": running_sum(amount),
        "priced": running_count_if(amount.isNotNull()),
        "user_max_spend": running_max(amount),
    }
    return (
        running(payments, ["user_id"], ["at"], user_measures, earlier_only=True)
        .withColumn("user_avg_spend", F.try_divide("spend", "priced"))
        .withColumn(
            "spend_vs_avg", risk.spend_vs_avg(amount, F.col("user_avg_spend"), rules)
        )
        .select(
            *passthrough_columns,
            F.timestamp_micros("at").alias("event_ts"),
            "user_txn_count",
            "user_avg_spend",
            "user_max_spend",
            "merchant_txn_count",
            "merchant_fraud_rate",
            risk.fraud_risk_score(rules).alias("fraud_risk_score"),
        )
    )


def double_charges(transactions: DataFrame, max_gap_s: int = 60) -> DataFrame:
    """Find repeats of a user, merchant, currency and amount within ``max_gap_s``, under another ID."""
    charge_key = ("user_id", "merchant_id", "currency", "amount")
    charges = (
        filter_valid_timestamps(
            filter_not_null(transactions, "transaction_id", *charge_key).filter(
                F.col("amount") > 0
            )
        ).select("transaction_id", *charge_key, "event_ts")
        # Tiebreaker only. No need to deduplicate: a duplicate follows its own ID and is filtered out.
        .withColumn("copy", F.monotonically_increasing_id())
    )
    measures = {"previous": running_max(F.struct("event_ts", "transaction_id"))}
    order = ["event_ts", "transaction_id", "copy"]
    return (
        running(charges, charge_key, order, measures, earlier_only=True)
        .select(
            "transaction_id",
            *charge_key,
            "event_ts",
            F.col("previous.transaction_id").alias("previous_id"),
            times.seconds_between(F.col("previous.event_ts"), F.col("event_ts")).alias(
                "gap_s"
            ),
        )
        .filter(
            (F.col("previous_id") != F.col("transaction_id"))
            & (F.col("gap_s") <= max_gap_s)
        )
    )


def merchant_fraud_trend(transactions: DataFrame) -> DataFrame:
    """Compare the trailing 7-day fraud rate with that of all earlier days, per merchant and day."""
    daily_counts = (
        filter_valid_timestamps(
            filter_not_null(transactions, "merchant_id", "is_fraud")
        )
        .groupBy("merchant_id", times.utc_date(F.col("event_ts")).alias("txn_date"))
        .agg(F.count("*").alias("txn_count"), risk.fraud_count().alias("fraud_count"))
    )
    # Skew is not a concern here, since each merchant has at most one row per day.
    merchant_window = Window.partitionBy("merchant_id").orderBy(F.unix_date("txn_date"))

    def compute_fraud_rate(start_offset: int, end_offset: int) -> Column:
        frame = merchant_window.rangeBetween(start_offset, end_offset)
        return F.sum("fraud_count").over(frame) / F.sum("txn_count").over(frame)

    rates = {
        "fraud_rate_7d": compute_fraud_rate(-6, Window.currentRow),
        "earlier_fraud_rate": compute_fraud_rate(Window.unboundedPreceding, -7),
    }
    return daily_counts.withColumns(rates).withColumn(
        "rate_ratio", F.try_divide(*rates)
    )
