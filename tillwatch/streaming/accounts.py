"""Streaming aggregates, risk scores and alerts per user and merchant."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import risk, times
from tillwatch.functions.money import PARTS_SCHEMA, Parts, to_decimal
from tillwatch.functions.risk import STANDARD_RULES, RiskRules
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.ranking import ARRIVAL_ORDER
from tillwatch.operators.running import running, running_sum
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import filter_valid_records, filter_not_null
from tillwatch.operators.windows import time_window
from tillwatch.plans.features import Baseline
from tillwatch.plans.profiles import USER_FEATURES
from tillwatch.sources.versions import UpsertTable
from tillwatch.streaming.consumer import Consumer, with_arrival_watermark

_SCORE_SCHEMA = (
    "seq bigint, user_id bigint, merchant_id bigint, amount double, user_avg_spend double, "
    "merchant_fraud_rate double, spend_vs_avg double, time_risk_score double, "
    "fraud_risk_score double"
)
_PROFILE_SCHEMA = (
    "user_id bigint, user_total_spend double, user_avg_spend double, user_txn_count bigint, "
    "user_max_spend double, priced_count bigint"
)
_SPEND_SCHEMA = f"user_id bigint, payments bigint, {PARTS_SCHEMA}"
_SPEND_ALERT_SCHEMA = (
    "seq bigint, user_id bigint, amount double, prior_count bigint, prior_avg double, "
    "spend_vs_avg double"
)
_MERCHANT_ALERT_SCHEMA = (
    "window_start timestamp, merchant_id bigint, labelled_count bigint, fraud_count bigint, "
    "window_fraud_rate double, merchant_fraud_rate double, alert boolean"
)


def write_risk_scores(
    events: DataFrame,
    history: DataFrame,
    consumer: Consumer,
    rules: RiskRules = STANDARD_RULES,
) -> DataFrame:
    """Score each valid event against the historical baseline and append it to the scores table."""
    baseline = Baseline.for_scoring(history)
    scores = consumer.table("scores", _SCORE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores.write(batch_id, baseline.apply(batch_df, rules))

    input_cols = (
        "seq",
        "user_id",
        "merchant_id",
        "amount",
        "hour_of_day",
        "day_of_week",
    )
    consumer.run(
        consumer.each_batch(
            filter_valid_records(events).select(*input_cols), "scores", process_batch
        )
    )
    return scores.read_all()


def update_user_profiles(
    events: DataFrame, history: DataFrame, consumer: Consumer
) -> DataFrame:
    """Seed user profiles from the history, then upsert them from each batch of valid events."""
    profiles = UpsertTable(consumer.table("profiles", _PROFILE_SCHEMA), "user_id")
    profiles.upsert(0, _merge_profiles(_payments_to_profiles(history)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        batch_profiles = stage(_merge_profiles(batch_df))
        existing_df = profiles.rows_of(batch_profiles, before=version)
        profiles.upsert(
            version, _merge_profiles(existing_df.unionByName(batch_profiles.rows))
        )

    consumer.run(
        consumer.each_batch(
            _payments_to_profiles(filter_valid_records(events)),
            "profiles",
            process_batch,
        )
    )
    return profiles.read().select("user_id", *USER_FEATURES)


def _payments_to_profiles(payments: DataFrame) -> DataFrame:
    """Map each payment to a partial profile that ``_merge_profiles`` can aggregate."""
    return payments.select(
        "user_id",
        F.col("amount").alias("user_total_spend"),
        F.col("transaction_id").isNotNull().cast("long").alias("user_txn_count"),
        F.col("amount").alias("user_max_spend"),
        F.col("amount").isNotNull().cast("long").alias("priced_count"),
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("user_id").agg(
        F.sum("user_total_spend").alias("user_total_spend"),
        F.try_divide(F.sum("user_total_spend"), F.sum("priced_count")).alias(
            "user_avg_spend"
        ),
        F.sum("user_txn_count").alias("user_txn_count"),
        F.max("user_max_spend").alias("user_max_spend"),
        F.sum("priced_count").alias("priced_count"),
    )


def write_spend_alerts(
    events: DataFrame, consumer: Consumer, factor: int = 5, min_payments: int = 5
) -> DataFrame:
    """Append alerts for payments above ``factor`` times the user's prior mean in the stream.

    Running totals are persisted in a table and extended with a parallel running sum, so a hot
    user key is not processed by a single task.
    """
    spend_table = UpsertTable(consumer.table("running_spend", _SPEND_SCHEMA), "user_id")
    alerts = consumer.table("alerts", _SPEND_ALERT_SCHEMA)
    measures = {"payments": F.lit(1), **Parts.of(F.col("amount")).named()}
    running_sums = {name: running_sum(F.col(name)) for name in measures}
    min_sort_key = {"arrival_ts": times.min_timestamp(), "seq": F.lit(0)}

    def sum_by_user(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        payments = batch_df.withColumns(measures)
        batch_totals = stage(sum_by_user(payments))
        prior_totals = stage(spend_table.rows_of(batch_totals, before=batch_id)).rows
        # Seed each user's running sum with one row that has their prior totals and a null amount.
        seeded_df = payments.unionByName(
            prior_totals.withColumns(min_sort_key), allowMissingColumns=True
        )
        running_df = running(
            seeded_df, ["user_id"], ARRIVAL_ORDER, running_sums, earlier_only=True
        )
        alerts.write(batch_id, _detect_spend_alerts(running_df, factor, min_payments))
        spend_table.upsert(
            batch_id, sum_by_user(prior_totals.unionByName(batch_totals.rows))
        )

    valid_df = filter_valid_records(filter_not_null(events, "user_id")).select(
        *ARRIVAL_ORDER, "user_id", "amount"
    )
    consumer.run(consumer.each_batch(valid_df, "alerts", process_batch))
    return alerts.read_all()


def _detect_spend_alerts(
    payments: DataFrame, factor: int, min_payments: int
) -> DataFrame:
    """Return payments that trigger an alert, given each row's prior payment count and sum."""
    amount = F.col("amount")
    count = F.col("payments")
    spend = Parts.in_columns()
    # Pre-filter with doubles so the slow decimal comparison runs on very few rows.
    may_exceed = amount * count >= factor * spend.approximate()
    candidates = stage(payments.filter((count >= min_payments) & may_exceed)).rows

    offset = F.lit(Decimal(str(STANDARD_RULES.spend_offset)))
    # Null for amounts that don't fit in a decimal; those fall back to the pre-filter result.
    exceeds = to_decimal(amount) > factor * (spend.exact() / count + offset)
    return (
        candidates.withColumns({"prior_count": count, "prior_avg": spend.mean(count)})
        .withColumn("spend_vs_avg", risk.spend_vs_avg(amount, F.col("prior_avg")))
        .filter(F.coalesce(exceeds, F.lit(True)) & (F.col("prior_avg") > 0))
    )


def write_merchant_alerts(
    events: DataFrame,
    history: DataFrame,
    consumer: Consumer,
    size_s: int = 300,
    factor: int = 2,
    min_frauds: int = 3,
) -> DataFrame:
    """Append merchant windows with fraud, flagging rates at least ``factor`` times the baseline."""
    consumer.pin(size_s=size_s)
    baseline = stage(
        history.groupBy("merchant_id").agg(
            risk.fraud_count().alias("past_frauds"),
            F.count("is_fraud").alias("past_labelled"),
        )
    )
    counts = (
        with_arrival_watermark(events)
        .groupBy(time_window("arrival_ts", size_s), "merchant_id")
        .agg(
            F.count("is_fraud").alias("labelled_count"),
            risk.fraud_count().alias("fraud_count"),
        )
    )

    def multiply(left: str, right: str) -> Column:
        return F.zeroifnull(F.col(left).cast("decimal(19,0)") * F.col(right))

    def flag_fraud_spikes(closed_windows: DataFrame) -> DataFrame:
        # Cross-multiply so that a rate of exactly ``factor`` times the baseline is flagged.
        scaled_baseline = multiply("past_frauds", "labelled_count")
        is_spike = multiply("fraud_count", "past_labelled") >= factor * scaled_baseline
        fraud_df = filter_not_null(closed_windows, "merchant_id").filter(
            F.col("fraud_count") > 0
        )
        return lookup_join(fraud_df, baseline, ["merchant_id"]).withColumns(
            {
                "window_start": F.col("window.start"),
                "window_fraud_rate": F.col("fraud_count") / F.col("labelled_count"),
                "merchant_fraud_rate": F.try_divide("past_frauds", "past_labelled"),
                "alert": (F.col("fraud_count") >= min_frauds) & is_spike,
            }
        )

    return consumer.write_finished(
        counts, "alerts", _MERCHANT_ALERT_SCHEMA, flag_fraud_spikes
    )
