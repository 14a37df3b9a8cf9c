"""User velocity features: payment count, spend and distinct merchants in the last hour or day.

A sliding window frame would rescan all its rows for every payment. Instead, each metric is the
cumulative sum of values that entered the window minus those that expired. For most users, both are
running sums over one window partition. Skewed users with too many rows for one task are expanded
into entry and expiry delta rows, which are then aggregated with a distributed running sum.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import Parts
from tillwatch.functions.times import DAY_S, HOUR_S, MICROS_PER_SECOND
from tillwatch.operators.lookup import split_skewed_keys
from tillwatch.operators.running import running, running_sum
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import filter_valid_timestamps, filter_not_null

_HOUR_US = HOUR_S * MICROS_PER_SECOND
_DAY_US = DAY_S * MICROS_PER_SECOND


def user_velocity(transactions: DataFrame) -> DataFrame:
    """Return each payment with its user's trailing 1h and 24h metrics, including timestamp ties."""
    non_skewed, skewed = split_skewed_keys(
        filter_not_null(transactions, "user_id"), "user_id"
    )
    velocity = _select_velocity_columns(
        _sum_with_window_functions(_payments(non_skewed))
    )
    if skewed is None:
        return velocity
    return velocity.unionByName(
        _select_velocity_columns(
            _sum_with_running_deltas(stage(_payments(skewed)).rows)
        )
    )


def _payments(transactions: DataFrame) -> DataFrame:
    event_us = F.unix_micros("event_ts").alias("at")
    return filter_valid_timestamps(transactions).select(
        "transaction_id", "user_id", "merchant_id", "amount", event_us
    )


def _select_velocity_columns(rolling_sums: DataFrame) -> DataFrame:
    return rolling_sums.select(
        "transaction_id",
        "user_id",
        "amount",
        F.timestamp_micros("at").alias("event_ts"),
        F.col("in_hour").alias("txn_count_1h"),
        F.col("in_day").alias("txn_count_24h"),
        F.when(F.col("priced") > 0, Parts.in_columns().in_cents()).alias("spend_24h"),
        F.zeroifnull("merchants").alias("merchant_count_24h"),
    )


def _sum_with_window_functions(payments: DataFrame) -> DataFrame:
    event_us, one = F.col("at"), F.lit(1)
    user_window = Window.partitionBy("user_id").orderBy("at")
    user_merchant_window = Window.partitionBy("user_id", "merchant_id").orderBy("at")

    def rolling_sum(
        entry_value: Column, expiry_value: Column, lookback_us: int = _DAY_US
    ) -> Column:
        entered_total = F.sum(entry_value).over(user_window)
        expired_total = F.sum(expiry_value).over(
            user_window.rangeBetween(Window.unboundedPreceding, -lookback_us)
        )
        return F.coalesce(entered_total - expired_total, entered_total)

    def flag_session_boundary(gap_us: Column) -> Column:
        is_boundary = gap_us.isNull() | (gap_us >= _DAY_US)
        return F.when(F.col("merchant_id").isNotNull() & is_boundary, 1)

    has_amount = F.when(F.col("amount").isNotNull(), 1)
    session_flags = {
        "opens_stay": flag_session_boundary(
            event_us - F.lag(event_us).over(user_merchant_window)
        ),
        "ends_stay": flag_session_boundary(
            F.lead(event_us).over(user_merchant_window) - event_us
        ),
    }
    rolling_sums = {
        "in_hour": rolling_sum(one, one, _HOUR_US),
        "in_day": rolling_sum(one, one),
        "priced": rolling_sum(has_amount, has_amount),
        **Parts.of(F.col("amount")).each(lambda part: rolling_sum(part, part)).named(),
        "merchants": rolling_sum(F.col("opens_stay"), F.col("ends_stay")),
    }
    # Repartition by user so that both windows share a single shuffle.
    return (
        payments.repartition("user_id")
        .withColumns(session_flags)
        .withColumns(rolling_sums)
    )


def _sum_with_running_deltas(payments: DataFrame) -> DataFrame:
    deltas = _payment_deltas(payments).unionByName(
        _distinct_merchant_deltas(payments), allowMissingColumns=True
    )
    delta_columns = (
        "in_hour",
        "in_day",
        "priced",
        "merchants",
        *Parts.in_columns().named(),
    )
    running_sums = {name: running_sum(F.col(name)) for name in delta_columns}
    return running(stage(deltas), ["user_id"], ["at"], running_sums).filter(
        "is_payment"
    )


def _payment_deltas(payments: DataFrame) -> DataFrame:
    """Emit three delta rows per payment: entry into both windows, 1h expiry and 24h expiry."""
    delta_specs = ((0, 1, 1), (_HOUR_US, -1, 0), (_DAY_US, 0, -1))
    stacked = F.stack(
        F.lit(len(delta_specs)),
        *(F.lit(v).cast("long") for spec in delta_specs for v in spec)
    )
    day_delta = F.col("in_day")
    is_entry = F.col("in_day") == 1

    def apply_sign(part: Column) -> Column:
        return F.when(is_entry, part).when(day_delta == -1, -part)

    delta_columns = {
        "is_payment": is_entry,
        "transaction_id": F.when(is_entry, F.col("transaction_id")),
        "at": F.col("at") + F.col("delay"),
        "priced": F.when(F.col("amount").isNotNull(), day_delta),
        **Parts.of(F.col("amount")).each(apply_sign).named(),
    }
    expanded = payments.select("*", stacked.alias("delay", "in_hour", "in_day"))
    return expanded.withColumns(delta_columns).drop("merchant_id", "delay")


def _distinct_merchant_deltas(payments: DataFrame) -> DataFrame:
    """Emit +1 when a merchant enters a user's trailing 24-hour window and -1 when it expires.

    Visits on the same calendar day are less than 24 hours apart, so they form one session. A
    session that would overlap the previous one is clipped to start where that one ends.
    """
    daily_visits = (
        filter_not_null(payments, "merchant_id")
        .groupBy("user_id", "merchant_id", F.floor(F.col("at") / _DAY_US).alias("day"))
        .agg(F.min("at").alias("first_visit"), (F.max("at") + _DAY_US).alias("leaves"))
    )
    user_merchant_window = Window.partitionBy("user_id", "merchant_id").orderBy("day")
    sessions = daily_visits.withColumn(
        "enters", F.greatest("first_visit", F.lag("leaves").over(user_merchant_window))
    )
    boundary_deltas = F.stack(F.lit(2), "enters", F.lit(1), "leaves", F.lit(-1))
    return sessions.select("user_id", boundary_deltas.alias("at", "merchants"))
