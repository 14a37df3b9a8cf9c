"""Approximate aggregations that use small, mergeable sketches to avoid large shuffles."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import times
from tillwatch.operators import percentiles
from tillwatch.operators.search import with_bucket_index
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import (
    filter_valid_timestamps,
    valid_events,
    filter_not_null,
)

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14
_ACCOUNT_ID_COLUMNS = {"user": "user_id", "merchant": "merchant_id"}
_NUM_QUANTILES = 1_000


def approx_latency_percentiles(events: DataFrame) -> DataFrame:
    """Estimate latency percentiles per minute, per hour and overall from per-minute sketches."""
    minute = F.col("minute")
    minute_sketches = (
        valid_events(events)
        .groupBy(
            times.window_start(F.col("arrival_ts"), times.MINUTE_S).alias("minute")
        )
        .agg(
            F.count("*").alias("events"),
            percentiles.kll_sketch_agg(F.col("latency_us")).alias("sketch"),
        )
    )
    periods = F.create_map(
        *(F.lit("minute"), minute),
        *(F.lit("hour"), times.window_start(minute, times.HOUR_S)),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        minute_sketches.select(
            F.explode(periods).alias("grain", "period_start"), "events", "sketch"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("latency_count"),
            percentiles.kll_merge_agg(F.col("sketch")).alias("sketch"),
        )
        .select("*", *percentiles.sketch_percentiles(F.col("sketch")))
        .drop("sketch")
    )


def daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the payment count and a HyperLogLog sketch of user IDs per merchant and day."""
    return (
        filter_valid_timestamps(filter_not_null(transactions, "user_id", "merchant_id"))
        .groupBy("merchant_id", times.utc_date(F.col("event_ts")).alias("txn_date"))
        .agg(
            F.count("*").alias("txn_count"),
            F.hll_sketch_agg("user_id", HLL_PRECISION).alias("users"),
        )
    )


def estimate_distinct_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each merchant's daily, monthly and overall distinct users from daily sketches."""
    periods = F.create_map(
        *(F.lit("day"), F.col("txn_date")),
        *(F.lit("month"), F.trunc("txn_date", "month")),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("merchant_id", "grain", "period_start")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_estimate"),
        )
    )


def find_heavy_hitters(
    transactions: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Return the users and merchants whose fraction of all rows is at least ``min_support``.

    A Misra-Gries summary yields at most ``2 / min_support`` candidates per account type, with no
    false negatives. A second pass counts only those, so neither pass shuffles a row per account.
    """
    candidates = transactions.freqItems(
        list(_ACCOUNT_ID_COLUMNS.values()), min_support / 2
    ).first()
    total_rows = transactions.count()

    def count_candidate_rows(account_kind: str, id_column: str) -> DataFrame:
        return (
            transactions.filter(
                F.col(id_column).isin(candidates[f"{id_column}_freqItems"])
            )
            .groupBy(
                F.lit(account_kind).alias("account_kind"),
                F.col(id_column).alias("account_id"),
            )
            .agg(F.count("*").alias("row_estimate"))
        )

    return (
        reduce(
            DataFrame.unionByName,
            (count_candidate_rows(*account) for account in _ACCOUNT_ID_COLUMNS.items()),
        )
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
        .filter(F.try_divide("row_estimate", "total_rows") >= min_support)
    )


def with_risk_percentile(scored: DataFrame) -> DataFrame:
    """Add ``risk_percentile``, the approximate fraction of scores at or below the row's score.

    Each score is bucketed against 1,000 approximate quantile boundaries.
    """
    score = F.col("fraud_risk_score")
    probabilities_sql = ", ".join(
        f"{step / _NUM_QUANTILES}D" for step in range(1, _NUM_QUANTILES + 1)
    )
    quantiles = F.percentile_approx(
        score, F.expr(f"array({probabilities_sql})"), 2 * _NUM_QUANTILES
    )
    with_quantiles = scored.withColumn(
        "marks", stage(scored.agg(quantiles.alias("marks"))).rows.scalar()
    )
    return (
        with_bucket_index(
            with_quantiles,
            "passed",
            lambda index: F.get("marks", index) <= score,
            _NUM_QUANTILES,
        )
        .withColumn(
            "risk_percentile",
            F.when(score.isNotNull(), F.col("passed") / _NUM_QUANTILES),
        )
        .drop("marks", "passed")
    )
