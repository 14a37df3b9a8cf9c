"""Streaming window aggregations, each emitted once when its window closes."""

import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import money, times
from tillwatch.operators import windows
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.validity import filter_valid_records, filter_not_null
from tillwatch.operators.windows import WINDOW_S, time_window
from tillwatch.plans.sketches import HLL_PRECISION
from tillwatch.streaming.consumer import Consumer, with_arrival_watermark

log = logging.getLogger(__name__)

_RANKING_SCHEMA = "window_start timestamp, place int, merchant_id bigint, txn_count bigint, total_amount double"


def closed_windows(
    events: DataFrame, size_s: int = WINDOW_S, lateness_s: int = 0
) -> DataFrame:
    """Return a stream of transaction count, total amount and fraud count per closed window."""
    watermarked = with_arrival_watermark(events, lateness_s)
    return windows.window_totals(watermarked, time_window("arrival_ts", size_s))


def write_window_totals(
    events: DataFrame, consumer: Consumer, size_s: int = WINDOW_S, lateness_s: int = 0
) -> DataFrame:
    """Append the totals of each closed window to a table."""
    consumer.pin(size_s=size_s)
    return consumer.write(closed_windows(events, size_s, lateness_s), "windows")


def write_window_report(
    events: DataFrame, consumer: Consumer, size_s: int = WINDOW_S
) -> DataFrame:
    """Append one nested row per closed window, with a map from category to its metrics."""
    consumer.pin(size_s=size_s)
    report = windows.build_nested_report(
        with_arrival_watermark(events), time_window("arrival_ts", size_s)
    )
    bounds = ("window_start", "window_end")
    formatted_report = report.select(
        *(times.iso_text(F.col(bound)).alias(bound) for bound in bounds),
        F.lit(size_s).cast("long").alias("window_size_s"),
        *report.drop(*bounds).columns,
    )
    return consumer.write(formatted_report, "window_report")


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten a nested window report to one row per window and category."""
    return report.select(
        "*", F.explode("categories").alias("category", "figures")
    ).select(
        "window_start",
        "window_end",
        "window_size_s",
        "category",
        *(
            F.col("figures")[stat].alias(f"category_{stat}")
            for stat in ("count", "total", "avg", "max")
        ),
        "total_txns",
        "total_amount",
        "fraud_count",
    )


def write_sliding_stats(
    events: DataFrame, consumer: Consumer, size_s: int = WINDOW_S, slide_s: int = 5
) -> DataFrame:
    """Append per-category metrics for sliding windows that start every ``slide_s`` seconds."""
    consumer.pin(size_s=size_s, slide_s=slide_s)
    window = time_window("arrival_ts", size_s, slide_s)
    return consumer.write(
        windows.category_stats(with_arrival_watermark(events), window), "windows"
    )


def write_active_accounts(
    events: DataFrame, consumer: Consumer, size_s: int = WINDOW_S
) -> DataFrame:
    """Append approximate distinct user and merchant counts for each closed window."""
    consumer.pin(size_s=size_s)

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_PRECISION))

    active_counts = (
        with_arrival_watermark(events)
        .groupBy(time_window("arrival_ts", size_s))
        .agg(
            F.col("window.start").alias("window_start"),
            F.count("*").alias("total_txns"),
            estimate_distinct("user_id").alias("user_estimate"),
            estimate_distinct("merchant_id").alias("merchant_estimate"),
        )
    )
    return consumer.write(active_counts.drop("window"), "active_accounts")


def write_top_merchants(
    events: DataFrame, consumer: Consumer, size_s: int = WINDOW_S, top_n: int = 5
) -> DataFrame:
    """Append the top N merchants by total amount for each closed window."""
    consumer.pin(size_s=size_s)
    merchant_totals = (
        with_arrival_watermark(events)
        .groupBy(time_window("arrival_ts", size_s), "merchant_id")
        .agg(
            F.count("*").alias("txn_count"),
            money.total(F.col("amount")).alias("total_amount"),
        )
    )

    def rank_merchants(totals: DataFrame) -> DataFrame:
        # Filter null merchant IDs after aggregation so those events still advance the watermark.
        valid_totals = filter_not_null(totals, "merchant_id").withColumn(
            "window_start", F.col("window.start")
        )
        return top_n_per_key(
            valid_totals,
            ["window_start"],
            [F.desc("total_amount"), "merchant_id"],
            top_n,
        )

    return consumer.write_finished(
        merchant_totals, "top_merchants", _RANKING_SCHEMA, rank_merchants
    )


def write_event_time_windows(
    events: DataFrame, consumer: Consumer, size_s: int = WINDOW_S, wait_s: int = 60
) -> DataFrame:
    """Append event-time window totals and route late events to a separate table.

    Each window closes ``wait_s`` seconds after it ends. An event-time watermark would let one
    terminal with a fast clock close windows early for all terminals. The watermark therefore uses
    arrival time, and each event keeps its window open through a session window that runs from its
    arrival until the window's close time.
    """
    consumer.pin(size_s=size_s, wait_s=wait_s)
    start = times.window_start(F.col("event_ts"), size_s)
    remaining_us = times.micros_between(
        F.col("arrival_ts"), times.plus_seconds(start, size_s + wait_s)
    )
    # Spark drops rows with a non-positive session gap, which are exactly the late events.
    session_gap = F.make_interval(secs=remaining_us * F.lit(Decimal("0.000001")))
    totals = (
        with_arrival_watermark(events)
        .groupBy(
            start.alias("window_start"), F.session_window("arrival_ts", session_gap)
        )
        .agg(
            times.plus_seconds(start, size_s).alias("window_end"),
            *windows.total_aggregates(),
        )
        .drop("session_window")
    )
    late_events = filter_valid_records(events).filter(remaining_us <= 0)

    consumer.run(
        consumer.append(totals, "windows"), consumer.append(late_events, "late_events")
    )
    log.info(
        "%d events came too late", consumer.appended(late_events, "late_events").count()
    )
    return consumer.appended(totals, "windows")
