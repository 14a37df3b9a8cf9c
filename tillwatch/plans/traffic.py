"""Reports on the volume of payments and events over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import money, times
from tillwatch.operators import windows
from tillwatch.operators.percentiles import (
    SAMPLE_SIZE,
    sample_percentiles,
    sorted_sample,
)
from tillwatch.operators.ranking import (
    ARRIVAL_ORDER,
    first_deliveries,
    get_latest_events,
)
from tillwatch.operators.running import running_max, running
from tillwatch.operators.validity import is_valid, filter_valid_records, valid_events
from tillwatch.operators.windows import WINDOW_S

ARRIVAL_COUNTS_SCHEMA = (
    "window bigint, events bigint, first_arrival timestamp, last_arrival timestamp"
)


def window_category_backfill(
    transactions: DataFrame, size_s: int = times.HOUR_S
) -> DataFrame:
    """Backfill the streaming category stats by event time, with a running payment count."""
    stats = windows.category_stats(
        filter_valid_records(transactions), windows.time_window("event_ts", size_s)
    )
    return windows.with_total_processed(stats.drop("window_end"), "txn_count")


def throughput_peaks(events: DataFrame) -> DataFrame:
    """Compute the throughput of valid events per minute, with each minute's peak second."""
    second = times.window_start(F.col("arrival_ts"), 1).alias("second")
    throughput = F.sum("count") / times.MINUTE_S
    return (
        filter_valid_records(events)
        .groupBy(second)
        .count()
        .groupBy(
            times.window_start(F.col("second"), times.MINUTE_S).alias("minute_start")
        )
        .agg(
            F.sum("count").alias("event_count"),
            throughput.alias("throughput"),
            F.count("*").alias("active_seconds"),
            F.max("count").alias("peak_rate"),
            F.min(F.struct(-F.col("count"), "second"))["second"].alias("peak_second"),
            (F.max("count") / throughput).alias("burst_ratio"),
        )
    )


def window_flush_delays(events: DataFrame, size_s: int = WINDOW_S) -> DataFrame:
    """Compute the delay between each window's end and the next valid arrival, which flushes it."""
    start = F.col("window_start")
    per_window = (
        filter_valid_records(events)
        .groupBy(times.window_start(F.col("arrival_ts"), size_s).alias("window_start"))
        .agg(F.count("*").alias("total_txns"), F.min("arrival_ts").alias("flushed_at"))
        .withColumn("at", F.unix_seconds(start))
    )
    # A window's first arrival flushes the previous window.
    previous_window = {"flushed": running_max(F.struct("window_start", "total_txns"))}
    end = times.plus_seconds(start, size_s)
    return (
        running(per_window, [], ["at"], previous_window, earlier_only=True)
        .select("flushed.*", "flushed_at")
        .filter(start.isNotNull())
        .select(
            start,
            end.alias("window_end"),
            "total_txns",
            "flushed_at",
            times.seconds_between(end, F.col("flushed_at")).alias("delay_s"),
        )
    )


def redelivery_impact(events: DataFrame) -> DataFrame:
    """Compare each category's event count and total amount before and after deduplication."""
    received = filter_valid_records(events).select(
        *ARRIVAL_ORDER, "transaction_id", "category", "amount"
    )

    def aggregate_by_category(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("category").agg(
            F.count("*").alias(f"{prefix}_count"),
            money.total(F.col("amount")).alias(f"{prefix}_amount"),
        )

    duplicate_count = F.col("received_count") - F.col("original_count")
    return (
        aggregate_by_category(received, "received")
        .join(
            aggregate_by_category(first_deliveries(received), "original"),
            "category",
            "left",
        )
        .fillna(0, ["original_count", "original_amount"])
        .withColumn("duplicate_share", duplicate_count / F.col("received_count"))
    )


def count_arrivals_by_window(
    events: DataFrame, size_s: int, is_accepted: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute event count and time range per arrival window. Rejected events get a null window."""
    window = F.when(is_accepted, times.period_index(F.col("arrival_ts"), size_s))
    return events.groupBy(window.alias("window")).agg(
        F.count("*").alias("events"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        *extra_aggs,
    )


def summarize_consumer_stats(
    arrival_counts: DataFrame, latency_sample: DataFrame
) -> DataFrame:
    """Build a consumer's final one-row summary from its arrival counts and recent latencies."""
    is_accepted = F.col("window").isNotNull()
    runtime = times.seconds_between(
        F.min(F.when(is_accepted, F.col("first_arrival"))),
        F.max(F.when(is_accepted, F.col("last_arrival"))),
    )
    totals = arrival_counts.agg(
        F.sum(F.when(is_accepted, F.col("events"))).alias("total_processed"),
        F.sum(F.when(~is_accepted, F.col("events"))).alias("total_dropped"),
        runtime.alias("runtime_s"),
        # Only the window containing the latest arrival is still open.
        F.greatest(F.count_distinct("window") - 1, F.lit(0)).alias("windows_flushed"),
    ).fillna(0)
    return totals.withColumn(
        "sample", latency_sample.agg(sorted_sample()).scalar()
    ).select(
        "total_processed",
        "total_dropped",
        "runtime_s",
        F.coalesce(F.try_divide("total_processed", "runtime_s"), F.lit(0.0)).alias(
            "throughput"
        ),
        *sample_percentiles(F.col("sample")),
        F.size("sample").cast("long").alias("latency_count"),
        "windows_flushed",
    )


def run_summary(
    events: DataFrame, size_s: int = WINDOW_S, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Recompute a consumer's final statistics from its stored events."""
    latencies = valid_events(events).select(*ARRIVAL_ORDER, "latency_us")
    return summarize_consumer_stats(
        count_arrivals_by_window(events, size_s, is_valid()),
        get_latest_events(latencies, sample_size),
    )
