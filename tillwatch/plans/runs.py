"""Producer run reports, built from the send log and the received event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import times
from tillwatch.functions.pacing import expected_send_count
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.percentiles import PERCENTILES, SAMPLE_SIZE, recent_percentiles
from tillwatch.operators.running import (
    running_count_if,
    running_max,
    running,
    running_sum,
)
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import (
    is_valid,
    filter_valid_records,
    valid_events,
    filter_not_null,
)
from tillwatch.operators.windows import WINDOW_S
from tillwatch.plans.latency import WARNING_DEPTH

SEND_KEY = ("run_id", "transaction_id")
RETRY_LIMIT = 3
CONSUMER_TIMEOUT_S = 2


def failure_cutoff(events: DataFrame, retry_limit: int = RETRY_LIMIT) -> DataFrame:
    """Return each run's valid events before ``retry_limit`` consecutive invalid events stop it."""
    if retry_limit < 1:
        raise ValueError("the retry limit must be at least 1")
    validity_flags = events.select("run_id", "seq", is_valid().alias("good"))
    # Gaps and islands: consecutive invalid events share the same running count of valid events.
    with_streak_id = running(
        validity_flags, ["run_id"], ["seq"], {"streak": running_count_if(F.col("good"))}
    )
    failures = stage(with_streak_id.filter(~F.col("good")))
    cutoffs = (
        running(
            failures, ["run_id", "streak"], ["seq"], {"in_a_row": running_count_if()}
        )
        .filter(F.col("in_a_row") == retry_limit)
        .groupBy("run_id")
        .agg(F.min("seq").alias("stop_seq"))
    )
    valid_events = filter_valid_records(events).select(
        "seq", "run_id", "transaction_id", "category", "amount"
    )
    is_before_cutoff = F.col("stop_seq").isNull() | (F.col("seq") < F.col("stop_seq"))
    return lookup_join(valid_events, cutoffs, ["run_id"]).filter(is_before_cutoff)


def find_lost_ids(sends: DataFrame, events: DataFrame) -> DataFrame:
    """Return the IDs each run sent but never received, with their send count as ``lost``."""

    def select_tagged_keys(log: DataFrame, received: bool) -> DataFrame:
        traceable = filter_not_null(log, "transaction_id")
        return traceable.select(*SEND_KEY, F.lit(received).alias("received"))

    return (
        select_tagged_keys(sends, received=False)
        .unionByName(select_tagged_keys(events, received=True))
        .groupBy(*SEND_KEY)
        .agg(F.count("*").alias("lost"), F.bool_or("received").alias("received"))
        .filter(~F.col("received"))
        .drop("received")
    )


def drop_rate_by_window(
    sends: DataFrame, events: DataFrame, size_s: int = WINDOW_S
) -> DataFrame:
    """Compute the drop rate per send-time window, over sends that have a transaction ID."""
    return (
        lookup_join(sends, find_lost_ids(sends, events), SEND_KEY)
        .groupBy(times.window_start(F.col("sent_at"), size_s).alias("window_start"))
        .agg(
            F.count("*").alias("sent"),
            F.count_if(F.col("transaction_id").isNull()).alias("untraceable"),
            F.count("lost").alias("lost"),
            F.try_divide(F.count("lost"), F.count("transaction_id")).alias("drop_rate"),
        )
    )


def load_test_report(
    runs: DataFrame, sends: DataFrame, events: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Report each run's sent, lost, processed and rejected counts, throughput and latency."""
    sent_counts = sends.groupBy("run_id").agg(F.count("*").alias("sent"))
    lost_counts = (
        find_lost_ids(sends, events).groupBy("run_id").agg(F.sum("lost").alias("lost"))
    )
    accepted_at = F.col("accepted_at")
    runtime = times.seconds_between(F.min(accepted_at), F.max(accepted_at))
    consumer_stats = (
        events.select(
            "run_id", F.when(is_valid(), F.col("arrival_ts")).alias("accepted_at")
        )
        .groupBy("run_id")
        .agg(
            F.count(accepted_at).alias("processed"),
            F.count_if(accepted_at.isNull()).alias("rejected"),
            F.try_divide(F.count(accepted_at), runtime).alias("throughput"),
        )
    )
    latencies = recent_percentiles(valid_events(events), ["run_id"], sample_size)

    report = runs.select("run_id", "traffic_pattern", "base_rate")
    for run_metrics in (sent_counts, lost_counts, consumer_stats, latencies):
        report = report.join(run_metrics, "run_id", "left")
    return report.fillna(
        0, ["sent", "lost", "processed", "rejected", "throughput", *PERCENTILES]
    )


def producer_pacing(runs: DataFrame, sends: DataFrame) -> DataFrame:
    """Compare actual and planned sends per run and active second, with the cumulative shortfall.

    A growing ``behind_by`` means the producer, not the consumer, was the load test's bottleneck.
    """
    elapsed = F.col("elapsed_s")
    run_columns = ("run_id", "traffic_pattern", "base_rate", "duration_s")
    send_second = F.floor(times.seconds_between(F.col("started_at"), F.col("sent_at")))
    sends_per_second = stage(
        lookup_join(sends, filter_not_null(runs, "started_at"), ["run_id"], "inner")
        .groupBy(*run_columns, send_second.alias("elapsed_s"))
        .agg(F.count("*").alias("sent"))
    )
    expected_total = expected_send_count(elapsed + 1)
    return running(
        sends_per_second,
        ["run_id"],
        ["elapsed_s"],
        {"so_far": running_sum(F.col("sent"))},
    ).select(
        "run_id",
        "traffic_pattern",
        elapsed,
        "sent",
        (expected_total - expected_send_count(elapsed)).alias("planned"),
        (expected_total - F.col("so_far")).alias("behind_by"),
    )


def queue_depth_by_run(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's mean and peak queue depth, measured at every valid arrival."""
    queued = (F.col("event_ts") < F.col("arrival_ts")).cast("int")
    enqueue_row = ("event_ts", queued, F.lit(False))
    dequeue_row = ("arrival_ts", -queued, F.lit(True))
    depth_deltas = filter_valid_records(events).select(
        "run_id",
        F.stack(F.lit(2), *enqueue_row, *dequeue_row).alias("at", "change", "measured"),
    )
    depth_stats = (
        running(
            depth_deltas, ["run_id"], ["at"], {"depth": running_sum(F.col("change"))}
        )
        .filter("measured")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("event_count"),
            F.avg("depth").alias("avg_depth"),
            F.max("depth").alias("max_depth"),
            F.count_if(F.col("depth") >= WARNING_DEPTH).alias("warning_count"),
        )
    )
    queue_sizes = runs.filter(F.col("queue_size") > 0).select("run_id", "queue_size")
    return (
        depth_stats.join(queue_sizes, "run_id", "left")
        .withColumn("peak_fill", F.col("max_depth") / F.col("queue_size"))
        .drop("queue_size")
    )


def consumer_stalls(
    events: DataFrame, sends: DataFrame, timeout_s: float = CONSUMER_TIMEOUT_S
) -> DataFrame:
    """Find arrival gaps exceeding the timeout; label those with overdue sends consumer stalls."""
    timeout_us = round(timeout_s * times.MICROS_PER_SECOND)
    # Buckets are too short to contain a gap, so only their first and last arrivals can bound one.
    bucket_us = max(1, timeout_us // 2)
    arrival_us = F.unix_micros("arrival_ts")
    sent_us = F.unix_micros("sent_at")
    arrival_buckets = stage(
        events.groupBy("run_id", F.floor(arrival_us / bucket_us).alias("tick")).agg(
            F.min(arrival_us).alias("end"), F.max(arrival_us).alias("last")
        )
    )
    gaps = running(
        arrival_buckets,
        ["run_id"],
        ["tick"],
        {"start": running_max(F.col("last"))},
        earlier_only=True,
    ).filter(F.col("end") - F.col("start") > timeout_us)

    # A send is not overdue if the next bucket has an arrival, so this prunes nearly all sends.
    bucketed_sends = sends.select(
        "run_id", (F.floor(sent_us / bucket_us) + 1).alias("tick"), sent_us.alias("at")
    )
    unmatched_sends = lookup_join(
        bucketed_sends, arrival_buckets, ["run_id", "tick"], "anti"
    ).drop("tick")

    # Count a gap's overdue sends as the difference between the running counts at its two bounds.
    bounds = F.stack(
        F.lit(2), "start", F.lit(-1), F.col("end") - timeout_us - 1, F.lit(1)
    )
    boundary_rows = gaps.select("run_id", "start", "end", bounds.alias("at", "sign"))
    timeline = stage(
        boundary_rows.unionByName(unmatched_sends, allowMissingColumns=True)
    )
    return (
        running(
            timeline,
            ["run_id"],
            ["at"],
            {"sends": running_count_if(F.col("sign").isNull())},
        )
        .filter(F.col("sign").isNotNull())
        .groupBy("run_id", "start", "end")
        .agg(F.sum(F.col("sign") * F.col("sends")).alias("sends_in_gap"))
        .select(
            "run_id",
            F.timestamp_micros("start").alias("gap_start"),
            F.timestamp_micros("end").alias("gap_end"),
            ((F.col("end") - F.col("start")) / times.MICROS_PER_SECOND).alias("gap_s"),
            "sends_in_gap",
            F.when(F.col("sends_in_gap") > 0, "consumer_stalled")
            .otherwise("producer_idle")
            .alias("cause"),
        )
    )
