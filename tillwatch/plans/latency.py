"""Reports on producer-to-consumer event latency. Invalid events are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import times
from tillwatch.operators import backlog
from tillwatch.operators.percentiles import SAMPLE_SIZE, exact_percentiles
from tillwatch.operators.ranking import ARRIVAL_ORDER, get_latest_events
from tillwatch.operators.running import (
    running_count_if,
    running_max,
    running,
    running_sum,
)
from tillwatch.operators.validity import valid_events
from tillwatch.operators.windows import WINDOW_S

# Queue depth thresholds for consumer lag and queue overflow.
WARNING_DEPTH = 1_000
FULL_DEPTH = 10_000
CANDIDATE_WAITS_S = (0, 1, 2, 10, 60, 600, 3_600)


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per category and overall (null category)."""
    histogram = (
        valid_events(events)
        .groupingSets(
            [["category", "latency_us"], ["latency_us"]], "category", "latency_us"
        )
        .agg(F.count("*").alias("events"))
    )
    # The placeholder preserves the overall row for empty input without affecting the aggregates.
    placeholder = events.sparkSession.range(1).select(F.lit(None), F.lit(0), F.lit(0))
    return exact_percentiles(histogram.union(placeholder), ["category"])


def recent_latencies(
    events: DataFrame, sample_size: int = SAMPLE_SIZE, window_s: int = WINDOW_S
) -> DataFrame:
    """Return the latest ``sample_size`` events by arrival order, with their latency and window."""
    sample = get_latest_events(
        valid_events(events).select(*ARRIVAL_ORDER, "event_ts"), sample_size
    )
    arrival_ts = F.col("arrival_ts")
    return sample.select(
        "seq",
        arrival_ts,
        F.col("recency").cast("int"),
        times.millis_between(F.col("event_ts"), arrival_ts).alias("latency_ms"),
        times.window_start(arrival_ts, window_s).alias("window_start"),
    )


def backlog_depth(events: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Count events produced but not yet received at the end of each window, with an alert level."""
    depth = F.col("backlog")
    level = F.when(depth >= FULL_DEPTH, "full").when(depth >= WARNING_DEPTH, "warning")
    flows = backlog.count_window_flows(valid_events(events), window_s)
    depths = running(
        flows, [], ["window_start"], {"backlog": running_sum(F.col("growth"))}
    )
    return depths.drop("growth").withColumn("backlog_level", level.otherwise("ok"))


def latency_breach_episodes(
    events: DataFrame, threshold_ms: int = 10_000, window_s: int = WINDOW_S
) -> DataFrame:
    """Group consecutive windows whose p99 latency exceeds ``threshold_ms`` into episodes."""
    # Latencies within the threshold only need counting, so clamp them to shrink the histogram.
    latency = F.greatest("latency_us", F.lit(threshold_ms * 1_000)).alias("latency_us")
    window_index = F.col("window")
    histogram = (
        valid_events(events)
        .groupBy(
            times.period_index(F.col("arrival_ts"), window_s).alias("window"), latency
        )
        .agg(F.count("*").alias("events"))
    )
    breaches = exact_percentiles(histogram, ["window"]).filter(
        F.col("p99") > threshold_ms
    )
    # Gaps and islands: window index minus running breach count is constant within an episode.
    return (
        running(breaches, [], ["window"], {"breaches": running_count_if()})
        .groupBy((window_index - F.col("breaches")).alias("episode"))
        .agg(
            F.timestamp_seconds(F.min(window_index) * window_s).alias("episode_start"),
            F.timestamp_seconds((F.max(window_index) + 1) * window_s).alias(
                "episode_end"
            ),
            F.count("*").alias("window_count"),
            F.sum("latency_count").alias("event_count"),
            F.max("p99").alias("worst_p99"),
        )
        .drop("episode")
    )


def lateness_profile(
    events: DataFrame, delays_s: Sequence[int] = CANDIDATE_WAITS_S
) -> DataFrame:
    """Count late events for each candidate watermark delay.

    An event is late if it trails the maximum event time seen so far by more than the delay.
    """
    arrivals = valid_events(events).select(*ARRIVAL_ORDER, "event_ts", "is_fraud")
    lag_us = times.micros_between(F.col("event_ts"), F.col("newest_seen"))

    def build_lateness_stats(delay_s: int) -> Column:
        is_late = lag_us > delay_s * times.MICROS_PER_SECOND
        return F.struct(
            F.lit(delay_s).alias("wait_s"),
            F.count_if(is_late).alias("late_events"),
            F.count_if(is_late & (F.col("is_fraud") == 1)).alias("late_frauds"),
            F.try_divide(F.count_if(is_late), F.count("*")).alias("late_share"),
        )

    return (
        running(
            arrivals, [], ARRIVAL_ORDER, {"newest_seen": running_max(F.col("event_ts"))}
        )
        .agg(F.array(*map(build_lateness_stats, delays_s)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )
