"""Stream health monitoring: totals, latency, queue depth and throughput."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.concurrency import run_concurrently
from tillwatch.functions import risk, times
from tillwatch.functions.money import PARTS_SCHEMA, Parts
from tillwatch.operators import backlog, percentiles
from tillwatch.operators.percentiles import SAMPLE_SIZE
from tillwatch.operators.ranking import get_latest_events
from tillwatch.operators.rolling import RollingSample
from tillwatch.operators.running import running, running_sum
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import (
    is_valid,
    reject_reason,
    filter_valid_records,
    valid_events,
    filter_not_null,
)
from tillwatch.operators.windows import WINDOW_S
from tillwatch.plans import traffic
from tillwatch.record import RECORD_TYPES
from tillwatch.streaming.consumer import DEFAULT_TRIGGER, Consumer, Pace
from tillwatch.streaming.feed import read_ordered_stream
from tillwatch.streaming.intake import Quarantine, accepted, parse_events
from tillwatch.streaming.retries import RetryLimit

log = logging.getLogger(__name__)

_LATE = "late"
_SUM_COLUMNS = ("events", *Parts._fields, "fraud_count")
_SUMS_SCHEMA = f"{PARTS_SCHEMA}, fraud_count bigint"
_OPEN_WINDOW_SCHEMA = (
    f"window_start timestamp, events bigint, {_SUMS_SCHEMA}, earlier bigint"
)
_REPORT_SCHEMA = (
    "window_start timestamp, window_end timestamp, total_txns bigint, total_amount double, "
    "fraud_count bigint, p50 double, p95 double, p99 double, queue_depth bigint, "
    "total_processed bigint"
)
_SAMPLE_SCHEMA = "arrival_ts timestamp, seq bigint, latency_us bigint"
_SAMPLE_COLUMNS = ("arrival_ts", "seq", "latency_us")
_PERCENTILE_SCHEMA = "p50 double, p95 double, p99 double, latency_count bigint"
_METRICS_SCHEMA = "window_start timestamp, events bigint, busy_s double, latency binary, processing binary"


class RollingLatency:
    """Latency percentiles over each key's most recent events, written once per closed window.

    The sample is persisted in a table between batches. Keyed state would instead route all events
    of a category, or of the whole stream, through a single task.
    """

    def __init__(
        self, consumer: Consumer, keys: Sequence[str], size_s: int, last_n: int
    ):
        key_fields = "".join(f"{key} {RECORD_TYPES[key]}, " for key in keys)
        self._keys = keys
        self._size_s = size_s
        self._last_n = last_n
        self._samples = consumer.table("latency_samples", key_fields + _SAMPLE_SCHEMA)
        self._results = consumer.table(
            "latency_percentiles",
            f"window_start timestamp, {key_fields}{_PERCENTILE_SCHEMA}",
        )

    def advance(self, latencies: DataFrame, batch_id: int) -> None:
        """Update the sample and percentiles with a micro-batch of valid events."""
        previous_sample = self._samples.read_latest(before=batch_id)
        combined = previous_sample.unionByName(
            latencies.select(*previous_sample.columns)
        )
        rolling = RollingSample(combined, self._keys, self._size_s, self._last_n)
        self._samples.supersede(batch_id, rolling.tail())
        is_newly_closed = self._closed_by(
            self._samples.read(batch_id)
        ) & ~self._closed_by(previous_sample)
        self._results.write(batch_id, rolling.percentiles().filter(is_newly_closed))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return percentiles for the windows closed by ``batch_id``, or for all closed windows."""
        return (
            self._results.read_all()
            if batch_id is None
            else self._results.read(batch_id)
        )

    def sample(self) -> DataFrame:
        """Return the current latency sample."""
        return self._samples.read_latest()

    def _closed_by(self, sample: DataFrame) -> Column:
        latest_arrival = sample.agg(F.max("arrival_ts")).scalar()
        window_end = times.plus_seconds(F.col("window_start"), self._size_s)
        return (window_end <= latest_arrival).eqNullSafe(True)


def write_rolling_percentiles(
    events: DataFrame,
    consumer: Consumer,
    keys: Sequence[str] = ("category",),
    size_s: int = WINDOW_S,
    last_n: int = SAMPLE_SIZE,
) -> DataFrame:
    """At each window close, append the latency percentiles of every key that had an event."""
    consumer.pin(size_s=size_s, last_n=last_n)
    rolling = RollingLatency(consumer, keys, size_s, last_n)
    latencies = valid_events(events).select(*keys, *_SAMPLE_COLUMNS)
    consumer.run(consumer.each_batch(latencies, "latency", rolling.advance))
    return rolling.read()


class Monitor:
    """Writes totals, recent latency, queue depth and the running count as each window closes.

    A single query reads and parses each batch once. State between batches is limited to the open
    window's sums, the running count and the latest latencies. Invalid events are quarantined, and
    events whose window has already closed are quarantined as ``late``. If ``retries`` is set, that
    many consecutive invalid events stop the job permanently.
    """

    def __init__(
        self,
        consumer: Consumer,
        size_s: int = WINDOW_S,
        last_n: int = SAMPLE_SIZE,
        retries: int | None = None,
    ):
        consumer.pin(size_s=size_s, last_n=last_n, retries=retries)
        self._consumer, self._size_s = consumer, size_s
        self._limit = None if retries is None else RetryLimit(consumer, retries)
        self._quarantine = Quarantine(consumer)
        self._rolling = RollingLatency(consumer, [], size_s, last_n)
        self._tallies = consumer.table(
            "tallies", f"{traffic.ARRIVAL_COUNTS_SCHEMA}, {_SUMS_SCHEMA}"
        )
        self._flows = consumer.table("flows", backlog.FLOW_SCHEMA)
        self._open = consumer.table("open_window", _OPEN_WINDOW_SCHEMA)
        self._reports = consumer.table("windows", _REPORT_SCHEMA)

    def run(self, events: DataFrame) -> "Monitor":
        """Run until the stream is drained, the retry limit is reached or the job is stopped."""
        self._consumer.run(self._consumer.each_batch(events, "monitor", self._advance))
        return self

    def live_report(self) -> DataFrame:
        """Return the stored window reports, each with the queue depth known when it closed."""
        return self._reports.read_all()

    def report(self) -> DataFrame:
        """Return reports with queue depth recomputed, as queued events are known only on arrival."""
        depth_agg = {"queue_depth": running_sum(F.col("growth"))}
        depths = running(
            backlog.merge_flows(self._flows.read_all()), [], ["window_start"], depth_agg
        )
        reports = self.live_report()
        return (
            reports.drop(*depth_agg)
            .join(depths, "window_start", "left")
            .select(*reports.columns)
        )

    def summary(self) -> DataFrame:
        """Return the final counts, runtime, throughput and latency in one row."""
        return traffic.summarize_consumer_stats(
            self._tallies.read_all(), self._rolling.sample()
        )

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        previous_state = self._open.read_latest(before=batch_id)
        is_late = (
            F.col("arrival_ts") < previous_state.agg(F.max("window_start")).scalar()
        )
        reason = F.coalesce(reject_reason(), F.when(is_late, _LATE))
        constant_run_id = F.lit(0).cast("long").alias("run_id")
        parsed = stage(
            parse_events(batch, constant_run_id, "amount", "is_fraud", reason=reason)
        )
        consumed_events = parsed.rows
        if self._limit:
            is_failure = (F.col("reject_reason") != _LATE).eqNullSafe(True)
            consumed_events = self._limit.admit(parsed, is_failure, batch_id)

        valid_events = accepted(consumed_events)
        run_concurrently(
            self._consumer.spark,
            lambda: self._rolling.advance(valid_events, batch_id),
            lambda: self._flows.write(
                batch_id, backlog.count_window_flows(valid_events, self._size_s)
            ),
            lambda: self._tallies.write(batch_id, self._tally(consumed_events)),
            lambda: self._quarantine.take_parsed(consumed_events, batch_id),
        )
        self._close_windows(previous_state, batch_id)
        if (
            self._limit
            and not filter_not_null(self._limit.read(), "stop_seq").isEmpty()
        ):
            log.error("too many invalid events in a row; the monitor stops")
            self._consumer.stop()

    def _tally(self, parsed: DataFrame) -> DataFrame:
        sum_aggs = (
            *Parts.of(F.col("amount")).sums(),
            risk.fraud_count().alias("fraud_count"),
        )
        return traffic.count_arrivals_by_window(
            parsed, self._size_s, F.col("reject_reason").isNull(), *sum_aggs
        )

    def _close_windows(self, previous_state: DataFrame, batch_id: int) -> None:
        start = F.col("window_start")
        batch_totals = filter_not_null(self._tallies.read(batch_id), "window").select(
            F.timestamp_seconds(F.col("window") * self._size_s).alias("window_start"),
            *_SUM_COLUMNS,
        )
        # Events from earlier batches all arrived before these windows end, so none is still queued.
        flows = self._flows.read(batch_id).select(start, "growth")
        partial_sums = previous_state.unionByName(
            batch_totals, allowMissingColumns=True
        )
        partial_sums = partial_sums.unionByName(flows, allowMissingColumns=True)
        sum_aggs = (
            F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "earlier", "growth")
        )
        running_aggs = {
            "queue_depth": running_sum(F.zeroifnull("growth")),
            "total_processed": running_sum(F.zeroifnull("earlier") + F.col("events")),
        }
        running_totals = running(
            partial_sums.groupBy(start).agg(*sum_aggs),
            [],
            ["window_start"],
            running_aggs,
        )
        windows = filter_not_null(running_totals, "events")
        is_open = (
            start == partial_sums.filter(F.col("events") > 0).agg(F.max(start)).scalar()
        )

        report_columns = {
            "window_end": times.plus_seconds(start, self._size_s),
            "total_txns": F.col("events"),
            "total_amount": Parts.in_columns().in_cents(),
        }
        closed_windows = windows.filter(~is_open).join(
            self._rolling.read(batch_id), "window_start", "left"
        )
        previously_processed = F.col("total_processed") - F.col("events")
        open_window = windows.filter(is_open).withColumn(
            "earlier", previously_processed
        )
        run_concurrently(
            self._consumer.spark,
            lambda: self._reports.write(
                batch_id, closed_windows.withColumns(report_columns)
            ),
            lambda: self._open.supersede(batch_id, open_window),
        )


def run_monitor(
    spark: SparkSession,
    source: str,
    output: str | None,
    size_s: int = WINDOW_S,
    *,
    retries: int | None = None,
    file_format: str = "parquet",
    pace: Pace = DEFAULT_TRIGGER,
) -> Monitor:
    """Run a ``Monitor`` on the event files at ``source``, writing its tables to ``output``."""
    consumer = Consumer.at(spark, output, pace)
    events = read_ordered_stream(consumer, source, file_format)
    return Monitor(consumer, size_s, retries=retries).run(events)


def summarize_stream(
    events: DataFrame,
    consumer: Consumer,
    size_s: int = WINDOW_S,
    last_n: int = SAMPLE_SIZE,
) -> DataFrame:
    """Drain the stream, then report counts, runtime, throughput and latency in one row."""
    consumer.pin(size_s=size_s, last_n=last_n)
    arrival_counts = consumer.table("tallies", traffic.ARRIVAL_COUNTS_SCHEMA)
    samples = consumer.table("latency_samples", _SAMPLE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        latencies = valid_events(batch).select(*_SAMPLE_COLUMNS)
        combined = latencies.unionByName(samples.read_latest(before=batch_id))
        run_concurrently(
            consumer.spark,
            lambda: samples.supersede(batch_id, get_latest_events(combined, last_n)),
            lambda: arrival_counts.write(
                batch_id, traffic.count_arrivals_by_window(batch, size_s, is_valid())
            ),
        )

    projected_events = events.select(
        "seq", "arrival_ts", "timestamp", "category", "amount"
    )
    consumer.run(consumer.each_batch(projected_events, "summary", process_batch))
    return traffic.summarize_consumer_stats(
        arrival_counts.read_all(), samples.read_latest()
    )


def monitor_processing_time(
    events: DataFrame, consumer: Consumer, size_s: int = WINDOW_S
) -> DataFrame:
    """Report throughput and latency per processing-time window.

    The ``processing_`` percentiles measure the job's own latency, from the start of the micro-batch.
    The ``age_`` percentiles are measured from event time, so they show how old replayed events are.
    ``throughput`` is events per second of batch processing, which is the rate the job can sustain.
    """
    consumer.pin(size_s=size_s)
    metrics = consumer.table("readings", _METRICS_SCHEMA)
    read_at = F.col("read_at")
    batch_start = F.col("picked_up")
    timestamped_events = filter_valid_records(events).select(
        "event_ts",
        F.current_timestamp().alias("picked_up"),
        times.wall_clock().alias("read_at"),
    )
    window_start = times.window_start(read_at, size_s)
    busy_start = F.min(F.greatest(batch_start, window_start))
    # The clock has millisecond resolution, so add 1 ms to include the last tick in the busy time.
    busy_s = times.seconds_between(busy_start, F.max(read_at)) + 1e-3

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        window_metrics = batch.groupBy(window_start.alias("window_start")).agg(
            F.count("*").alias("events"),
            busy_s.alias("busy_s"),
            percentiles.kll_sketch_agg(
                times.micros_between(F.col("event_ts"), read_at)
            ).alias("latency"),
            percentiles.kll_sketch_agg(
                times.micros_between(batch_start, read_at)
            ).alias("processing"),
        )
        metrics.write(batch_id, window_metrics)

    consumer.run(consumer.each_batch(timestamped_events, "readings", process_batch))
    return (
        metrics.read_all()
        .groupBy("window_start")
        .agg(
            F.sum("events").alias("total_txns"),
            F.sum("busy_s").alias("busy_s"),
            *(
                percentiles.kll_merge_agg(F.col(name)).alias(name)
                for name in ("latency", "processing")
            ),
        )
        .select(
            "window_start",
            times.plus_seconds(F.col("window_start"), size_s).alias("window_end"),
            "total_txns",
            "busy_s",
            F.try_divide("total_txns", "busy_s").alias("throughput"),
            *percentiles.sketch_percentiles(F.col("latency"), prefix="age_"),
            *percentiles.sketch_percentiles(F.col("processing"), prefix="processing_"),
        )
    )
