"""Per-run stream consumer: windows, category metrics, latency, retries and final statistics.

Windows are event-driven rather than clock-aligned. A run's first window opens with its first event.
The first valid event that arrives at least one window duration later is the last in that window and
opens the next. A window is therefore reported as soon as it is complete, and is never empty.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import settings
from tillwatch.concurrency import run_concurrently
from tillwatch.functions import money, times
from tillwatch.functions.money import PARTS_SCHEMA, Parts
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.percentiles import PERCENTILES, SAMPLE_SIZE, sample_percentiles
from tillwatch.operators.rolling import RollingSample
from tillwatch.operators.running import running_max, running, running_sum
from tillwatch.operators.staging import stage
from tillwatch.operators.windows import WINDOW_S
from tillwatch.plans.runs import RETRY_LIMIT
from tillwatch.sources.versions import UpsertTable
from tillwatch.streaming.consumer import DEFAULT_TRIGGER, Consumer, Pace
from tillwatch.streaming.feed import read_ordered_stream
from tillwatch.streaming.intake import Quarantine, accepted, parse_events
from tillwatch.streaming.retries import RetryLimit

_WINDOW_KEYS = ["run_id", "window_start"]
# Range join bin size: an event is compared only with the windows that overlap its block.
_EVENTS_PER_BLOCK = 256
_SUM_COLUMNS = ("payments", *Parts._fields)
_CATEGORY_METRICS = ("count", "total", "avg", "max")
_HEALTH_COLUMNS = ("processed", "rejected", "throughput", *PERCENTILES)
_HEALTH_SCHEMA = "processed bigint, rejected bigint, throughput double, p50 double, p95 double, p99 double"
_STATE_SCHEMA = (
    "run_id bigint, window_start timestamp, first_valid timestamp, last_valid timestamp, "
    "windows_flushed bigint, sample array<bigint>, "
    f"sums array<struct<category string, largest double, payments bigint, {PARTS_SCHEMA}>>"
)
_REPORT_SCHEMA = (
    "run_id bigint, window_start timestamp, window_end timestamp, "
    "categories map<string, struct<count bigint, total double, avg double, max double>>, "
    f"total_txns bigint, total_amount double, queue_depth bigint, {_HEALTH_SCHEMA}"
)
_FINAL_SCHEMA = (
    f"run_id bigint, {_HEALTH_SCHEMA}, stop_seq bigint, windows_flushed bigint"
)


class RunConsumer:
    """Consumes all runs of a stream in a single pass.

    State between batches is one row per run: its open window's sums and its latest latencies. A
    batch reads and upserts state only for the runs it contains.
    """

    def __init__(
        self,
        consumer: Consumer,
        size_s: int = WINDOW_S,
        retries: int = RETRY_LIMIT,
        last_n: int = SAMPLE_SIZE,
    ):
        consumer.pin(size_s=size_s, retries=retries, last_n=last_n)
        self._consumer = consumer
        self._size_s = size_s
        self._last_n = last_n
        self._limit = RetryLimit(consumer, retries)
        self._quarantine = Quarantine(consumer)
        self._states = UpsertTable(consumer.table("runs", _STATE_SCHEMA), "run_id")
        self._reports = consumer.table("reports", _REPORT_SCHEMA)
        self._finals = consumer.table("final_statistics", _FINAL_SCHEMA)

    def run(self, events: DataFrame) -> "RunConsumer":
        """Consume until the input is drained or the job is stopped, then write final statistics."""
        self._consumer.run(self._consumer.each_batch(events, "runs", self._advance))
        for last_batch_id in self._reports.numbers()[-1:]:
            runs = self._limit.read().join(self._states.read(), "run_id")
            latency_columns = sample_percentiles(F.sort_array("sample"))
            self._finals.write(
                last_batch_id,
                runs.select("*", _compute_throughput("last_valid"), *latency_columns),
            )
        return self

    def reports(self) -> DataFrame:
        """Return one nested row per closed window. Can be read while the job is running."""
        return self._reports.read_all()

    def final_statistics(self) -> DataFrame:
        """Return one row of statistics per run, as of the last time the job ended."""
        return self._finals.read_latest()

    def flat(self) -> DataFrame:
        """Return a row per closed window and category, plus a summary row per run with both null."""
        metrics = (
            F.col("value")[name].alias(f"category_{name}") for name in _CATEGORY_METRICS
        )
        windows = self.reports().select("*", F.explode("categories"))
        windows = windows.select(
            *_WINDOW_KEYS,
            "window_end",
            F.col("key").alias("category"),
            *metrics,
            *_HEALTH_COLUMNS,
        )
        final_stats = self.final_statistics().drop("windows_flushed")
        return windows.unionByName(final_stats, allowMissingColumns=True)

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        spark = self._consumer.spark
        is_failure = F.col("reject_reason").isNotNull()
        parsed = stage(parse_events(batch, "run_id", "category", "amount"))
        consumed_events = self._limit.admit(parsed, is_failure, batch_id)
        runs = self._runs_before(consumed_events, batch_id)
        valid_events = accepted(consumed_events)
        closed_windows = _find_closed_windows(valid_events, runs, self._size_s)
        windowed = _assign_windows(valid_events, closed_windows, runs)

        sums, rolling, depths, _ = run_concurrently(
            spark,
            lambda: _aggregate_category_sums(windowed, runs),
            lambda: RollingSample(
                _combine_latency_samples(windowed, runs), ["run_id"], None, self._last_n
            ),
            lambda: _compute_queue_depths(windowed, closed_windows, self._size_s),
            lambda: self._quarantine.take_parsed(consumed_events, batch_id),
        )
        reports = (
            depths.join(sums, _WINDOW_KEYS)
            .join(rolling.percentiles(), _WINDOW_KEYS)
            .join(runs.select("run_id", "first_valid"), "run_id")
            .select(
                "*", *_build_window_metric_columns(), _compute_throughput("window_end")
            )
        )
        run_concurrently(
            spark,
            lambda: self._reports.write(batch_id, reports),
            lambda: self._states.upsert(
                batch_id, _update_run_state(runs, closed_windows, sums, rolling.tail())
            ),
        )

    def _runs_before(self, consumed_events: DataFrame, batch_id: int) -> DataFrame:
        """Load the state of each run in the batch, updating its first and last valid arrivals.

        Adds ``goods`` (valid events in this batch) and the ``processed`` count after this batch.
        """
        valid_arrival = F.when(F.col("reject_reason").isNull(), F.col("arrival_ts"))
        batch_stats = stage(
            consumed_events.groupBy("run_id").agg(
                F.min("arrival_ts").alias("opened"),
                F.min(valid_arrival).alias("first"),
                F.max(valid_arrival).alias("last"),
                F.max("goods").alias("goods"),
                F.max("processed").alias("processed"),
            )
        )
        previous_state = self._states.rows_of(batch_stats, before=batch_id)
        updated_columns = {
            "window_start": F.coalesce("window_start", "opened"),
            "first_valid": F.least("first_valid", "first"),
            "last_valid": F.greatest("last_valid", "last"),
        }
        runs = batch_stats.rows.join(previous_state, "run_id", "left").withColumns(
            updated_columns
        )
        return stage(runs.select(*previous_state.columns, "goods", "processed")).rows


def consume_runs(
    spark: SparkSession,
    source: str,
    output: str | None,
    size_s: int = WINDOW_S,
    retries: int = RETRY_LIMIT,
    *,
    file_format: str = "parquet",
    pace: Pace = DEFAULT_TRIGGER,
) -> RunConsumer:
    """Consume the event files at ``source``, writing tables and checkpoints to ``output``."""
    consumer = Consumer.at(spark, output, pace)
    events = read_ordered_stream(consumer, source, file_format)
    return RunConsumer(consumer, size_s, retries).run(events)


def _find_closed_windows(
    valid_events: DataFrame, runs: DataFrame, size_s: int
) -> DataFrame:
    """Return the windows closed by a batch, with the running counts at their closing events.

    Each boundary depends on the previous one, so this is the only step that scans a run sequentially.
    It compares only arrival times, and processes one bounded chunk per task and iteration.
    """
    count_columns = ("processed", "rejected")
    chunk_id = F.floor(
        (F.col("goods") - 1) / settings.get_max_rows_per_task(valid_events.sparkSession)
    )
    arrivals = F.sort_array(
        F.collect_list(F.struct(*count_columns, "arrival_ts"))
    ).alias("arrivals")
    # A staged chunk is shuffled again when joined to its run, so stage only those after the first.
    chunks = [valid_events.filter(chunk_id == 0).groupBy("run_id").agg(arrivals)]
    max_chunk_id = runs.agg(F.max(chunk_id)).first()[0] or 0
    if max_chunk_id > 0:
        later_chunks = (
            valid_events.filter(chunk_id > 0)
            .groupBy("run_id", chunk_id.alias("stretch"))
            .agg(arrivals)
        )
        staged_chunks = stage(later_chunks).rows
        chunks += [
            staged_chunks.filter(F.col("stretch") == i)
            for i in range(1, max_chunk_id + 1)
        ]

    def build_window(start: Column, end: Column, *closing_counts: Column) -> Column:
        names = ("window_start", "window_end", *count_columns)
        fields = zip((start, end, *closing_counts), names, strict=True)
        return F.struct(*(value.alias(name) for value, name in fields))

    def append_if_closed(windows: Column, event: Column) -> Column:
        start = F.element_at(windows, -1)["window_end"]
        arrival = event["arrival_ts"]
        appended = F.array_append(
            windows,
            build_window(start, arrival, *(event[name] for name in count_columns)),
        )
        return F.when(arrival >= times.plus_seconds(start, size_s), appended).otherwise(
            windows
        )

    # Seed each run's accumulator with a sentinel window that ends where the open window starts.
    open_start = F.col("window_start")
    null_count = F.lit(None).cast("long")
    sentinel = F.array(build_window(open_start, open_start, null_count, null_count))
    run_windows = runs.select("run_id", sentinel.alias("windows"))
    updated_windows = F.coalesce(
        F.aggregate("arrivals", "windows", append_if_closed), "windows"
    ).alias("windows")
    for chunk in chunks:
        run_windows = stage(
            run_windows.join(chunk, "run_id", "left").select("run_id", updated_windows)
        ).rows
    return run_windows.select("run_id", F.inline("windows")).filter(
        F.col("processed").isNotNull()
    )


def _assign_windows(
    valid_events: DataFrame, closed_windows: DataFrame, runs: DataFrame
) -> DataFrame:
    """Assign each event its ``window_start``: the arrival time of the preceding closing event."""

    def get_block_id(column_name: str) -> Column:
        return F.floor(F.col(column_name) / _EVENTS_PER_BLOCK)

    blocks = (
        _compute_window_spans(closed_windows, runs)
        .withColumn(
            "block", F.explode(F.sequence(get_block_id("first"), get_block_id("last")))
        )
        .groupBy("run_id", "block")
        .agg(F.collect_list(F.struct("first", "window_start")).alias("windows"))
    )
    joined = lookup_join(
        valid_events.withColumn("block", get_block_id("processed")),
        blocks,
        ["run_id", "block"],
    )
    started_windows = F.filter(
        "windows", lambda window: window["first"] <= F.col("processed")
    )
    start = F.array_max(started_windows)["window_start"].alias("window_start")
    event_columns = (
        "processed",
        "event_ts",
        "arrival_ts",
        "latency_us",
        "category",
        "amount",
    )
    return stage(joined.select("run_id", start, *event_columns)).rows


def _compute_window_spans(closed_windows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each window's range of ``processed`` values in this batch, ``first`` to ``last``."""
    processed = F.col("processed")
    # The open window extends at least to the run's next event.
    open_windows = runs.select("run_id", (processed + 1).alias("last"))
    window_ends = closed_windows.select("run_id", processed.alias("last"), "window_end")
    window_ends = stage(window_ends.unionByName(open_windows, allowMissingColumns=True))
    previous_end_aggs = {
        "latest_end": running_max(F.col("window_end")),
        "taken": running_max(F.col("last")),
    }
    spans = running(
        window_ends, ["run_id"], ["last"], previous_end_aggs, earlier_only=True
    )
    start_offsets = runs.select(
        *_WINDOW_KEYS, (processed - F.col("goods")).alias("taken_earlier")
    )
    return lookup_join(spans, start_offsets, ["run_id"]).select(
        "run_id",
        F.coalesce("latest_end", "window_start").alias("window_start"),
        (F.coalesce("taken", "taken_earlier") + 1).alias("first"),
        "last",
    )


def _aggregate_category_sums(windowed: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate exact totals and per-category ``sums`` by window, including earlier batches."""
    amount = F.col("amount")
    previous_sums = runs.select(*_WINDOW_KEYS, F.inline("sums"))
    event_columns = {
        "largest": amount,
        "payments": F.lit(1),
        **Parts.of(amount).named(),
    }
    sum_aggs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    return stage(
        previous_sums.unionByName(
            windowed.withColumns(event_columns).select(*previous_sums.columns)
        )
        .groupBy(*_WINDOW_KEYS, "category")
        .agg(F.max("largest").alias("largest"), *sum_aggs)
        .groupBy(*_WINDOW_KEYS)
        .agg(
            F.collect_list(F.struct("category", "largest", *_SUM_COLUMNS)).alias(
                "sums"
            ),
            *sum_aggs,
        )
    ).rows


def _build_window_metric_columns() -> list[Column]:
    def build_category_entry(sums: Column) -> Column:
        count = sums["payments"]
        spend = Parts(*(sums[name] for name in Parts._fields))
        metrics = F.struct(
            count.alias("count"),
            spend.in_cents().alias("total"),
            spend.mean_in_cents(count).alias("avg"),
            money.to_cents(sums["largest"]).alias("max"),
        )
        return F.struct(sums["category"], metrics)

    return [
        F.map_from_entries(
            F.transform(F.sort_array("sums"), build_category_entry)
        ).alias("categories"),
        F.col("payments").alias("total_txns"),
        Parts.in_columns().in_cents().alias("total_amount"),
    ]


def _combine_latency_samples(windowed: DataFrame, runs: DataFrame) -> DataFrame:
    """Union the batch's latencies with the previous sample, which sorts first and has no window."""
    previous_sample = runs.select(
        "run_id", F.posexplode("sample").alias("seq", "latency_us")
    )
    previous_sample = previous_sample.withColumn("arrival_ts", times.min_timestamp())
    # Use ``processed`` as the sequence number so latencies can be sorted without their timestamps.
    batch_latencies = windowed.withColumnRenamed("processed", "seq")
    return batch_latencies.unionByName(previous_sample, allowMissingColumns=True)


def _compute_queue_depths(
    windowed: DataFrame, closed_windows: DataFrame, size_s: int
) -> DataFrame:
    """Add each closed window's queue depth: known events created but not yet received by its end."""
    # An event can be queued at a window end only if it predates its own window or closes it.
    start = F.col("window_start")
    closes_window = F.col("arrival_ts") >= times.plus_seconds(start, size_s)
    may_be_queued = (F.col("latency_us") > 0) & (
        (F.col("event_ts") < start) | closes_window
    )
    enqueue = ("event_ts", F.lit(1))
    dequeue = ("arrival_ts", F.lit(-1))
    depth_changes = windowed.filter(may_be_queued).select(
        "run_id", F.stack(F.lit(2), *enqueue, *dequeue).alias("window_end", "change")
    )
    timeline = closed_windows.unionByName(depth_changes, allowMissingColumns=True)
    timeline = stage(timeline.withColumn("at", F.unix_micros("window_end")))
    depth_agg = {"queue_depth": running_sum(F.col("change"))}
    depths = running(timeline, ["run_id"], ["at"], depth_agg, earlier_only=True)
    return depths.filter(F.col("change").isNull()).fillna(0, ["queue_depth"])


def _update_run_state(
    runs: DataFrame, closed_windows: DataFrame, sums: DataFrame, latencies: DataFrame
) -> DataFrame:
    progress = closed_windows.groupBy("run_id").agg(
        F.max("window_end").alias("latest_end"), F.count("*").alias("closed")
    )
    sorted_latencies = F.sort_array(F.collect_list(F.struct("seq", "latency_us")))
    samples = latencies.groupBy("run_id").agg(
        sorted_latencies["latency_us"].alias("sample")
    )
    return (
        runs.drop("sample", "sums")
        .join(progress, "run_id", "left")
        .withColumn("window_start", F.coalesce("latest_end", "window_start"))
        .withColumn(
            "windows_flushed", F.zeroifnull("windows_flushed") + F.zeroifnull("closed")
        )
        .join(sums, _WINDOW_KEYS, "left")
        .join(samples, "run_id", "left")
    )


def _compute_throughput(end_column: str) -> Column:
    runtime = times.seconds_between(F.col("first_valid"), F.col(end_column))
    return F.zeroifnull(F.try_divide("processed", runtime)).alias("throughput")
