"""Rolling latency percentiles over the last N events per key, evaluated at each window end."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import settings
from tillwatch.functions import times
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.percentiles import sample_percentiles
from tillwatch.operators.ranking import ARRIVAL_ORDER, prune_old_events
from tillwatch.operators.running import running_count_if, running, running_sum
from tillwatch.operators.staging import StagedDataFrame, stage

# Sorting fewer latencies than this does not justify the overhead of a separate task and file.
_MAX_SORT_ROWS_PER_TASK = 5_000_000


class RollingSample:
    """The latest ``last_n`` latencies per key, as of the end of each window.

    Each window's latest events are collected into one row, and later steps operate on those rows.
    A key's events are split into blocks of ``last_n``, starting from the newest. A sample spans only
    windows that end in two adjacent blocks, which bounds each group at ``3 * last_n`` latencies and
    avoids replicating events for every window.
    """

    def __init__(
        self, events: DataFrame, keys: Sequence[str], size_s: int | None, last_n: int
    ):
        """``events`` must contain the ``keys``, ``arrival_ts``, ``seq`` and ``latency_us``.

        If ``size_s`` is None, it must also contain a ``window_start`` column that is consistent
        with arrival order, with nulls first.

        ``events`` is scanned twice, so stage it first if it is expensive to compute.
        """
        self._keys, self._last_n = list(keys), last_n
        if size_s is not None:
            window_start = times.window_start(F.col("arrival_ts"), size_s)
            events = events.withColumn("window_start", window_start)
        window_keys = [*keys, "window_start"]
        projected = events.select(*window_keys, *ARRIVAL_ORDER, "latency_us")
        window_arrays = stage(
            _collect_window_arrays(
                _limit_events_per_window(projected, window_keys, last_n),
                window_keys,
                last_n,
            )
        )
        self._windows = lookup_join(
            window_arrays.rows, _count_later_events(window_arrays, keys), window_keys
        )
        self._window_count = window_arrays.row_count

    def percentiles(self) -> DataFrame:
        """Return the percentiles and ``latency_count`` for each key and non-empty window."""
        end = F.size("latencies") - (F.col("later") - F.col("later_than_all"))
        sample = F.sort_array(
            _slice_ending_at(F.col("latencies"), end, F.lit(self._last_n))
        )
        return (
            self._block_pairs()
            .select("*", F.inline("windows"))
            .select(*self._keys, "window_start", sample.alias("held"))
            .select(
                "window_start",
                *self._keys,
                *sample_percentiles(F.col("held")),
                F.size("held").cast("long").alias("latency_count"),
            )
        )

    def tail(self) -> DataFrame:
        """Return the events in each key's sample as of its final window."""
        remaining_capacity = self._last_n - F.col("later")
        retained = _slice_ending_at(
            F.arrays_zip("arrival_us", "seq", "latency_us"),
            F.size("seq"),
            remaining_capacity,
        )
        arrival_ts = F.timestamp_micros("arrival_us").alias("arrival_ts")
        recent_events = self._windows.filter(remaining_capacity > 0).select(
            *self._keys, F.inline(retained)
        )
        return recent_events.select(*self._keys, arrival_ts, "seq", "latency_us")

    def _block_pairs(self) -> DataFrame:
        """Collect the windows ending in each block and the latencies needed for their samples."""
        spark = self._windows.sparkSession
        block_keys = [*self._keys, "block"]
        end_block = F.floor(F.col("later") / self._last_n)
        window_in_block = F.when(
            F.col("block") == end_block, F.struct("window_start", "later")
        )
        oldest_first = F.sort_array(
            F.collect_list(F.struct("later", "latency_us")), asc=False
        )
        # Sorting samples is CPU-heavy for its input size, so set the partition count explicitly.
        num_partitions = self._window_count * self._last_n // _MAX_SORT_ROWS_PER_TASK
        num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
        return (
            self._windows.withColumn(
                "block", F.explode(F.array(end_block, end_block - 1))
            )
            .filter(F.col("block") >= 0)
            .repartition(
                min(num_partitions, settings.get_shuffle_partitions(spark)), *block_keys
            )
            .groupBy(*block_keys)
            .agg(
                F.collect_list(window_in_block).alias("windows"),
                F.flatten(oldest_first["latency_us"]).alias("latencies"),
                F.min("later").alias("later_than_all"),
            )
        )


def _limit_events_per_window(
    events: DataFrame, window_keys: Sequence[str], last_n: int
) -> DataFrame:
    """Limit the events per window so that they can safely be collected into one row."""
    if (
        events.groupBy(*window_keys)
        .count()
        .filter(F.col("count") > 3 * last_n)
        .isEmpty()
    ):
        return events
    pruned = prune_old_events(stage(events), window_keys, last_n).rows
    ranked = running(pruned, window_keys, ARRIVAL_ORDER, {"place": running_count_if()})
    with_counts = lookup_join(ranked, pruned.groupBy(*window_keys).count(), window_keys)
    return with_counts.filter(F.col("place") > F.col("count") - last_n)


def _collect_window_arrays(
    events: DataFrame, window_keys: Sequence[str], last_n: int
) -> DataFrame:
    """Collect each window's latest ``last_n`` events into one array per column, in arrival order.

    Samples are taken at window ends, so a window's earlier events can never appear in a sample.
    """
    columns = {
        "arrival_us": F.unix_micros("arrival_ts"),
        "seq": F.col("seq"),
        # Spark uses a primitive array sort only if the element type is non-nullable.
        "latency_us": F.coalesce("latency_us", F.lit(0)),
    }
    event = F.struct(*(value.alias(name) for name, value in columns.items()))
    latest_events = _slice_ending_at(
        F.sort_array(F.collect_list(event)), F.count("*"), F.lit(last_n)
    )
    return (
        events.groupBy(*window_keys)
        .agg(latest_events.alias("latest"))
        .select(*window_keys, *(F.col("latest")[name].alias(name) for name in columns))
    )


def _count_later_events(
    window_arrays: StagedDataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``later`` per window: the number of events retained in the key's later windows."""
    age = -F.unix_micros(F.coalesce("window_start", times.min_timestamp()))
    sizes = window_arrays.rows.select(
        *keys, "window_start", age.alias("age"), F.size("seq").alias("size")
    )
    aggregates = {"later": running_sum(F.col("size"))}
    cumulative_counts = running(
        replace(window_arrays, rows=sizes), keys, ["age"], aggregates, earlier_only=True
    )
    return cumulative_counts.select(
        *keys, "window_start", F.zeroifnull("later").alias("later")
    )


def _slice_ending_at(values: Column, end: Column, max_length: Column) -> Column:
    """Return up to ``max_length`` array elements ending at 1-based position ``end`` (inclusive)."""
    length = F.least(end, max_length)
    return F.slice(values, (end - length + 1).cast("int"), length.cast("int"))
