"""Top-N, deduplication and latest-record selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch import settings
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.running import running_count_if, running, running_sum
from tillwatch.operators.staging import StagedDataFrame, stage

ARRIVAL_ORDER = ("arrival_ts", "seq")

_TICK_MS = 100


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    places: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``places`` rows per key, numbered from 1 in ``rank_col``.

    For limits up to 1,000, Spark applies the limit in each map task before the shuffle, so even a
    heavily skewed key shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= places)


def first_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_n_per_key(rows, keys, order_by, 1, "_place").drop("_place")


def first_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate by transaction id, keeping the earliest arrival and all events with a null id."""
    fallback_key = F.when(F.col("transaction_id").isNull(), F.col("seq"))
    return first_per_key(events, ["transaction_id", fallback_key], ARRIVAL_ORDER)


def get_latest_events(events: DataFrame, last_n: int) -> DataFrame:
    """Return the latest ``last_n`` events overall, ranked by ``recency`` (1 is the newest).

    Counts per time bucket give an arrival cutoff, which is pushed down to the scan. The remaining
    rows are ranked in parallel, so even many tied timestamps do not end up in a single task.
    """
    (cutoff_us,) = _compute_arrival_cutoffs(events, [], last_n).first()
    recent_events = events.filter(
        F.col("arrival_ts") >= F.timestamp_micros(F.lit(cutoff_us or 0))
    )
    return get_latest_events_per_key(recent_events, [], last_n)


def get_latest_events_per_key(
    events: DataFrame, keys: Sequence[str], last_n: int
) -> DataFrame:
    """Return the latest ``last_n`` events per key, ranked by ``recency``."""
    # Bitwise NOT reverses integer sort order and, unlike negation, cannot overflow.
    sort_keys = {
        "_age": F.bitwise_not(F.unix_micros("arrival_ts")),
        "_age_on_tie": F.bitwise_not("seq"),
    }
    ranked = running(
        events.withColumns(sort_keys),
        keys,
        list(sort_keys),
        {"recency": running_count_if()},
    )
    return ranked.filter(F.col("recency") <= last_n).drop(*sort_keys)


def prune_old_events(
    events: StagedDataFrame, keys: Sequence[str], last_n: int
) -> StagedDataFrame:
    """Drop events in time buckets that contain none of their key's latest ``last_n`` events.

    Pruning is skipped if all events fit in one task, where ranking is cheaper than the extra pass.
    """
    if events.row_count <= settings.get_max_rows_per_task(events.rows.sparkSession):
        return events
    with_cutoffs = lookup_join(
        events.rows, _compute_arrival_cutoffs(events.rows, keys, last_n), keys
    )
    return stage(
        with_cutoffs.filter(F.unix_micros("arrival_ts") >= F.col("since")).drop("since")
    )


def _compute_arrival_cutoffs(
    events: DataFrame, keys: Sequence[str], last_n: int
) -> DataFrame:
    """Compute ``since`` per key: the start of the time bucket of its ``last_n``-th latest event."""
    buckets = events.groupBy(
        *keys, (-F.floor(F.unix_millis("arrival_ts") / _TICK_MS)).alias("age")
    )
    cumulative_counts = running(
        stage(buckets.count()), keys, ["age"], {"reached": running_sum(F.col("count"))}
    )
    recent_buckets = cumulative_counts.filter(
        F.col("reached") - F.col("count") < last_n
    )
    return recent_buckets.groupBy(*keys).agg(
        (-F.max("age") * _TICK_MS * 1_000).alias("since")
    )
