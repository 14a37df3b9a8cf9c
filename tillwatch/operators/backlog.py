"""Per-window backlog: the number of events created but not yet received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import times

FLOW_SCHEMA = "window_start timestamp, created bigint, received bigint, growth bigint"


def count_window_flows(events: DataFrame, size_s: int) -> DataFrame:
    """Count the valid events created and received per window, and the net change in backlog.

    An event enters the backlog only if it arrives in a later window than it was created in. The
    running sum of ``growth`` is the backlog at the end of each window.
    """
    event_window, arrival_window = (
        times.window_start(F.col(ts), size_s) for ts in ("event_ts", "arrival_ts")
    )
    window_pair_counts = events.groupBy(
        event_window.alias("made"), arrival_window.alias("arrived")
    ).count()
    count = F.col("count")
    zero = F.lit(0).cast("long")
    delayed_count = F.when(F.col("made") < F.col("arrived"), count).otherwise(zero)
    created_row = ("made", count, zero, delayed_count)
    received_row = ("arrived", zero, count, -delayed_count)
    unpivoted = F.stack(F.lit(2), *created_row, *received_row)
    return merge_flows(
        window_pair_counts.select(
            unpivoted.alias("window_start", "created", "received", "growth")
        )
    )


def merge_flows(flows: DataFrame) -> DataFrame:
    """Sum partial flow counts into one row per window."""
    sums = (F.sum(name).alias(name) for name in ("created", "received", "growth"))
    return flows.groupBy("window_start").agg(*sums)
