"""Latency percentiles: exact over any number of events, over a recent sample, or from a sketch.

Percentile p of n latencies is the value at zero-based index floor(n * p / 100) in ascending
order, without interpolation. Inputs are in microseconds and results are in milliseconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.ranking import (
    ARRIVAL_ORDER,
    get_latest_events_per_key,
    prune_old_events,
)
from tillwatch.operators.running import running, running_sum
from tillwatch.operators.staging import stage

PERCENTILES = {"p50": 50, "p95": 95, "p99": 99}
# Number of most recent latencies a monitor retains.
SAMPLE_SIZE = 10_000
# Gives a rank error of about 0.14% at 99% confidence, in under 50 KB.
_SKETCH_SIZE = 2_048


def exact_percentiles(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact percentiles and ``latency_count`` per key from a latency histogram.

    ``histogram`` holds an ``events`` count per ``latency_us``. No single task has to hold all of a
    key's latencies. Keys with a total count of 0 get zeros.
    """
    staged = stage(histogram)
    totals = staged.rows.groupBy(*keys).agg(F.sum("events").alias("latency_count"))
    cumulative_counts = running(
        staged, keys, ["latency_us"], {"reached": running_sum(F.col("events"))}
    )

    def compute_percentile(percent: int) -> Column:
        exceeds_index = F.col("reached") > _percentile_index(
            F.col("latency_count"), percent
        )
        return _micros_to_millis(F.min(F.when(exceeds_index, F.col("latency_us"))))

    return (
        lookup_join(cumulative_counts, totals, keys)
        .groupBy(*keys)
        .agg(
            *(
                compute_percentile(percent).alias(name)
                for name, percent in PERCENTILES.items()
            ),
            F.sum("events").alias("latency_count"),
        )
    )


def recent_percentiles(
    events: DataFrame, keys: Sequence[str], last_n: int
) -> DataFrame:
    """Compute percentiles over the latest ``last_n`` events per key, by arrival order."""
    projected = stage(events.select(*keys, *ARRIVAL_ORDER, "latency_us"))
    return (
        get_latest_events_per_key(
            prune_old_events(projected, keys, last_n).rows, keys, last_n
        )
        .groupBy(*keys)
        .agg(sorted_sample().alias("sample"))
        .select(*keys, *sample_percentiles(F.col("sample")))
    )


def sorted_sample() -> Column:
    """Aggregate: the latencies in ascending order. Use only on groups of bounded size."""
    return F.sort_array(F.collect_list("latency_us"))


def sample_percentiles(sample: Column) -> list[Column]:
    """Return percentile columns for an ascending array of latencies, or zeros if it is empty."""
    return [
        _micros_to_millis(
            F.get(sample, _percentile_index(F.size(sample), percent).cast("int"))
        ).alias(name)
        for name, percent in PERCENTILES.items()
    ]


def kll_sketch_agg(latency_us: Column) -> Column:
    """Aggregate: a KLL quantile sketch of bounded size."""
    return F.kll_sketch_agg_bigint(latency_us, _SKETCH_SIZE)


def kll_merge_agg(sketches: Column) -> Column:
    """Aggregate: the given KLL sketches merged into one."""
    return F.kll_merge_agg_bigint(sketches, _SKETCH_SIZE)


def sketch_percentiles(sketch: Column, prefix: str = "") -> list[Column]:
    """Return approximate percentile columns from a KLL sketch."""
    return [
        _micros_to_millis(
            F.kll_sketch_get_quantile_bigint(sketch, F.lit(percent / 100))
        ).alias(prefix + name)
        for name, percent in PERCENTILES.items()
    ]


def _percentile_index(count: Column, percent: int) -> Column:
    return F.floor(count.cast("long") * percent / 100)


def _micros_to_millis(micros: Column) -> Column:
    return F.coalesce(micros / 1_000, F.lit(0.0))
