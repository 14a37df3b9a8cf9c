"""Skew-resistant running sums and maxima per key.

A window function sorts all rows of a key in a single task. To avoid that, skewed keys are first
split into slices. Each slice computes its own window, then merges in the aggregate of the preceding
slices. Slice boundaries only affect load balancing, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.operators.lookup import find_skewed_keys, join_null_safe
from tillwatch.operators.slicing import (
    IS_SPLIT_COLUMN,
    SLICE_COLUMN,
    is_tied_slice,
    slice_skewed_keys,
)
from tillwatch.operators.staging import StagedDataFrame, stage

_SPLIT_JOIN_TYPES = ("anti", "semi")


@dataclass(frozen=True)
class RunningAggregate:
    """An input expression, its aggregate function, and a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    without_values: int | None = None

    def over(self, values: Column, frame: WindowSpec) -> Column:
        """Aggregate ``values`` over a window frame."""
        return F.coalesce(
            self.aggregate(values).over(frame), F.lit(self.without_values)
        )


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of non-null values, which is null until the first such value."""
    return RunningAggregate(value, F.sum, _add_null_safe)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of non-null values, which is null until the first such value."""
    return RunningAggregate(value, F.max, F.greatest)


def running_count_if(condition: Column | bool = True) -> RunningAggregate:
    """Define a running count of rows matching ``condition``, which is 0 until the first match."""
    return RunningAggregate(
        F.when(F.lit(condition), 1), F.sum, _add_null_safe, without_values=0
    )


def running(
    rows: DataFrame | StagedDataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    *,
    earlier_only: bool = False,
) -> DataFrame:
    """Add a running aggregate column per measure, partitioned by ``keys`` in ascending ``order``.

    The frame includes the current row and its ties. ``earlier_only`` excludes both, and requires
    ``order`` to be one integer column, or several columns with no ties. Order columns must not be
    null. Null keys form their own group, and empty ``keys`` treat the whole table as one group.

    Skew detection takes an extra scan of the key columns, and only rows with skewed keys are
    staged. Stage the input first if it is expensive to compute.
    """
    if isinstance(rows, StagedDataFrame) or not keys:
        return _accumulate_by_slice(stage(rows), keys, order, measures, earlier_only)
    frame = _window_frame(keys, order, earlier_only)
    skewed_keys = find_skewed_keys(rows, keys)
    if not skewed_keys.row_count:
        return _with_window_aggregates(rows, measures, frame)
    unskewed_df, skewed_df = (
        join_null_safe(rows, F.broadcast(skewed_keys.rows), keys, how)
        for how in _SPLIT_JOIN_TYPES
    )
    skewed_result = _accumulate_by_slice(
        stage(skewed_df), keys, order, measures, earlier_only
    )
    return _with_window_aggregates(unskewed_df, measures, frame).unionByName(
        skewed_result
    )


def _accumulate_by_slice(
    staged: StagedDataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    earlier_only: bool,
) -> DataFrame:
    sliced_df = slice_skewed_keys(staged, keys, order)
    if sliced_df is None:
        return _with_window_aggregates(
            staged.rows, measures, _window_frame(keys, order, earlier_only)
        )

    # Tied rows get their entire result from the slice offset, so they can be salted across tasks.
    salted_df = sliced_df.withColumn(
        "_spread", F.when(is_tied_slice(), F.spark_partition_id())
    )
    frame = _window_frame([*keys, SLICE_COLUMN, "_spread"], order, earlier_only)
    merged_columns = {
        name: measure.merge(
            F.col(f"_carried_{name}"), F.when(F.isnull("_spread"), F.col(name))
        )
        for name, measure in measures.items()
    }
    offsets = F.broadcast(
        _compute_slice_offsets(sliced_df, keys, measures, earlier_only)
    )
    return (
        join_null_safe(
            _with_window_aggregates(salted_df, measures, frame),
            offsets,
            [*keys, SLICE_COLUMN],
        )
        .withColumns(merged_columns)
        .drop(
            IS_SPLIT_COLUMN,
            SLICE_COLUMN,
            "_spread",
            *(f"_carried_{name}" for name in measures),
        )
    )


def _add_null_safe(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _window_frame(
    keys: Sequence[str], order: Sequence[str], earlier_only: bool
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    if not earlier_only:
        return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    if len(order) == 1:
        return window.rangeBetween(Window.unboundedPreceding, -1)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_window_aggregates(
    rows: DataFrame, measures: Mapping[str, RunningAggregate], frame: WindowSpec
) -> DataFrame:
    return rows.withColumns(
        {name: measure.over(measure.value, frame) for name, measure in measures.items()}
    )


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    earlier_only: bool,
) -> DataFrame:
    """Compute the aggregates carried into each slice. The result is small: one row per slice."""
    slice_totals = (
        sliced_df.filter(IS_SPLIT_COLUMN)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    preceding_frame = _window_frame(keys, [SLICE_COLUMN], earlier_only=True)
    tied_frame = _window_frame(keys, [SLICE_COLUMN], earlier_only)
    offset_columns = (
        F.when(is_tied_slice(), measure.over(F.col(name), tied_frame))
        .otherwise(measure.over(F.col(name), preceding_frame))
        .alias(f"_carried_{name}")
        for name, measure in measures.items()
    )
    return slice_totals.select(*keys, SLICE_COLUMN, *offset_columns)
