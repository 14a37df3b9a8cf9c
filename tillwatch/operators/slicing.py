"""Range-partition skewed keys into slices so that multiple tasks can process one key.

Boundaries come from a sample. Given boundaries c1 < c2 < ..., slice 0 holds values below c1, slice
1 values equal to c1, slice 2 values between c1 and c2, and so on. A very frequent value is certain
to become a boundary, so it gets its own slice in which all rows tie.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch import settings
from tillwatch.operators.lookup import join_null_safe
from tillwatch.operators.search import with_bucket_index
from tillwatch.operators.staging import StagedDataFrame, stage

SLICE_COLUMN = "_slice"
IS_SPLIT_COLUMN = "_is_cut"

_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 20


def slice_skewed_keys(
    staged: StagedDataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Add ``SLICE_COLUMN`` and ``IS_SPLIT_COLUMN``, or return None if no key is skewed.

    A key is skewed if it is too large for one task and would also fill half a shuffle partition.
    """
    if staged.row_count <= settings.get_max_rows_per_task(staged.rows.sparkSession):
        return None
    boundaries = stage(_compute_slice_boundaries(staged, keys, order))
    return (
        _assign_slices(staged.rows, boundaries.rows, keys, order)
        if boundaries.row_count
        else None
    )


def is_tied_slice() -> Column:
    """Check whether the row is in a boundary slice, where all rows share the same sort key."""
    return F.col(SLICE_COLUMN) % 2 == 1


def _sort_key(order: Sequence[str]) -> Column:
    """Combine the order columns into one value so that each search step is a single comparison."""
    return F.struct(*order) if len(order) > 1 else F.col(order[0])


def _compute_slice_boundaries(
    staged: StagedDataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute an ascending array of slice boundaries for each skewed key.

    Sample size and boundary count are capped by the shuffle partition count, whatever the input size.
    """
    spark = staged.rows.sparkSession
    sample_size = (
        _SAMPLES_PER_SLICE
        * _SLICES_PER_PARTITION
        * settings.get_shuffle_partitions(spark)
    )
    fraction = min(1.0, sample_size / staged.row_count)
    slices_per_task = (
        settings.get_max_rows_per_task(spark) * fraction / _SAMPLES_PER_SLICE
    )
    return (
        staged.rows.select(*keys, *order)
        .sample(fraction, seed=0)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(F.col("_rank") % _SAMPLES_PER_SLICE == 0)
        .groupBy(*keys)
        .agg(F.collect_list(_sort_key(order)).alias("points"))
        .filter(F.size("points") >= max(slices_per_task, _SLICES_PER_PARTITION / 2))
        .select(*keys, F.sort_array(F.array_distinct("points")).alias("_cuts"))
    )


def _assign_slices(
    df: DataFrame, boundaries: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    max_bounds = boundaries.agg(F.max(F.size("_cuts"))).first()[0]
    if keys:
        df = join_null_safe(df, F.broadcast(boundaries), keys)
    else:
        df = df.withColumn("_cuts", boundaries.scalar())
    df = df.withColumn("_point", _sort_key(order))

    def reaches_bound(index: Column) -> Column:
        return F.get("_cuts", index) <= F.col("_point")

    bucket_index = F.col(SLICE_COLUMN)
    on_boundary = F.get("_cuts", bucket_index - 1).eqNullSafe(F.col("_point"))
    slice_columns = {
        SLICE_COLUMN: 2 * bucket_index - on_boundary.cast("int"),
        IS_SPLIT_COLUMN: F.col("_cuts").isNotNull(),
    }
    bucketed_df = with_bucket_index(df, SLICE_COLUMN, reaches_bound, max_bounds)
    return bucketed_df.withColumns(slice_columns).drop("_cuts", "_point")
