"""Checkpoint intermediate results to shared storage and collect size metrics in the same pass."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tillwatch import files
from tillwatch.concurrency import run_concurrently

_WORD_BYTES = 8
_PARTITION_BYTES = 4 << 20


@dataclass(frozen=True)
class StagedDataFrame:
    """A materialized DataFrame with repeatable reads, its row count and estimated in-memory size."""

    rows: DataFrame
    row_count: int
    size_bytes: int


def stage(rows: DataFrame | StagedDataFrame) -> StagedDataFrame:
    """Eagerly materialize ``rows`` to a reliable checkpoint that survives executor loss."""
    if isinstance(rows, StagedDataFrame):
        return rows
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(files.get_shared_dir(rows.sparkSession))

    quoted_columns = (
        F.col("`" + name.replace("`", "``") + "`") for name in rows.columns
    )
    column_sizes = map(
        _estimate_value_bytes, quoted_columns, (field.dataType for field in rows.schema)
    )
    row_bytes = sum(column_sizes, F.lit(_WORD_BYTES).cast("long"))
    observation = Observation()
    checkpointed_df = rows.observe(
        observation,
        F.count("*").alias("rows"),
        F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes"),
        F.max(F.spark_partition_id()).alias("last_partition"),
    ).checkpoint()
    metrics = observation.get
    # Coalesce over-partitioned results, since each partition costs a task in every downstream step.
    target_partitions = max(sc.defaultParallelism, metrics["bytes"] // _PARTITION_BYTES)
    if not metrics["rows"] or metrics["last_partition"] > 2 * target_partitions:
        checkpointed_df = checkpointed_df.coalesce(target_partitions)
    return StagedDataFrame(checkpointed_df, metrics["rows"], metrics["bytes"])


def stage_all(*dfs: DataFrame) -> list[StagedDataFrame]:
    """Stage several independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *(partial(stage, df) for df in dfs))


def refresh_size_estimate(staged: StagedDataFrame) -> StagedDataFrame:
    """Round-trip the rows through Parquet so that Spark estimates their size from the files.

    A checkpoint inherits the size estimate of its source plan. In an iterative self-join, the
    number of digits in that estimate multiplies with each iteration, until planning takes hours.
    """
    spark = staged.rows.sparkSession
    path = files.new_output_path(spark, "staged")
    staged.rows.write.parquet(path)
    return replace(staged, rows=spark.read.schema(staged.rows.schema).parquet(path))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StringType | BinaryType):
        return _WORD_BYTES + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            _WORD_BYTES,
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return _WORD_BYTES * (2 + F.coalesce(F.array_size(value), F.lit(0)))
    if isinstance(kind, ArrayType | MapType):
        return _WORD_BYTES + F.coalesce(F.octet_length(F.to_json(value)), F.lit(0))
    return 3 * _WORD_BYTES if isinstance(kind, DecimalType) else _WORD_BYTES
