"""Write tables as Snappy-compressed Parquet."""

import logging
import re
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch import files

log = logging.getLogger(__name__)

CHUNK_SIZE = 500_000
DEFAULT_WRITE_PARTITIONS = 16
# Spark writes this marker file last, after all data is committed.
SUCCESS_MARKER = "_SUCCESS"
PARQUET_OPTIONS = {
    "compression": "snappy",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# Entries Spark creates in a table directory: data files, partition directories and markers.
_TABLE_ENTRY_PATTERN = re.compile(
    r"part-.*\.parquet|\w+=.*|_SUCCESS|_temporary|_(common_)?metadata|\..*\.crc|\.spark-staging-.*"
)


@dataclass(frozen=True)
class WriteResult:
    """The output path, row count and duration of a write, plus a DataFrame over the output."""

    path: str
    row_count: int
    runtime_s: float
    rows: DataFrame

    def data_files(self) -> list[str]:
        """List the Parquet files directly under the table directory, in partition order."""
        return sorted(
            files.glob_paths(self.rows.sparkSession, f"{self.path}/*.parquet"), key=len
        )


def write_table(
    df: DataFrame,
    path: str,
    *,
    chunk_size: int | None = None,
    partition_by: Sequence[str] = (),
) -> WriteResult:
    """Overwrite the table at ``path`` with ``df``, counting rows in the same pass.

    ``chunk_size`` limits the rows per file. ``partition_by`` lists the partition columns.
    """
    _check_safe_to_overwrite(df.sparkSession, path)
    start_time = time.monotonic()
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write.options(
        **PARQUET_OPTIONS,
        partitionOverwriteMode="static",
        maxRecordsPerFile=chunk_size or 0,
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    row_count = observation.get["rows"]
    runtime_s = time.monotonic() - start_time
    log.info("wrote %d rows to %s in %.2f s", row_count, path, runtime_s)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return WriteResult(path, row_count, runtime_s, written_df.select(*df.columns))


def write_chunked(
    df: DataFrame,
    path: str,
    partitions: int = DEFAULT_WRITE_PARTITIONS,
    chunk_size: int = CHUNK_SIZE,
) -> WriteResult:
    """Repartition round-robin and write files of at most ``chunk_size`` rows."""
    return write_table(df.repartition(partitions), path, chunk_size=chunk_size)


def overwrite_date_partitions(df: DataFrame, path: str, dates: DataFrame) -> None:
    """Overwrite date partitions with ``df``, leaving the table's other partitions unchanged.

    ``dates`` contains only the partition column. Dates with no rows in ``df`` are truncated.
    """
    (partition_col,) = dates.columns
    df.write.options(**PARQUET_OPTIONS, partitionOverwriteMode="dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_col
    )
    # Dynamic overwrite only replaces partitions that receive rows, so truncate the rest explicitly.
    for (empty_date,) in dates.join(df, partition_col, "anti").collect():
        write_table(
            df.drop(partition_col).limit(0), f"{path}/{partition_col}={empty_date}"
        )


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds anything but a Parquet table, so a typo can't wipe other data."""
    for entry in files.glob_paths(spark, f"{path}/*"):
        name = entry.rpartition("/")[2]
        if not _TABLE_ENTRY_PATTERN.fullmatch(name):
            raise ValueError(
                f"will not replace {path}, because {name} is no part of a table"
            )
