"""Tuning settings, read from the Spark session config so they can be set with ``--conf``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES_KEY = "spark.tillwatch.batchBytes"
BROADCAST_BYTES_KEY = "spark.tillwatch.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.tillwatch.rowsPerTask"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(128 * 1024 * 1024)))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per key that a single task may process without skew handling."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "250000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, falling back to the number of cores.

    A cluster may temporarily have few executors, so its fallback is at least Spark's default.
    """
    if configured := spark.conf.get(SHUFFLE_PARTITIONS_KEY, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch. A single larger file may exceed it."""
    return int(spark.conf.get(BATCH_BYTES_KEY, str(32 * 1024**3)))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
