"""Read stored events in rate-limited micro-batches without losing any to the watermark.

Source files may not be in arrival order, but watermarked jobs need that order across batches. New
source data is therefore sorted into a per-job feed directory first, and the job reads its
micro-batches from there.
"""

import logging
import math
import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import files, settings
from tillwatch.operators.ranking import ARRIVAL_ORDER
from tillwatch.sources.sinks import write_table
from tillwatch.sources.tables import (
    EVENT_SCHEMA,
    EVENTS,
    Table,
    read_stream,
    with_arrival_time,
)
from tillwatch.sources.versions import Versions
from tillwatch.streaming.consumer import Consumer

log = logging.getLogger(__name__)

_ROWS_PER_FILE = 2_000_000


def read_unordered_stream(consumer: Consumer, table: Table, data_dir: str) -> DataFrame:
    """Read a table as a rate-limited stream, for jobs that don't depend on input order."""
    return _read_rate_limited_stream(consumer, table.path(data_dir), table.schema)


def read_ordered_events(consumer: Consumer, data_dir: str) -> DataFrame:
    """Read the events table in ``data_dir`` using ``read_ordered_stream``."""
    return read_ordered_stream(consumer, EVENTS.path(data_dir))


def read_ordered_stream(
    consumer: Consumer, source: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream the event files at ``source`` in rate-limited micro-batches ordered by arrival.

    Only files added later can contain events older than those already emitted. These late events
    are still emitted, and are also saved (see ``get_late_events``) in case their window has closed.
    """
    spark = consumer.spark
    feed_dir = f"{consumer.folder}/feed"
    source_df = with_arrival_time(read_stream(spark, source, EVENT_SCHEMA, file_format))
    if consumer.runs_once and files.total_bytes(
        spark, source
    ) <= settings.get_max_batch_bytes(spark):
        return source_df

    def sort_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not files.exists(spark, f"{feed_dir}/{batch_id}"):
            _write_sorted_batch(f"{feed_dir}/{batch_id}", batch_df, batch_id, consumer)

    with_path_df = source_df.withColumn("file", F.col("_metadata.file_path"))
    consumer.feed_from(consumer.each_batch(with_path_df, "feed", sort_batch))
    return _read_rate_limited_stream(consumer, f"{feed_dir}/*", EVENT_SCHEMA)


def get_late_events(consumer: Consumer) -> Versions:
    """Return the table of events that reached the source after newer events had been emitted."""
    return consumer.table("stragglers", EVENT_SCHEMA)


def _read_rate_limited_stream(consumer: Consumer, path: str, schema: str) -> DataFrame:
    spark = consumer.spark
    max_files = consumer.files_per_batch
    return read_stream(
        spark, path, schema, "parquet", max_files, settings.get_max_batch_bytes(spark)
    )


def _write_sorted_batch(
    folder: str, batch_df: DataFrame, batch_id: int, consumer: Consumer
) -> None:
    spark = consumer.spark
    arrival_us = F.unix_micros("arrival_ts")
    stats_df = batch_df.agg(
        F.count_distinct("file"), F.count("*"), F.min(arrival_us), F.max(arrival_us)
    )
    file_count, row_count, min_arrival_us, max_arrival_us = stats_df.first()
    high_water_mark = consumer.advance_clock("feed", batch_id, max_arrival_us)
    if row_count and high_water_mark is not None and min_arrival_us < high_water_mark:
        get_late_events(consumer).write(
            batch_id, batch_df.filter(arrival_us < high_water_mark)
        )
        log.warning(
            "events came out of arrival order; see %s/stragglers", consumer.folder
        )

    file_count = max(1, file_count, math.ceil(row_count / _ROWS_PER_FILE))
    partitioned_df = batch_df.drop("file").repartitionByRange(
        file_count, *ARRIVAL_ORDER
    )
    write_result = write_table(
        partitioned_df, f"{consumer.folder}/sorting/{uuid.uuid4().hex}"
    )
    # The file source orders by modification time. Publish the directory so files appear together.
    now_ms = time.time_ns() // 1_000_000
    for age_ms, path in enumerate(reversed(write_result.data_files())):
        files.set_modification_time(spark, path, now_ms - age_ms)
    files.publish_atomically(spark, write_result.path, folder, now_ms)
