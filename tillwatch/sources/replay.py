"""Replay stored events into a feed directory in their original arrival order."""

import time

from pyspark.sql import DataFrame

from tillwatch import files
from tillwatch.operators.ranking import ARRIVAL_ORDER
from tillwatch.sources.sinks import write_table


class EventReplay:
    """Range-partitions events into files by arrival and publishes them to a feed incrementally.

    Use it to replay a day through a streaming job in bounded batches, or to simulate an outage.
    """

    def __init__(self, events: DataFrame, feed: str, file_count: int):
        self._spark = events.sparkSession
        self._feed = feed
        partitioned_df = events.repartitionByRange(file_count, *ARRIVAL_ORDER)
        # Spark numbers the files by partition, so their names sort in arrival order.
        self._waiting = write_table(
            partitioned_df, files.new_output_path(self._spark, "replay")
        ).data_files()
        self._clock_ms = 0

    @property
    def files_left(self) -> int:
        """The number of files not yet published."""
        return len(self._waiting)

    def release(self, file_count: int | None = None) -> None:
        """Publish the next ``file_count`` files to the feed, or all remaining files if None."""
        paths = self._waiting[:file_count]
        self._waiting = self._waiting[len(paths) :]
        for path in paths:
            # The file source orders files by modification time, so each must be unique.
            self._clock_ms = max(self._clock_ms + 1, time.time_ns() // 1_000_000)
            name = path.rpartition("/")[2]
            files.publish_atomically(
                self._spark, path, f"{self._feed}/{name}", self._clock_ms
            )
