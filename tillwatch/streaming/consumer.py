"""Run streaming jobs and manage their output tables, checkpoints and query lifecycle."""

import logging
import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch import files, settings
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import filter_valid_records
from tillwatch.sources.versions import Versions

log = logging.getLogger(__name__)

_POLL_INTERVAL_S = 1
# A query copies the session config when it starts, so config overrides must not overlap.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming job.

    ``files_per_batch`` limits the micro-batch size; if unset, ``spark.tillwatch.batchBytes`` does.
    Without ``interval``, the job stops after processing all available input. With one, such as
    ``"10 seconds"``, it polls for new input at that interval until stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


DEFAULT_TRIGGER = Pace()


@dataclass(frozen=True)
class Consumer:
    """A streaming job's directory and trigger settings. ``runs_once`` jobs are never resumed."""

    spark: SparkSession
    folder: str
    interval: str | None = None
    files_per_batch: int | None = None
    runs_once: bool = False
    _feeders: list[DataStreamWriter] = field(default_factory=list, repr=False)
    _stopping: threading.Event = field(default_factory=threading.Event, repr=False)

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str | None, trigger: Pace = DEFAULT_TRIGGER
    ) -> "Consumer":
        """Create a consumer that resumes in ``folder``, or uses a new shared directory if None."""
        runs_once = folder is None and trigger == DEFAULT_TRIGGER
        folder = folder or files.new_output_path(spark, "stream")
        return cls(spark, folder, trigger.interval, trigger.files_per_batch, runs_once)

    def pin(self, **parameters: int | None) -> None:
        """Persist the parameters that saved state depends on; raise if they differ on restart."""
        path = f"{self.folder}/_progress/parameters.json"
        if not files.json_exists(self.spark, path):
            files.write_json(self.spark, path, parameters)
        elif (pinned := files.read_json(self.spark, path)) != parameters:
            raise ValueError(
                f"{self.folder} was started with {pinned}, not with {parameters}"
            )

    def clock(self, name: str, batch_id: int) -> int | None:
        """Return the high-water mark up to and including ``batch_id``, if there is one."""
        path = self._clock_path(name, batch_id)
        return files.read_json(self.spark, path) if batch_id >= 0 else None

    def advance_clock(
        self, name: str, batch_id: int, batch_max: int | None
    ) -> int | None:
        """Update the high-water mark with a batch's maximum and return the previous mark."""
        previous = self.clock(name, batch_id - 1)
        updated = max(
            (value for value in (previous, batch_max) if value is not None),
            default=None,
        )
        files.write_json(self.spark, self._clock_path(name, batch_id), updated)
        return previous

    def table(self, name: str, schema: str) -> Versions:
        """Return an output table versioned by micro-batch, so batch replays are idempotent."""
        return Versions(self.spark, f"{self.folder}/{name}", schema)

    def append(self, stream: DataFrame, name: str) -> DataStreamWriter:
        """Build a sink that appends the stream to a Parquet table exactly once."""
        return (
            self._writer(stream, name)
            .format("parquet")
            .option("path", f"{self.folder}/{name}")
        )

    def appended(self, stream: DataFrame, name: str) -> DataFrame:
        """Read the rows that the ``append`` sink has committed so far."""
        return self.spark.read.schema(stream.schema.toDDL()).parquet(
            f"{self.folder}/{name}"
        )

    def each_batch(
        self,
        stream: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        """Build a sink that calls ``process_batch`` with each micro-batch and its batch ID."""
        return self._writer(stream, name).foreachBatch(process_batch)

    def feed_from(self, sink: DataStreamWriter) -> None:
        """Register an upstream sink that prepares input for the other sinks in the next ``run``."""
        self._feeders.append(sink)

    def run(self, *sinks: DataStreamWriter) -> None:
        """Run the sinks concurrently until all terminate. If one fails, the others are stopped."""
        upstream = self._feeders.copy()
        self._feeders.clear()
        try:
            for sink_group in (
                [[*upstream, *sinks]] if self.interval else [upstream, sinks]
            ):
                self._run_together(sink_group)
        finally:
            self._stopping.clear()

    def stop(self) -> None:
        """Signal ``run`` to stop. Safe to call from any thread, including a batch callback."""
        self._stopping.set()

    def _run_together(self, sinks: Sequence[DataStreamWriter]) -> None:
        stream_settings = {
            # Fixed on the first run, because it also sets the number of state store partitions.
            settings.SHUFFLE_PARTITIONS_KEY: settings.get_shuffle_partitions(
                self.spark
            ),
            # Merge sessions before the shuffle so a hot key does not overload one task.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        }
        with ExitStack() as cleanup:
            active = []
            with _QUERY_START_LOCK, settings.overridden(self.spark, stream_settings):
                for sink in sinks:
                    active.append(sink.start())
                    cleanup.callback(_stop_query, active[-1])
            while active and not self._stopping.is_set():
                active = [
                    query
                    for query in active
                    if not query.awaitTermination(_POLL_INTERVAL_S)
                ]

    def write(self, stream: DataFrame, name: str) -> DataFrame:
        """Run a single append-only query and return its output table."""
        self.run(self.append(stream, name))
        return self.appended(stream, name)

    def write_finished(
        self,
        stream: DataFrame,
        name: str,
        schema: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Like ``write``, but apply ``transform`` to each output batch of a stateful stream."""
        table = self.table(name, schema)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark commits state only when a batch is consumed, so materialize it even on replay.
            table.write(batch_id, transform(stage(batch_df).rows))

        self.run(self.each_batch(stream, name, process_batch))
        return table.read_all()

    def _clock_path(self, name: str, batch_id: int) -> str:
        return f"{self.folder}/_progress/{name}-clock/{batch_id}.json"

    def _writer(self, stream: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.folder}/_progress/{name}"
        return stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
            **trigger
        )


def with_arrival_watermark(events: DataFrame, lateness_s: int = 0) -> DataFrame:
    """Filter to valid events and watermark ``arrival_ts`` with a delay of ``lateness_s`` seconds.

    A queue delivers in arrival order, so a delay is only needed when merging out-of-sync queues.
    """
    return filter_valid_records(events).withWatermark(
        "arrival_ts", f"{lateness_s} seconds"
    )


def _stop_query(query: StreamingQuery) -> None:
    query.stop()
    dropped = sum(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if dropped:
        log.warning(
            "input came out of arrival order: %d updates missed a closed window",
            dropped,
        )
