"""Input table definitions, schemas, and batch and streaming readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import files
from tillwatch.record import RECORD_SCHEMA


@dataclass(frozen=True)
class Table:
    """A table stored under a data directory as a file or directory named ``<name>.parquet``."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream: existing files first, then new files as they are added."""
        return read_stream(spark, self.path(data_dir), self.schema)


EVENT_SCHEMA = f"seq bigint, run_id bigint, arrival_ts timestamp, {RECORD_SCHEMA}"

HISTORY = Table("txn_history", RECORD_SCHEMA)
DELIVERIES = Table(
    "txn_deliveries", f"change_id bigint, delivery_no bigint, {RECORD_SCHEMA}"
)
EVENTS = Table("txn_events", EVENT_SCHEMA)
MESSAGES = Table(
    "txn_messages", "message_id bigint, arrival_ts timestamp, payload string"
)
RUNS = Table(
    "producer_runs",
    "run_id bigint, started_at timestamp, traffic_pattern string, base_rate bigint, "
    "duration_s bigint, queue_size bigint",
)
SENDS = Table(
    "producer_sends",
    "send_id bigint, run_id bigint, sent_at timestamp, transaction_id string",
)
MERCHANTS = Table(
    "merchants",
    "merchant_id bigint, merchant_name string, category string, country string",
)
ALL_TABLES = (HISTORY, DELIVERIES, EVENTS, MESSAGES, RUNS, SENDS, MERCHANTS)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read payment records from a Parquet file or directory."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a file, or a directory that receives new files, as a stream.

    Each micro-batch reads new files oldest first, limited by ``files_per_batch`` if set, otherwise
    by ``bytes_per_batch`` if set. Files not written in arrival order must be sorted before a
    watermarked job reads them across multiple batches; ``streaming.feed`` handles this.
    """
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.load(path)


def read_event_stream(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream events from Parquet or JSON Lines files, filling in missing arrival times."""
    return with_arrival_time(
        read_stream(spark, path, EVENT_SCHEMA, file_format, files_per_batch)
    )


def with_arrival_time(events: DataFrame) -> DataFrame:
    """Fill null ``arrival_ts`` values with the ingestion time."""
    return events.withColumn(
        "arrival_ts", F.coalesce("arrival_ts", F.current_timestamp())
    )
