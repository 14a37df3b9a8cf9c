"""Stream ingestion: decoding, quarantine and deduplication."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.concurrency import run_concurrently
from tillwatch.functions import times
from tillwatch.functions.payloads import decode_record, finite_or_null
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.ranking import ARRIVAL_ORDER, first_deliveries
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import is_valid, reject_reason, filter_not_null
from tillwatch.record import RECORD_SCHEMA
from tillwatch.sources.tables import EVENT_SCHEMA
from tillwatch.streaming.consumer import Consumer

_MESSAGE_SCHEMA = f"message_id bigint, arrival_ts timestamp, {RECORD_SCHEMA}"


@dataclass(frozen=True)
class IngestTables:
    """The accepted and rejected output tables of an ingestion job."""

    accepted: DataFrame
    rejected: DataFrame


class Quarantine:
    """A job's table of invalid events, each with its reject reason."""

    def __init__(self, consumer: Consumer):
        self._table = consumer.table(
            "quarantine", f"{EVENT_SCHEMA}, reject_reason string"
        )

    def take_from(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine the invalid events in a micro-batch."""
        rejected_df = batch_df.filter(~is_valid()).withColumn(
            "reject_reason", reject_reason()
        )
        self._table.write(batch_id, rejected_df)

    def take_parsed(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Quarantine the rejected events in the output of ``parse_events``."""
        self._table.write(
            batch_id, filter_not_null(parsed_df, "reject_reason").select("record.*")
        )

    def read(self) -> DataFrame:
        """Read all quarantined events."""
        return self._table.read_all()


def parse_events(
    batch_df: DataFrame, *columns: Column | str, reason: Column | None = None
) -> DataFrame:
    """Parse a batch and prune its columns for staging, so it is read and parsed only once.

    Every row has the arrival order columns, ``columns`` and ``reject_reason``. ``event_ts`` is set
    only for accepted events, and the full ``record`` struct only for rejected events.
    """
    flagged_df = batch_df.withColumn(
        "reject_reason", reject_reason() if reason is None else reason
    )
    is_accepted = F.col("reject_reason").isNull()
    return flagged_df.select(
        *ARRIVAL_ORDER,
        *columns,
        "reject_reason",
        F.when(is_accepted, times.parse_valid_timestamp(F.col("timestamp"))).alias(
            "event_ts"
        ),
        F.when(~is_accepted, F.struct(*flagged_df.columns)).alias("record"),
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Filter the output of ``parse_events`` to accepted events and add ``latency_us``."""
    latency = times.micros_between(F.col("event_ts"), F.col("arrival_ts"))
    accepted_df = parsed_df.filter(F.col("reject_reason").isNull()).drop(
        "reject_reason", "record"
    )
    return accepted_df.withColumn("latency_us", latency)


def route_events(events: DataFrame, consumer: Consumer) -> IngestTables:
    """Route each event to exactly one of two tables: valid events or quarantine."""
    events_table = consumer.table("events", EVENT_SCHEMA)
    quarantine = Quarantine(consumer)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            consumer.spark,
            lambda: events_table.write(batch_id, batch_df.filter(is_valid())),
            lambda: quarantine.take_from(batch_df, batch_id),
        )

    consumer.run(consumer.each_batch(events, "intake", process_batch))
    return IngestTables(events_table.read_all(), quarantine.read())


def deduplicate_events(events: DataFrame, consumer: Consumer) -> IngestTables:
    """Keep the first valid event per transaction ID, no matter how late duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary event within a batch and shuffle all its duplicates
    to one task. Keyed state is therefore only used to identify IDs seen in earlier batches.
    """
    events_table = consumer.table("events", EVENT_SCHEMA)
    quarantine = Quarantine(consumer)

    def process_batch(unseen_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            consumer.spark,
            lambda: events_table.write(
                batch_id, first_deliveries(unseen_df.filter(is_valid()))
            ),
            lambda: quarantine.take_from(unseen_df, batch_id),
        )

    _foreach_batch_with_new_keys(
        events, F.when(is_valid(), F.col("transaction_id")), consumer, process_batch
    )
    return IngestTables(events_table.read_all(), quarantine.read())


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages to typed records with a ``reject_reason``; keep payloads only if rejected."""
    reason = F.when(F.col("record").isNull(), "malformed").otherwise(reject_reason())
    return (
        messages.withColumn("record", decode_record(F.col("payload")))
        .select("*", "record.*")
        .withColumn("amount", finite_or_null(F.col("amount")))
        .withColumn("reject_reason", reason)
        .withColumn(
            "payload", F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
        )
        .drop("record")
    )


def ingest_messages(messages: DataFrame, consumer: Consumer) -> IngestTables:
    """Decode JSON messages into a typed table and a quarantine, deduplicating by message ID."""
    events_table = consumer.table("events", _MESSAGE_SCHEMA)
    quarantine_table = consumer.table(
        "quarantine", f"{_MESSAGE_SCHEMA}, reject_reason string, payload string"
    )

    def process_batch(unseen_df: DataFrame, batch_id: int) -> None:
        # Duplicate messages match on every column, so distinct() is sufficient.
        deduped_df = stage(decode_messages(unseen_df).distinct()).rows
        events_table.write(batch_id, deduped_df.filter(F.col("reject_reason").isNull()))
        quarantine_table.write(batch_id, filter_not_null(deduped_df, "reject_reason"))

    _foreach_batch_with_new_keys(messages, F.col("message_id"), consumer, process_batch)
    return IngestTables(events_table.read_all(), quarantine_table.read_all())


def _foreach_batch_with_new_keys(
    stream: DataFrame,
    key: Column,
    consumer: Consumer,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run ``process_batch`` on each batch's rows whose key is null or unseen in earlier batches.

    The state store keeps a count per key and never evicts it. A key was seen before if that count
    exceeds its row count in the batch, so the cost per batch does not grow with history.
    """
    keyed_df = stream.withColumn("key", key)
    total_count = F.col("count")
    key_counts = filter_not_null(keyed_df, "key").groupBy("key").count()

    def process_new_keys(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage(batch_df).rows
        records = staged_df.filter(total_count.isNull())
        if batch_id:
            prior_count = F.sum(F.coalesce(total_count, F.lit(-1))).alias("earlier")
            seen_keys = (
                filter_not_null(staged_df, "key")
                .groupBy("key")
                .agg(prior_count)
                .filter(F.col("earlier") > 0)
            )
            records = lookup_join(records, seen_keys, ["key"], "anti")
        process_batch(records.select(*stream.columns), batch_id)

    rows_and_counts = keyed_df.unionByName(key_counts, allowMissingColumns=True)
    consumer.run(
        consumer.each_batch(rows_and_counts, "intake", process_new_keys).outputMode(
            "update"
        )
    )
