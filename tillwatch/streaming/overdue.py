"""Streaming reconciliation of the producers' send log against received events."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import MICROS_PER_SECOND
from tillwatch.operators.running import running_max, running
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import filter_not_null
from tillwatch.plans.runs import SEND_KEY
from tillwatch.sources.tables import SENDS
from tillwatch.streaming.consumer import Consumer

_RECEIPT_SCHEMA = "run_id bigint, transaction_id string, arrival_us bigint"


def write_overdue_sends(
    sends: DataFrame, events: DataFrame, consumer: Consumer, deadline_s: int = 10
) -> DataFrame:
    """Append each send not received by its deadline, once the latest arrival passes that deadline.

    A stream-stream join would wait for the slower of the two watermarks and drop sends that are
    logged late. Receipts are logged instead, so either stream may run ahead by any amount.
    Each batch reads the receipt log only as far back as its oldest pending send.
    """
    receipts_table = consumer.table("receipts", _RECEIPT_SCHEMA)
    pending_table = consumer.table("pending", SENDS.schema)
    overdue_table = consumer.table("overdue", SENDS.schema)
    sent_us = F.unix_micros("sent_at")
    arrival_us = F.col("arrival_us")
    deadline_us = deadline_s * MICROS_PER_SECOND

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_pending = pending_table.read_latest(before=batch_id)
        staged = stage(
            batch.unionByName(previous_pending, allowMissingColumns=True)
        ).rows
        min_sent_us, max_arrival_us = staged.agg(
            F.min(sent_us), F.max(arrival_us)
        ).first()
        receipts_table.write(batch_id, filter_not_null(staged, "arrival_us"))
        consumer.advance_clock("arrival", batch_id, max_arrival_us)

        receipts = receipts_table.read_numbered(
            _iter_batch_ids_since(consumer, batch_id, min_sent_us)
        )
        pending = filter_not_null(staged, "send_id").select(*previous_pending.columns)
        unmatched = _find_overdue_sends(
            pending, receipts.filter(arrival_us >= F.lit(min_sent_us)), deadline_us
        )
        unmatched = stage(unmatched).rows
        latest_arrival = F.lit(consumer.clock("arrival", batch_id))
        is_expired = (sent_us + deadline_us < latest_arrival).eqNullSafe(True)
        overdue_table.write(batch_id, unmatched.filter(is_expired))
        pending_table.supersede(batch_id, unmatched.filter(~is_expired))

    arrivals = events.select(*SEND_KEY, F.unix_micros("arrival_ts").alias("arrival_us"))
    combined = filter_not_null(sends, "transaction_id").unionByName(
        arrivals, allowMissingColumns=True
    )
    consumer.run(consumer.each_batch(combined, "matching", process_batch))
    return overdue_table.read_all()


def _iter_batch_ids_since(
    consumer: Consumer, batch_id: int, since_us: int | None
) -> Iterator[int]:
    """Yield the ids of batches that may contain receipts at or after ``since_us``, newest first."""
    for candidate_id in range(batch_id, -1, -1):
        max_arrival_us = consumer.clock("arrival", candidate_id)
        if max_arrival_us is None or since_us is None or max_arrival_us < since_us:
            return
        yield candidate_id


def _find_overdue_sends(
    sends: DataFrame, receipts: DataFrame, deadline_us: int
) -> DataFrame:
    """Return the sends whose next receipt is missing or late, without a pairwise join.

    A running maximum over negated timestamps finds the first receipt at or after each send.
    """
    timeline = sends.unionByName(
        filter_not_null(receipts, "transaction_id"), allowMissingColumns=True
    )
    timeline = timeline.withColumn(
        "countdown", -F.coalesce(F.unix_micros("sent_at"), "arrival_us")
    )
    next_receipt_agg = {"next_receipt": running_max(-F.col("arrival_us"))}
    is_on_time = F.col("countdown") - F.col("next_receipt") <= deadline_us
    return (
        running(timeline, SEND_KEY, ["countdown"], next_receipt_agg)
        .filter(F.col("send_id").isNotNull() & ~is_on_time.eqNullSafe(True))
        .select(*sends.columns)
    )
