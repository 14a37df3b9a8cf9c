"""Retry limit that stops a consumer after too many consecutive failed events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.ranking import ARRIVAL_ORDER
from tillwatch.operators.running import running_count_if, running
from tillwatch.operators.staging import StagedDataFrame, stage
from tillwatch.sources.versions import UpsertTable
from tillwatch.streaming.consumer import Consumer

# ``forgiven`` counts the failures before the latest successful event.
_COUNT_SCHEMA = (
    "run_id bigint, processed bigint, rejected bigint, forgiven bigint, stop_seq bigint"
)


class RetryLimit:
    """Counts each run's events across batches, and stops it at ``limit`` consecutive failures."""

    def __init__(self, consumer: Consumer, limit: int):
        if limit < 1:
            raise ValueError("the retry limit must be at least 1")
        self._limit = limit
        self._counts = UpsertTable(consumer.table("counts", _COUNT_SCHEMA), "run_id")

    def admit(
        self, events: StagedDataFrame, is_failure: Column, batch_id: int
    ) -> DataFrame:
        """Return a batch's events up to and including the one that stops each run.

        Adds running counts per run: ``processed``, ``rejected`` and ``goods`` (this batch's successes).
        """
        previous_counts = self._counts.rows_of(
            events.rows.select("run_id").distinct(), before=batch_id
        )
        batch_counts = {
            "goods": running_count_if(~is_failure),
            "bads": running_count_if(is_failure),
        }
        run_counts = {
            "processed": F.zeroifnull("processed") + F.col("goods"),
            "rejected": F.zeroifnull("rejected") + F.col("bads"),
            "forgiven": F.zeroifnull("forgiven"),
        }
        with_counts = lookup_join(
            running(events, ["run_id"], ARRIVAL_ORDER, batch_counts),
            previous_counts,
            ["run_id"],
        )
        candidates = stage(
            with_counts.filter(F.col("stop_seq").isNull()).withColumns(run_counts)
        ).rows

        position = F.col("processed") + F.col("rejected")
        stop_position = F.col("last_place")
        consumed_events = lookup_join(
            candidates, self._stops(candidates.filter(is_failure)), ["run_id"]
        )
        consumed_events = consumed_events.filter(
            stop_position.isNull() | (position <= stop_position)
        )
        updated_counts = consumed_events.groupBy("run_id").agg(
            F.max("processed").alias("processed"),
            F.max("rejected").alias("rejected"),
            F.max(
                F.when(is_failure, F.col("forgiven")).otherwise(F.col("rejected"))
            ).alias("forgiven"),
            F.max(F.when(position == stop_position, F.col("seq"))).alias("stop_seq"),
        )
        self._counts.upsert(batch_id, updated_counts)
        return consumed_events.select(
            *events.rows.columns, "processed", "rejected", "goods"
        )

    def read(self) -> DataFrame:
        """Return each run's ``processed`` and ``rejected`` counts, and ``stop_seq`` if stopped."""
        return self._counts.read().drop("forgiven")

    def _stops(self, failures: DataFrame) -> DataFrame:
        """Return the position of the stopping event for each run that reaches the limit."""
        # Failures are consecutive exactly when they follow the same number of successful events.
        prior_failures = F.when(F.max("goods") == 0, F.max("forgiven")).otherwise(
            F.min("rejected") - 1
        )
        return (
            failures.groupBy("run_id", "processed")
            .agg(
                (prior_failures + self._limit).alias("fatal"),
                F.max("rejected").alias("reached"),
            )
            .filter(F.col("reached") >= F.col("fatal"))
            .groupBy("run_id")
            .agg(F.min(F.col("processed") + F.col("fatal")).alias("last_place"))
        )
