"""Capacity planning for a consumer and its queue, based on the producer send log."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.times import MICROS_PER_SECOND
from tillwatch.operators.running import running_max, running, running_sum
from tillwatch.operators.staging import stage

# Maps consumer rate (events per second) to queue capacity (events).
STANDARD_CONSUMER_CONFIGS = {100: 1_000, 1_000: 5_000, 10_000: 10_000}


def capacity_plan(
    sends: DataFrame, consumer_configs: Mapping[int, int] = STANDARD_CONSUMER_CONFIGS
) -> DataFrame:
    """Compute the queue size each config needs to avoid drops, per run and overall (null ``run_id``).

    This is the peak backlog: the largest excess of sends over consumer capacity in any interval.
    ``peak_at`` is when it is first reached. The slowest config that ``fits`` is ``recommended``.

    To avoid enumerating intervals, define slack as cumulative capacity minus cumulative sends. The
    worst interval ending at a given time starts where slack was highest, which is a running maximum.
    """
    sent_at_us = F.col("at")
    send_count = F.col("count")
    cumulative_sent = F.col("so_far")
    counts_by_time = stage(
        sends.select("run_id", F.unix_micros("sent_at").alias("at"))
        .groupingSets([["run_id", "at"], ["at"]], "run_id", "at")
        .count()
    )
    running_counts = stage(
        running(counts_by_time, ["run_id"], ["at"], {"so_far": running_sum(send_count)})
    )

    def compute_slack(rate: int, sent: Column) -> Column:
        """Return the slack, scaled by the per-microsecond rate's denominator to stay an integer."""
        return (
            sent_at_us * _rate_per_microsecond(rate).numerator
            - sent * _rate_per_microsecond(rate).denominator
        )

    def evaluate_config(rate: int, queue_size: int) -> Column:
        backlog = F.col(f"best_{rate}") - compute_slack(rate, cumulative_sent)
        scale = _rate_per_microsecond(rate).denominator
        peak = F.max(
            F.struct(
                F.ceil(backlog / scale).alias("queue"), (-sent_at_us).alias("countdown")
            )
        )
        return F.struct(
            F.lit(rate).cast("long").alias("consumer_rate"),
            F.lit(queue_size).cast("long").alias("queue_size"),
            F.max(cumulative_sent).alias("sent"),
            peak["queue"].alias("needed_queue"),
            F.timestamp_micros(-peak["countdown"]).alias("peak_at"),
            (peak["queue"] <= queue_size).alias("fits"),
        )

    max_slack_measures = {
        f"best_{rate}": running_max(compute_slack(rate, cumulative_sent - send_count))
        for rate in consumer_configs
    }
    rate = F.col("consumer_rate")
    min_sufficient_rate = F.min(F.when(F.col("fits"), rate)).over(
        Window.partitionBy("run_id")
    )
    return (
        running(running_counts, ["run_id"], ["at"], max_slack_measures)
        .groupBy("run_id")
        .agg(
            F.array(
                *(evaluate_config(*config) for config in consumer_configs.items())
            ).alias("outcomes")
        )
        .select("run_id", F.inline("outcomes"))
        .withColumn("recommended", rate.eqNullSafe(min_sufficient_rate))
    )


def _rate_per_microsecond(rate: int) -> Fraction:
    return Fraction(rate, MICROS_PER_SECOND)
