"""Per-user sessionization of streaming payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import money, risk
from tillwatch.operators.validity import filter_valid_records
from tillwatch.streaming.consumer import Consumer

_TIME_SCALE_FACTOR = 1_000


def write_user_sessions(
    events: DataFrame, consumer: Consumer, gap_s: int = 30
) -> DataFrame:
    """Append each session once more than ``gap_s`` seconds have passed since its last payment.

    Watermarks have millisecond precision but arrivals are in microseconds. Timestamps are therefore
    scaled by 1,000, and a 1 ms watermark delay makes the gap comparison strict (``>``, not ``>=``).
    """
    consumer.pin(gap_s=gap_s)
    scaled_arrival_ts = F.timestamp_millis(F.unix_micros("arrival_ts"))
    # A zero gap excludes events with a null user from sessions, but they still advance the watermark.
    gap = F.when(F.col("user_id").isNull(), "0 seconds").otherwise(
        f"{gap_s * _TIME_SCALE_FACTOR} seconds"
    )
    sessions = (
        filter_valid_records(events)
        .withColumn("clock", scaled_arrival_ts)
        .withWatermark("clock", "1 millisecond")
        .groupBy("user_id", F.session_window("clock", gap))
        .agg(
            F.min("arrival_ts").alias("session_start"),
            F.max("arrival_ts").alias("last_arrival"),
            F.count("*").alias("txn_count"),
            money.total(F.col("amount")).alias("total_amount"),
            risk.fraud_count().alias("fraud_count"),
        )
    )
    return consumer.write(sessions.drop("session_window"), "sessions")
