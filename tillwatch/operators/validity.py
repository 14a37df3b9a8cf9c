"""Validation rules and filters for payment events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import times


def reject_reason() -> Column:
    """Return the first reason a record fails validation, or null if it is valid."""
    return (
        F.when(~times.is_readable(F.col("timestamp")), "bad_timestamp")
        .when(F.col("category").isNull(), "no_category")
        .when(F.col("amount").isNull(), "no_amount")
    )


def is_valid() -> Column:
    """Check whether a record has a parseable timestamp, a category and an amount."""
    return reject_reason().isNull()


def filter_not_null(records: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    for column in columns:
        records = records.filter(F.col(column).isNotNull())
    return records


def filter_valid_timestamps(records: DataFrame) -> DataFrame:
    """Keep records with a parseable timestamp and add the parsed value as ``event_ts``."""
    raw_timestamp = F.col("timestamp")
    valid_df = records.filter(times.is_readable(raw_timestamp))
    return valid_df.withColumn("event_ts", times.parse_valid_timestamp(raw_timestamp))


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep valid records and add ``event_ts``."""
    return filter_valid_timestamps(filter_not_null(records, "category", "amount"))


def valid_events(events: DataFrame) -> DataFrame:
    """Keep valid events and add ``event_ts`` and ``latency_us``, the delay from event to arrival."""
    latency = times.micros_between(F.col("event_ts"), F.col("arrival_ts"))
    return filter_valid_records(events).withColumn("latency_us", latency)
