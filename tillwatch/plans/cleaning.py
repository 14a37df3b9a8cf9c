"""Row-level normalization of raw amounts and timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import money, times
from tillwatch.functions.rounding import round_half_up
from tillwatch.record import AMOUNT_RANGE


def with_normalized_amount(
    records: DataFrame, bounds: tuple[float, float] = AMOUNT_RANGE
) -> DataFrame:
    """Add the amount rounded to cents and clipped to ``bounds``, plus a ``clipped`` flag."""
    rounded_amount = F.col("normalized_amount")
    return records.withColumn(
        "normalized_amount", round_half_up(F.col("amount"), 2)
    ).withColumns(
        {
            "normalized_amount": money.clip(rounded_amount, bounds),
            "clipped": ~rounded_amount.between(*bounds),
        }
    )


def with_event_time(records: DataFrame) -> DataFrame:
    """Add the parsed ``timestamp`` and its normalized ISO string, both null if parsing fails."""
    event_ts = F.col("event_ts")
    parsed_df = records.withColumn("event_ts", times.parse_instant(F.col("timestamp")))
    return parsed_df.withColumn("iso_text", times.iso_text(event_ts))


def with_calendar_parts(records: DataFrame) -> DataFrame:
    """Add the UTC hour and weekday of ``timestamp``, and flag whether the stored values match."""
    event_ts = F.col("event_ts")
    calendar_parts = {
        "utc_hour": times.utc_hour(event_ts),
        "utc_weekday": times.utc_weekday(event_ts),
    }
    hour_matches = F.col("hour_of_day") == F.col("utc_hour")
    weekday_matches = F.col("day_of_week") == F.col("utc_weekday")
    is_consistent = F.when(
        hour_matches.isNotNull() & weekday_matches.isNotNull(),
        hour_matches & weekday_matches,
    )
    return (
        records.withColumn("event_ts", times.parse_instant(F.col("timestamp")))
        .withColumns(calendar_parts)
        .withColumn("agrees", is_consistent)
        .drop("event_ts")
    )
