"""Timestamp parsing, formatting and bucketing, in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400

# ISO 8601 timestamp with optional fractional seconds and time zone. Spark's cast is more lenient:
# it also accepts padded, date-only and year-only strings.
_ISO_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"(?:\.\d{1,6})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
_OFFSET_LENGTH = len("+00:00")


def is_readable(text: Column) -> Column:
    """Check whether ``text`` is an ISO 8601 string with a valid date and time. Never returns null."""
    is_valid_date = F.substring(text, 1, 10).try_cast("date").isNotNull()
    return is_valid_date & text.rlike(_ISO_PATTERN)


def parse_valid_timestamp(text: Column) -> Column:
    """Parse an already validated timestamp string, assuming UTC if it has no time zone."""
    sign = F.substring(text, -_OFFSET_LENGTH, 1)
    hours, minutes = (
        F.substring(text, start, 2).try_cast("long") for start in (-5, -2)
    )
    to_utc_s = F.when(sign == "+", -1).otherwise(1) * (
        hours * HOUR_S + minutes * MINUTE_S
    )
    local_time = _parse_as_utc(F.left(text, F.length(text) - _OFFSET_LENGTH))
    return (
        F.when(sign.isin("+", "-"), plus_seconds(local_time, to_utc_s))
        .when(text.endswith("Z"), text.try_cast("timestamp"))
        .otherwise(_parse_as_utc(text))
    )


def _parse_as_utc(naive_text: Column) -> Column:
    # A zone suffix doubles the cost of the cast; constant folding drops that branch in UTC sessions.
    is_utc_session = F.current_timezone().isin("UTC", "Etc/UTC")
    text = F.when(is_utc_session, naive_text).otherwise(
        F.concat(naive_text, F.lit("Z"))
    )
    return text.try_cast("timestamp")


def parse_instant(text: Column) -> Column:
    """Parse ``text`` as a timestamp, returning null if it is invalid."""
    return F.when(is_readable(text), parse_valid_timestamp(text))


def iso_text(instant: Column, separator: str = "T") -> Column:
    """Format a timestamp as ISO 8601 in UTC with no zone suffix, adding microseconds if nonzero."""
    since_epoch = F.unix_seconds(instant) * F.expr("INTERVAL '1' SECOND")
    datetime_text = (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast(
        "string"
    )
    micros = F.pmod(F.unix_micros(instant), F.lit(MICROS_PER_SECOND))
    digits = F.lpad(micros.cast("string"), 6, "0")
    fraction = F.when(micros == 0, "").otherwise(F.concat(F.lit("."), digits))
    return F.concat(F.replace(datetime_text, F.lit(" "), F.lit(separator)), fraction)


def period_index(instant: Column, duration_s: int) -> Column:
    """Return the number of complete ``duration_s``-second periods from the epoch to the timestamp."""
    return F.floor(F.unix_seconds(instant) / duration_s)


def window_start(instant: Column, duration_s: int) -> Column:
    """Return the inclusive start of the epoch-aligned tumbling window containing the timestamp."""
    return F.timestamp_seconds(period_index(instant, duration_s) * duration_s)


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of the timestamp."""
    return F.date_from_unix_date(period_index(instant, DAY_S).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Return the UTC hour of the timestamp, from 0 to 23."""
    return F.pmod(period_index(instant, HOUR_S), F.lit(24)).cast("int")


def utc_weekday(instant: Column) -> Column:
    """Return the UTC weekday of the timestamp, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(utc_date(instant))


def plus_seconds(instant: Column, seconds: Column | int) -> Column:
    """Add ``seconds`` to the timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds, negative if ``end`` precedes ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in milliseconds, to three decimal places."""
    return micros_between(start, end) / 1_000


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def min_timestamp() -> Column:
    """Return a sentinel earlier than any valid record timestamp, for rows that must sort first."""
    return F.timestamp_micros(F.lit(-(2**62)))


def wall_clock() -> Column:
    """Read the executor's clock for each row, unlike ``current_timestamp``, which is fixed per batch."""
    millis = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis"))
    return F.timestamp_millis(millis.cast("long"))
