"""Strict parsing of payment records from JSON payloads."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.record import RECORD_SCHEMA

# Spark allows both by default, although neither is valid JSON.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_single_json_object(payload: Column) -> Column:
    """Check whether the payload is exactly one JSON object. Never returns null.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array followed by a sentinel, which is the second and last element only if the
    payload is one complete value. The sentinel is the payload's hash, so the payload cannot spoof it.
    """
    sentinel = F.xxhash64(payload).cast("string")
    wrapped = F.concat(F.lit("["), payload, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    parsed_sentinels = F.from_json(wrapped, "array<struct<seal string>>", _STRICT_JSON)[
        "seal"
    ]
    starts_with_brace = F.ltrim(payload, F.lit(" \t\r\n")).startswith("{")
    return F.coalesce(
        starts_with_brace & (F.slice(parsed_sentinels, 2, 2) == F.array(sentinel)),
        F.lit(False),
    )


def decode_record(payload: Column) -> Column:
    """Parse the payload into a record struct, or null if it is not exactly one JSON object.

    Missing fields and non-numeric values in numeric fields become null. Objects that exceed the
    JSON parser's limits are treated as invalid: nesting about 1,000 levels deep, numbers over 1,000
    digits, or field names over 50,000 characters.
    """
    return F.when(
        is_single_json_object(payload),
        F.from_json(payload, RECORD_SCHEMA, _STRICT_JSON),
    )


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if the JSON value overflowed a double."""
    return F.when(F.abs(number) < math.inf, number)
