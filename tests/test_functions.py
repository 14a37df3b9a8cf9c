"""Times, money and payloads. The malformed texts below are made up for the tests."""

import math
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tillwatch.functions import money, times
from tillwatch.functions.payloads import decode_record
from tillwatch.functions.rounding import round_half_up
from tillwatch.plans import cleaning

VALID_TIMESTAMPS = {
    "2023-01-01 00:00:03": "2023-01-01T00:00:03",
    "2023-01-01T00:00:03.000": "2023-01-01T00:00:03",
    "2023-01-01T00:00:03.5Z": "2023-01-01T00:00:03.500000",
    "2023-01-01T00:00:03.000001": "2023-01-01T00:00:03.000001",
    "2023-01-01 02:00:00+05:30": "2022-12-31T20:30:00",
    "2023-01-01T00:00:00.25-23:59": "2023-01-01T23:59:00.250000",
    "2024-02-29 23:59:59": "2024-02-29T23:59:59",
    "2023-03-12 02:30:00": "2023-03-12T02:30:00",
    "1969-12-31T23:59:59.999999": "1969-12-31T23:59:59.999999",
    "1582-10-10 12:00:00": "1582-10-10T12:00:00",
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "pending",
        "2023",
        "2023-01-01",
        "2023-01-01 10:15",
        "2023-1-1 00:00:00",
    ),
    *("2023-02-29 00:00:00", "2023-13-01T08:00:00", "0000-01-01 00:00:00"),
    *("2023-01-01 24:00:00", "2023-01-01 23:59:60", "2023-01-01 00:00:00.1234567"),
    *(" 2023-01-01 00:00:00", "2023-01-01 00:00:00 ", "2023-01-01 00:00:00\n"),
    *("2023-01-01t00:00:00", "2023-01-01 00:00:00.", "2023-01-01 00:00:00+0200"),
    "٢٠٢٣-01-01 00:00:00",
]


def evaluate(spark, data_type, values, column_fn):
    df = make_dataframe(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


@pytest.fixture(params=["in UTC", "in another zone"])
def any_zone(request):
    if request.param != "in UTC":
        request.getfixturevalue("in_another_zone")


@pytest.mark.usefixtures("any_zone")
def test_valid_timestamps_parse_to_utc_instant_and_date_parts(spark):
    def parse_with_date_parts(text):
        instant = times.parse_instant(text)
        extractors = (times.iso_text, times.utc_date, times.utc_hour, times.utc_weekday)
        return F.struct(instant, *(extract(instant) for extract in extractors))

    actual = evaluate(spark, "string", VALID_TIMESTAMPS, parse_with_date_parts)
    for parts, expected_iso in zip(actual, VALID_TIMESTAMPS.values(), strict=True):
        expected_ts = datetime.fromisoformat(expected_iso).replace(tzinfo=UTC)
        expected_parts = [expected_ts.date(), expected_ts.hour, expected_ts.weekday()]
        assert list(parts.values()) == [expected_ts, expected_iso, *expected_parts]


def test_invalid_timestamps_parse_to_null_without_raising(spark):
    assert set(evaluate(spark, "string", INVALID_TIMESTAMPS, times.is_readable)) == {
        False
    }
    assert set(evaluate(spark, "string", INVALID_TIMESTAMPS, times.parse_instant)) == {
        None
    }


def test_window_start_is_inclusive_and_handles_pre_epoch_timestamps(spark):
    def format_window_start(text):
        return times.iso_text(times.window_start(times.parse_instant(text), 10))

    timestamps = [
        "2023-01-01 00:00:09.999999",
        "2023-01-01 00:00:10",
        "1969-12-31 23:59:59.5",
    ]
    expected = ["2023-01-01T00:00:00", "2023-01-01T00:00:10", "1969-12-31T23:59:50"]
    assert evaluate(spark, "string", timestamps, format_window_start) == expected


def test_amounts_are_rounded_half_up_then_clipped(spark):
    expected = [
        (0.004, 0.01, True),
        (0.005, 0.01, False),
        (-3.0, 0.01, True),
        (1.005, 1.01, False),
        (2.675, 2.68, False),
        (50_000.004, 50_000.0, False),
        (1e300, 50_000.0, True),
        (None, None, None),
    ]
    amounts_df = make_dataframe(spark, "amount double", [row[:1] for row in expected])
    assert cleaning.with_normalized_amount(amounts_df).collect() == expected


HALF_CENTS = st.integers(1, 300).map(lambda cents: (cents + 0.5) / 100)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@example([0.014999999999999998])
@example([1e14, 0.005, -9e13, -1e13])
@given(
    st.lists(
        st.one_of(
            st.decimals(-(10**9), 10**9, places=3),
            st.decimals(-1, 1, places=3),
            st.decimals(-1, 1, places=15),
            st.builds(
                math.nextafter, HALF_CENTS, st.sampled_from([-math.inf, math.inf])
            ),
        ).map(float),
        min_size=1,
    )
)
def test_total_matches_decimal_arithmetic(spark, amounts):
    exact_sum = sum(Decimal(repr(amount)) for amount in amounts)
    expected = float(exact_sum.quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert evaluate(spark, "double", amounts, money.total) == [expected]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e15, 1e15) | st.decimals(-999, 999, places=7).map(float),
        min_size=20,
    )
)
def test_round_half_up_matches_decimal_rounding(spark, values):
    values = [*values, 0.0078125, -1.0000005, 0.4999995, -1e-9]
    expected = [
        float(Decimal(repr(v)).quantize(Decimal("1e-6"), ROUND_HALF_UP)) for v in values
    ]
    assert (
        evaluate(spark, "double", values, lambda value: round_half_up(value, 6))
        == expected
    )


def test_total_does_not_overflow_on_extreme_amounts(spark):
    assert evaluate(spark, "double", [1e300, 0.1, 0.1 + 0.2], money.total) == [1e300]
    assert evaluate(spark, "double", [1e300, 2.5, -1e300], money.total) == [2.5]


def test_total_is_null_when_all_amounts_are_null(spark):
    assert evaluate(spark, "double", [None], money.total) == [None]


def test_decode_record_requires_single_valid_json_object(spark):
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "42",
            '"text"',
            "[]",
            '[{"amount": 1}]',
            '{"amount": 1',
        ),
        *(
            '{"amount": 1} x',
            "{}{}",
            "{},{}",
            "{}]",
            '{}, {"seal": "1"}]',
            '{"amount": 1,}',
        ),
        *("{'amount': 1}", '{"amount": NaN}', '{"amount": 01}', '{"other": [1, 2}'),
    ]
    assert evaluate(spark, "string", payloads, decode_record) == [None] * len(payloads)


def test_decode_record_requires_exact_field_names_and_compatible_types(spark):
    expected = {
        " \n{} ": {},
        '{"amount": 5, "user_id": 8589934592}': {"amount": 5.0, "user_id": 2**33},
        '{"amount": "5", "user_id": 1.0, "country": ""}': {"country": ""},
        '{"amount": {"amount": 1}, "user_id": "7", "is_fraud": 1}': {"is_fraud": 1},
        '{"amount": "NaN", "user_id": 1e2, "is_fraud": true}': {},
        '{"Amount": 5, "trace": {"amount": 1, "amount": 2}, "seal": [1]}': {},
        '{"\\u0063ategory": " caf\\u00e9\\n"}': {"category": " café\n"},
    }
    records = evaluate(spark, "string", expected, decode_record)
    non_null_fields = [
        {name: value for name, value in r.items() if value is not None} for r in records
    ]
    assert non_null_fields == list(expected.values())
