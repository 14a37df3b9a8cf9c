"""Builders for small test tables. All payments, accounts and messages are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.tables import Table

Record = dict[str, Any]

START = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def iso_timestamp(seconds: float) -> str:
    """Return ``at(seconds)`` as an ISO 8601 string without a time zone."""
    return at(seconds).replace(tzinfo=None).isoformat()


def make_payment(**overrides: Any) -> Record:
    """Build a valid payment record, with ``overrides`` replacing or adding fields."""
    return {
        "transaction_id": "TXN1000000001",
        "user_id": 1,
        "merchant_id": 10,
        "merchant_name": "Corner Shop",
        "category": "grocery",
        "amount": 10.0,
        "currency": "USD",
        "country": "US",
        "is_fraud": 0,
        "hour_of_day": 12,
        "day_of_week": 0,
        "timestamp": iso_timestamp(0),
    } | overrides


def make_event(
    seq: int, arrived: float, made: float | None = None, **overrides: Any
) -> Record:
    """Build an event for run 1, with arrival and event (``made``) times in seconds from ``START``."""
    timestamps = {
        "arrival_ts": at(arrived),
        "timestamp": iso_timestamp(arrived if made is None else made),
    }
    return (
        make_payment(seq=seq, run_id=1, transaction_id=f"TXN{seq:010}", **timestamps)
        | overrides
    )


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples and a schema like ``"id bigint, name string"``."""
    fields = dict(field.split() for field in schema.split(", "))
    records = [
        r if isinstance(r, Mapping) else dict(zip(fields, r, strict=True)) for r in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({n: _ARROW_TYPES[t] for n, t in fields.items()})
    )


def make_dataframe(
    spark: SparkSession, schema: Table | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame using an input table's schema or a DDL schema string."""
    return spark.createDataFrame(
        make_arrow_table(getattr(schema, "schema", schema), rows)
    )


def append_parquet_file(
    data_dir: Path | str, table: Table, rows: Iterable[Mapping]
) -> None:
    """Append one Parquet file to a table under ``data_dir``."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(table.schema, rows), table_dir / f"part-{part_number}.parquet"
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
