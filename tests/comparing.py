"""Helpers for comparing a job's output with its reference SQL query."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch import plain_sql
from tillwatch.sources.tables import ALL_TABLES, Table


def run_sql(sql: str, data_dir: str, tables: Iterable[Table] = ALL_TABLES) -> pa.Table:
    """Run a DuckDB query against the tables under ``data_dir``."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(table.path(data_dir))
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{source}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the output of the named reference SQL query."""
    assert_tables_equal(
        result_df.toArrow(), run_sql(plain_sql.load_statement(query_name), data_dir)
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert all(
            map(_values_match, got, wanted)
        ), f"{actual.column_names}\n{got}\n{wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: Iterable) -> tuple:
        cells = list(zip(float_mask, row, strict=True))
        non_floats = [(cell is None, cell) for is_float, cell in cells if not is_float]
        floats = [(cell is None, cell or 0) for is_float, cell in cells if is_float]
        # Sort on rounded values first so floating-point error in one column cannot override the next.
        return (
            non_floats,
            [(is_null, round(value, 7)) for is_null, value in floats],
            floats,
        )

    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=sort_key
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
