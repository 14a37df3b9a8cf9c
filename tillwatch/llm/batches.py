"""Helpers for passing text to NumPy code on executors in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 19
BATCH_BYTES = 1 << 22

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_VALUE = 64

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def columns_except(rows: DataFrame, excluded: Sequence[str]) -> list[Column]:
    """Return all columns not in ``excluded`` (lowercase names), escaping special characters."""
    selected = (name for name in rows.columns if name.lower() not in excluded)
    return [F.col("`" + name.replace("`", "``") + "`") for name in selected]


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``chunk_bytes`` each. Texts are never split, so a long one may exceed it."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + _BYTES_PER_VALUE) // chunk_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def annotate(
    docs: DataFrame,
    fields: str,
    compute: Callable[..., Columns],
    *extra_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``fields``, computed from each row's full ``text``, without a shuffle.

    ``compute`` takes a list of UTF-8 texts and one Arrow array per extra column, and returns the
    values of each field. Existing columns with the same name as a field are replaced. All others
    stay in the JVM.
    """
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def annotate_texts(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = (
            compute(texts[chunk].to_pylist(), *(array[chunk] for array in extra_arrays))
            for chunk in chunk_slices(texts, chunk_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    _limit_arrow_batch_bytes(docs.sparkSession)
    # Unpack with a generator so a downstream filter on one field cannot re-evaluate the UDF.
    computed_cols = F.inline(
        F.array(annotate_texts(to_utf8_bytes("text"), *extra_cols))
    )
    return docs.select(*columns_except(docs, schema.names), computed_cols)


def map_batches(
    rows: DataFrame,
    fields: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields the column values of each output batch."""
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in compute(batches)
            if len(columns)
        )

    # This name appears in query plans.
    map_partition.__name__ = getattr(compute, "func", compute).__name__
    _limit_arrow_batch_bytes(rows.sparkSession)
    return rows.mapInArrow(map_partition, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of each batch as tuples, for row-by-row processing."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batch_rows(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Group rows into size-bounded batches for ``map_batches``, accounting for large binary values."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) if isinstance(value, bytes) else _BYTES_PER_VALUE
            for value in row
        )
        if buffered_bytes >= BATCH_BYTES:
            yield list(zip(*buffer, strict=True))
            buffer, buffered_bytes = [], 0
    yield list(zip(*buffer, strict=True))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
