"""Binary search over sorted arrays using native column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_bucket_index(
    df: DataFrame,
    output_column: str,
    reaches_bound: Callable[[Column], Column],
    max_bounds: int,
) -> DataFrame:
    """Add ``output_column``: how many of up to ``max_bounds`` ascending bounds the row reaches.

    ``reaches_bound`` compares the row with the bound at a zero-based index, and must be null or
    false if the index is out of range. The search is unrolled into one projection per step to stay
    within whole-stage code generation, which avoids copying the bounds for each row.
    """
    df = df.withColumn(output_column, F.lit(0))
    for power in reversed(range(max_bounds.bit_length())):
        # Each step determines one bit of the bucket index.
        index, bit = F.col(output_column), 2**power
        in_upper_half = reaches_bound(index.bitwiseOR(bit - 1))
        df = df.withColumn(
            output_column, F.when(in_upper_half, index.bitwiseOR(bit)).otherwise(index)
        )
    # Spark inlines a column's projections when planning a join or filter on it. Each step references
    # the previous one several times, so the plan would grow exponentially. A generator prevents this.
    return df.withColumn(output_column, F.explode(F.array(output_column)))
