"""Column expressions for identifying the largest contributor to a sum."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_name(columns_by_name: Mapping[str, Column]) -> Column:
    """Return the name of the column with the largest value. Ties go to the first in the mapping."""
    values = F.array(*columns_by_name.values())
    max_position = F.array_position(values, F.array_max(values)).cast("int")
    return F.element_at(F.lit(list(columns_by_name)), max_position)
