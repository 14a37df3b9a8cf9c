"""Skew-tolerant many-to-one joins against lookup tables of any size."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import settings
from tillwatch.operators.staging import StagedDataFrame, stage

JoinType = Literal["left", "inner", "semi", "anti"]

# Keys outside the top N by frequency hold too small a fraction of the rows to need salting.
_MAX_SALTED_KEYS = 10_000
_SAMPLES_PER_SALT = 50


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | StagedDataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys`` using null-safe equality.

    The lookup table is materialised once to measure its size. If small enough, it is broadcast to
    avoid shuffling ``df``. Otherwise both sides are shuffled and skewed keys are salted.
    """
    lookup = stage(lookup)
    if lookup.size_bytes <= settings.get_broadcast_threshold(df.sparkSession):
        return join_null_safe(df, F.broadcast(lookup.rows), keys, how)
    return _salted_join(df, lookup.rows, keys, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: JoinType = "left"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping one copy of the join key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = (
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def split_skewed_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with non-skewed keys and rows with skewed keys.

    A key is skewed if it exceeds the per-task row limit. The second result is None if no key does.
    """
    is_skewed = F.col("count") > settings.get_max_rows_per_task(df.sparkSession)
    skewed_keys = stage(df.groupBy(key).count().filter(is_skewed))
    if not skewed_keys.row_count:
        return df, None
    return lookup_join(df, skewed_keys, [key], "anti"), lookup_join(
        df, skewed_keys, [key], "semi"
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    skewed_keys = F.broadcast(find_skewed_keys(df, keys).rows)
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salting by input partition id is stable across retries and spreads even exact duplicates.
    salted_df = join_null_safe(df, skewed_keys, keys).select(
        *df.columns, F.pmod(F.spark_partition_id(), num_salts).alias("_salt")
    )
    replicated_lookup = join_null_safe(lookup, skewed_keys, keys).select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    joined = join_null_safe(
        salted_df, replicated_lookup.hint("merge"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> StagedDataFrame:
    """Sample ``df`` to find keys that exceed the per-task row limit, with a salt count for each.

    Only the key columns are read. The result is small enough to broadcast.
    """
    spark = df.sparkSession
    max_rows_per_task = settings.get_max_rows_per_task(spark)
    fraction = min(1.0, _SAMPLES_PER_SALT / max_rows_per_task)
    num_tasks = F.ceil(F.count("*") / (fraction * max_rows_per_task))
    num_salts = F.least(
        "_tasks", F.lit(4 * settings.get_shuffle_partitions(spark))
    ).cast("int")
    skewed_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(num_tasks.alias("_tasks"))
        .filter(F.col("_tasks") > 1)
        .orderBy(F.desc("_tasks"))
        .limit(_MAX_SALTED_KEYS)
        .select(*keys, num_salts.alias("_salts"))
    )
    return stage(skewed_keys)
