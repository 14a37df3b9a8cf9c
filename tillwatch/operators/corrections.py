"""Upsert logic for correction deliveries.

A change record replaces all earlier rows with the same transaction id and user id, or is inserted
if there is no match. Null user ids match each other. A null transaction id never matches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.ranking import first_per_key
from tillwatch.operators.validity import filter_not_null

PAYMENT_KEY = ("transaction_id", "user_id")
# Delivery number assigned to rows that predate the first delivery.
INITIAL_LOAD = 0


def _change_key() -> list[Column | str]:
    fallback_key = F.when(F.col("transaction_id").isNull(), F.col("change_id"))
    return [*PAYMENT_KEY, fallback_key]


def get_latest_changes(deliveries: DataFrame) -> DataFrame:
    """Return the latest change record for each key."""
    return first_per_key(
        deliveries, _change_key(), [F.desc("delivery_no"), F.desc("change_id")]
    )


def with_replaced_by(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``replaced_by``: the first delivery that replaces the row, or null if none does."""
    first_delivery_by_key = (
        filter_not_null(deliveries, "transaction_id")
        .groupBy(*PAYMENT_KEY)
        .agg(F.min("delivery_no").alias("replaced_by"))
    )
    return lookup_join(rows, first_delivery_by_key, PAYMENT_KEY)


def apply_deliveries(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert ``deliveries`` into ``rows``. Columns missing from upserted rows are set to null."""
    unchanged = with_replaced_by(rows, deliveries).filter(F.col("replaced_by").isNull())
    merged = unchanged.unionByName(
        get_latest_changes(deliveries), allowMissingColumns=True
    )
    return merged.select(*rows.columns)


def build_before_after_rows(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the rows of the initial and final snapshots, flagged ``before`` and ``after``."""
    initial_rows = with_replaced_by(history, deliveries).select(
        *history.columns,
        F.lit(True).alias("before"),
        F.col("replaced_by").isNull().alias("after")
    )
    upserted_rows = get_latest_changes(deliveries).select(
        *history.columns, F.lit(False).alias("before"), F.lit(True).alias("after")
    )
    return initial_rows.unionByName(upserted_rows)


def build_row_validity_ranges(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return every row version, including the initial load, with its validity range (SCD Type 2).

    A version is valid from ``delivery_no`` (inclusive) to ``replaced_by`` (exclusive). Current
    versions have a null ``replaced_by``.
    """
    initial_rows = with_replaced_by(history, deliveries).withColumn(
        "delivery_no", F.lit(INITIAL_LOAD)
    )
    versions = first_per_key(
        deliveries, [*_change_key(), "delivery_no"], [F.desc("change_id")]
    )
    # After deduplication, each key has at most one row per delivery.
    next_delivery = F.lead("delivery_no").over(
        Window.partitionBy(_change_key()).orderBy("delivery_no")
    )
    return initial_rows.unionByName(
        versions.withColumn("replaced_by", next_delivery).select(*initial_rows.columns)
    )
