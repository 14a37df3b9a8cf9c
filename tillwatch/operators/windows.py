"""Time-windowed payment aggregations for batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import money, risk
from tillwatch.operators.running import running, running_sum

WINDOW_S = 10


def time_window(time_column: str, size_s: int, slide_s: int | None = None) -> Column:
    """Build epoch-aligned, end-exclusive windows, which are tumbling unless ``slide_s`` is given."""
    return F.window(time_column, f"{size_s} seconds", f"{slide_s or size_s} seconds")


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end``."""
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def total_aggregates() -> list[Column]:
    """Return aggregates for the payment count, total amount (rounded to cents) and fraud count."""
    return [
        F.count("*").alias("total_txns"),
        money.total(F.col("amount")).alias("total_amount"),
        risk.fraud_count().alias("fraud_count"),
    ]


def window_totals(payments: DataFrame, window: Column) -> DataFrame:
    """Compute ``total_aggregates`` for each window."""
    totals = payments.groupBy(window).agg(*total_aggregates())
    return totals.select(*window_bounds(), "total_txns", "total_amount", "fraud_count")


def category_stats(payments: DataFrame, window: Column) -> DataFrame:
    """Compute the count and the total, mean and max amount (to the cent) per window and category."""
    stats = _category_stat_columns()
    return _category_sums(payments, window).select(
        *window_bounds(),
        "category",
        stats["count"].alias("txn_count"),
        *(stats[name].alias(f"{name}_amount") for name in ("total", "avg", "max")),
    )


def build_nested_report(payments: DataFrame, window: Column) -> DataFrame:
    """Build one row per window with its totals and a map of statistics by category."""
    stats = F.struct(
        *(stat.alias(name) for name, stat in _category_stat_columns().items())
    )
    stats_by_category = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("category", stats)))
    )
    return (
        _category_sums(payments, window)
        .groupBy("window")
        .agg(
            stats_by_category.alias("categories"),
            F.sum("payments").alias("total_txns"),
            money.Parts.in_columns().each(F.sum).in_cents().alias("total_amount"),
            F.sum("frauds").alias("fraud_count"),
        )
        .select(
            *window_bounds(), "categories", "total_txns", "total_amount", "fraud_count"
        )
    )


def _category_sums(payments: DataFrame, window: Column) -> DataFrame:
    return payments.groupBy(window, "category").agg(
        F.count("*").alias("payments"),
        *money.Parts.of(F.col("amount")).sums(),
        F.max("amount").alias("largest"),
        risk.fraud_count().alias("frauds"),
    )


def _category_stat_columns() -> dict[str, Column]:
    count = F.col("payments")
    amount_parts = money.Parts.in_columns()
    return {
        "count": count,
        "total": amount_parts.in_cents(),
        "avg": amount_parts.mean_in_cents(count),
        "max": money.to_cents(F.col("largest")),
    }


def with_total_processed(windows: DataFrame, count_column: str) -> DataFrame:
    """Add ``total_processed``, the cumulative payment count up to and including each window."""
    return running(
        windows,
        [],
        ["window_start"],
        {"total_processed": running_sum(F.col(count_column))},
    )
