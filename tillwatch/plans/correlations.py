"""Correlation analysis to identify redundant features before modelling."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.plans.features import FEATURE_TYPES

_SUMMARY_AGGREGATES = {"avg": F.avg, "min": F.min, "max": F.max}


def feature_correlations(features_df: DataFrame) -> DataFrame:
    """Compute pairwise correlations between the amount, the label and the numeric features."""
    numeric_features = [
        name for name, data_type in FEATURE_TYPES.items() if data_type != "string"
    ]
    return pairwise_correlations(features_df, ["amount", "is_fraud", *numeric_features])


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's correlation per column pair, over the ``row_count`` rows with both non-null.

    The correlation is null if either column is constant. The input is scanned once and aggregated by
    null pattern. Each pair then pools the few groups with both values, so no row is copied per pair.
    """
    columns = sorted(columns)
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    # An all-null row ensures every pair appears in the result without affecting its count.
    null_row = df.sparkSession.range(1).select(*(F.lit(None) for _ in columns))
    null_mask = sum(
        F.col(name).isNull().cast("long") * 2**bit for bit, name in enumerate(columns)
    )
    covariance_pairs = combinations_with_replacement(columns, 2)
    aggregates = (
        F.count("*").alias("rows"),
        *(
            agg_func(name).alias(f"{stat} {name}")
            for name in columns
            for stat, agg_func in _SUMMARY_AGGREGATES.items()
        ),
        *(F.covar_pop(a, b).alias(f"{a} {b}") for a, b in covariance_pairs),
    )
    group_stats = numeric_df.union(null_row).groupBy(null_mask).agg(*aggregates)
    pairs = group_stats.select(
        F.inline(F.array(*(_pair_stats(*pair) for pair in combinations(columns, 2))))
    )

    weight = F.col("rows")
    pair_window = Window.partitionBy("column_a", "column_b")
    for side in "ab":
        group_mean = F.col(f"avg_{side}")
        pooled_mean = F.sum(weight * group_mean).over(pair_window) / F.sum(weight).over(
            pair_window
        )
        pairs = pairs.withColumn(f"offset_{side}", group_mean - pooled_mean)

    def compute_comoment(left: str, right: str) -> Column:
        between_groups = F.col(f"offset_{left}") * F.col(f"offset_{right}")
        return F.sum(weight * (F.col(left + right) + between_groups))

    def has_variance(side: str) -> Column:
        group_min, group_max = (
            F.when(weight > 0, F.col(f"{stat}_{side}")) for stat in ("min", "max")
        )
        return F.min(group_min) < F.max(group_max)

    correlation = F.try_divide(
        compute_comoment("a", "b"),
        F.sqrt(compute_comoment("a", "a")) * F.sqrt(compute_comoment("b", "b")),
    )
    is_defined = (
        has_variance("a")
        & has_variance("b")
        & correlation.isNotNull()
        & ~F.isnan(correlation)
    )
    clipped_correlation = F.greatest(F.least(correlation, F.lit(1.0)), F.lit(-1.0))
    return pairs.groupBy("column_a", "column_b").agg(
        F.zeroifnull(F.sum(weight)).alias("row_count"),
        F.when(is_defined, clipped_correlation).alias("correlation"),
    )


def _pair_stats(a: str, b: str) -> Column:
    """Return a group's statistics for a column pair. ``rows`` is null if either column is null."""
    column_by_side = {"a": a, "b": b}
    return F.struct(
        F.lit(a).alias("column_a"),
        F.lit(b).alias("column_b"),
        F.when(F.col(f"{a} {b}").isNotNull(), F.col("rows")).alias("rows"),
        *(
            F.col(f"{column_by_side[x]} {column_by_side[y]}").alias(x + y)
            for x, y in ("aa", "ab", "bb")
        ),
        *(
            F.col(f"{stat} {column_by_side[x]}").alias(f"{stat}_{x}")
            for x in column_by_side
            for stat in _SUMMARY_AGGREGATES
        ),
    )
