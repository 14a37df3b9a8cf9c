"""Unsupervised anomaly scoring for transactions.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, KI 2012). Each feature is
binned, and rarer bins contribute more to the score, so every score can be explained by its largest
contribution. Missing values contribute nothing, as they are a data quality concern.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.choices import argmax_name
from tillwatch.models.habits import Habits
from tillwatch.operators.staging import stage

# Bins per feature on each side of zero, excluding the overflow bin at each end.
_HALF_RANGE = 32
_BINS = 2 * _HALF_RANGE + 2
_SIZE_BIN_WIDTH = 0.5


def score_transaction_anomalies(transactions: DataFrame) -> DataFrame:
    """Return each transaction's ``anomaly_score`` (0 is most typical) and top feature, ``main_aspect``."""
    output_columns = (
        "transaction_id",
        "user_id",
        "merchant_id",
        "amount",
        "timestamp",
        "is_fraud",
    )
    profiles = Habits.of(transactions.withColumn("is_fraud", F.lit(None).cast("long")))
    features = _scaled_features()
    bins = F.array(
        *(_bin_index(value, index) for index, value in enumerate(features.values()))
    )
    binned = profiles.describe(transactions).select(*output_columns, bins.alias("bins"))

    contributions = {
        name: F.zeroifnull(F.get("rarities", F.col("bins")[index]))
        for index, name in enumerate(features)
    }
    return binned.withColumn(
        "rarities", _compute_bin_scores(binned, len(features)).scalar()
    ).select(
        *output_columns,
        sum(contributions.values()).alias("anomaly_score"),
        argmax_name(contributions).alias("main_aspect"),
    )


def _scaled_features() -> dict[str, Column]:
    """Return the feature expressions, each scaled to a bin width of one."""
    return {
        "amount": F.signum("amount") * F.col("size") / _SIZE_BIN_WIDTH,
        "amount_for_user": F.col("size_for_user") / _SIZE_BIN_WIDTH,
        "amount_for_merchant": F.col("size_for_merchant") / _SIZE_BIN_WIDTH,
        "user_activity": F.log1p("user_sized"),
        "merchant_activity": F.log1p("merchant_sized"),
        "country_for_user": F.col("abroad"),
        "hour": F.col("hour_of_day"),
        "weekday": F.col("day_of_week"),
    }


def _bin_index(value: Column, feature_index: int) -> Column:
    """Return the value's global bin index across all features, or null for a null value."""
    local_index = F.width_bucket(
        value, F.lit(-_HALF_RANGE), F.lit(_HALF_RANGE), 2 * _HALF_RANGE
    )
    return (feature_index * _BINS + local_index).cast("int")


def _compute_bin_scores(binned: DataFrame, num_features: int) -> DataFrame:
    """Compute a single array of per-bin scores: ln(feature's largest bin count / bin count)."""
    counts = binned.select(F.explode("bins").alias("id")).groupBy("id").count()
    max_count = F.max("count").over(Window.partitionBy(F.floor(F.col("id") / _BINS)))
    return stage(
        binned.sparkSession.range(num_features * _BINS)
        .join(counts, "id", "left")
        .withColumn("rarity", F.log(max_count / F.col("count")))
        .agg(
            F.sort_array(F.collect_list(F.struct("id", "rarity")))["rarity"].alias(
                "rarities"
            )
        )
    ).rows
