"""K-means segmentation of users by spending behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import risk
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import filter_not_null

# A standard deviation below this is floating-point noise; scaling it would create spurious clusters.
_CONSTANT_FEATURE_THRESHOLD = 1e-12


def user_segments(
    transactions: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Return each user's spending features and k-means ``segment``.

    The features are transaction count, mean log amount, and night and weekend shares. K-means can
    converge to a poor local optimum, so the best of ``num_runs`` seeded runs is used.
    """
    users = stage(_compute_spending_features(transactions)).rows
    feature_cols = _standardize_features(users)
    if not feature_cols:
        return users.withColumn("segment", F.lit(0))

    assembled = users.withColumn("features", array_to_vector(F.array(*feature_cols)))
    # The default solver fails when there are fewer distinct feature vectors than segments.
    kmeans = KMeans(
        k=num_segments, maxIter=100, tol=0.01, solver="row", predictionCol="segment"
    )
    models = [kmeans.setSeed(seed).fit(assembled) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembled).drop("features")


def _compute_spending_features(transactions: DataFrame) -> DataFrame:
    return (
        filter_not_null(transactions, "user_id", "hour_of_day", "day_of_week")
        .filter(F.col("amount") > 0)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("txn_count"),
            F.avg(risk.amount_log(F.col("amount"))).alias("avg_amount_log"),
            F.avg(risk.is_night(F.col("hour_of_day"))).alias("night_share"),
            F.avg(risk.is_weekend(F.col("day_of_week"))).alias("weekend_share"),
        )
    )


def _standardize_features(users: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""
    features = [
        F.log("txn_count"),
        *map(F.col, ("avg_amount_log", "night_share", "weekend_share")),
    ]
    moments = users.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments, strict=True)
        if stddev is not None and stddev > _CONSTANT_FEATURE_THRESHOLD
    ]
