"""Spend and fraud statistics per user and per merchant. Null IDs form their own group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_FEATURES = (
    "user_total_spend",
    "user_avg_spend",
    "user_txn_count",
    "user_max_spend",
)


def compute_user_stats(transactions: DataFrame) -> DataFrame:
    """Compute each user's total, mean and maximum spend and non-null transaction ID count."""
    return transactions.groupBy("user_id").agg(
        F.sum("amount").alias("user_total_spend"),
        F.avg("amount").alias("user_avg_spend"),
        F.count("transaction_id").alias("user_txn_count"),
        F.max("amount").alias("user_max_spend"),
    )


def compute_merchant_stats(transactions: DataFrame) -> DataFrame:
    """Compute each merchant's non-null transaction ID count, mean amount and fraud rate."""
    return transactions.groupBy("merchant_id").agg(
        F.count("transaction_id").alias("merchant_txn_count"),
        F.avg("amount").alias("merchant_avg_amount"),
        F.avg("is_fraud").alias("merchant_fraud_rate"),
    )


def merchant_profiles(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Full outer join the merchant lookup table with per-merchant transaction statistics."""
    merchant_lookup = merchants.withColumn("listed", F.lit(True))
    return merchant_lookup.join(
        compute_merchant_stats(transactions), "merchant_id", "full"
    ).select(
        "merchant_id",
        F.col("listed").isNotNull().alias("listed"),
        "merchant_name",
        "category",
        "country",
        F.coalesce("merchant_txn_count", F.lit(0)).alias("merchant_txn_count"),
        "merchant_avg_amount",
        "merchant_fraud_rate",
    )
