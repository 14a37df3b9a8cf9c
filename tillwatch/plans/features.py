"""Feature job that adds 14 amount, user, merchant, time and risk features to every transaction.

User and merchant statistics are aggregated first and then joined back. Window functions partitioned
by user and merchant would shuffle every full row twice and skew the busiest account into one task.
"""

import logging
import time
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import files
from tillwatch.functions import risk, times
from tillwatch.functions.risk import STANDARD_RULES, RiskRules
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.staging import StagedDataFrame, stage_all
from tillwatch.plans.profiles import compute_merchant_stats, compute_user_stats
from tillwatch.record import RECORD_SCHEMA
from tillwatch.sources.sinks import WriteResult, write_table
from tillwatch.sources.tables import read_transactions

log = logging.getLogger(__name__)

FEATURE_TYPES = {
    "amount_log": "double",
    "amount_bin": "string",
    "user_total_spend": "double",
    "user_avg_spend": "double",
    "user_txn_count": "bigint",
    "user_max_spend": "double",
    "spend_vs_avg": "double",
    "merchant_txn_count": "bigint",
    "merchant_avg_amount": "double",
    "merchant_fraud_rate": "double",
    "is_weekend": "int",
    "is_night": "int",
    "time_risk_score": "double",
    "fraud_risk_score": "double",
}
FEATURE_TABLE_SCHEMA = ", ".join([RECORD_SCHEMA, *map(" ".join, FEATURE_TYPES.items())])


@dataclass(frozen=True)
class Baseline:
    """User and merchant statistics used to score transactions."""

    users: StagedDataFrame
    merchants: StagedDataFrame

    @classmethod
    def of(cls, transactions: DataFrame) -> "Baseline":
        """Build a baseline with all user and merchant statistics."""
        return cls(
            *stage_all(
                compute_user_stats(transactions), compute_merchant_stats(transactions)
            )
        )

    @classmethod
    def for_scoring(cls, transactions: DataFrame) -> "Baseline":
        """Compute only the two statistics used in scoring; neither aggregates a string column."""
        users = compute_user_stats(transactions).select("user_id", "user_avg_spend")
        merchants = compute_merchant_stats(transactions).select(
            "merchant_id", "merchant_fraud_rate"
        )
        return cls(*stage_all(users, merchants))

    def apply(
        self, transactions: DataFrame, rules: RiskRules = STANDARD_RULES
    ) -> DataFrame:
        """Join the baseline statistics to each transaction and add the derived features."""
        with_users = lookup_join(transactions, self.users, ["user_id"])
        return with_row_features(
            lookup_join(with_users, self.merchants, ["merchant_id"]), rules
        )


def with_row_features(df: DataFrame, rules: RiskRules = STANDARD_RULES) -> DataFrame:
    """Add row-level features to transactions that already have user and merchant statistics."""
    amount = F.col("amount")
    hour = F.col("hour_of_day")
    day = F.col("day_of_week")
    row_features = {
        "amount_log": risk.amount_log(amount),
        "amount_bin": risk.amount_bin(amount, rules),
        "spend_vs_avg": risk.spend_vs_avg(amount, F.col("user_avg_spend"), rules),
        "is_weekend": risk.is_weekend(day, rules),
        "is_night": risk.is_night(hour, rules),
        "time_risk_score": risk.time_risk_score(hour, day, rules),
    }
    return df.withColumns(row_features).withColumn(
        "fraud_risk_score", risk.fraud_risk_score(rules)
    )


def add_features(
    transactions: DataFrame, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Append the 14 feature columns to each transaction.

    Statistics cover the whole table, including future rows and the row's own label. To backtest or
    train without data leakage, use ``behaviour.point_in_time_features``.
    """
    features = Baseline.of(transactions).apply(transactions, rules)
    return features.select(*transactions.columns, *FEATURE_TYPES)


def score_transactions(
    transactions: DataFrame, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Add ``fraud_risk_score`` and its input features to each transaction."""
    return Baseline.for_scoring(transactions).apply(transactions, rules)


def run_feature_job(
    spark: SparkSession,
    source: str,
    output: str,
    partitions: int | None = None,
    rules: RiskRules = STANDARD_RULES,
) -> WriteResult:
    """Read the transactions at ``source`` and overwrite ``output`` with their feature table.

    If ``partitions`` is omitted, the input partitioning is preserved.
    """
    files.validate_input_outside_output(spark, source, output)
    start_time = time.monotonic()
    transactions = read_transactions(spark, source)
    baseline = Baseline.of(transactions)
    if partitions is not None:
        transactions = _read_with_partition_count(transactions, partitions)
    features = baseline.apply(transactions, rules).select(
        *transactions.columns, *FEATURE_TYPES
    )
    result = replace(
        write_table(features, output), runtime_s=time.monotonic() - start_time
    )
    log.info("feature job read %d rows in %.2f s", result.row_count, result.runtime_s)
    return result


def _read_with_partition_count(df: DataFrame, partitions: int) -> DataFrame:
    """Coalesce or repartition a file-backed DataFrame to exactly ``partitions`` partitions.

    With enough input splits, coalescing lets each task stream directly from the files. A shuffle
    would first write all rows to disk again, at several times their Parquet size.
    """
    # Spark combines small files into one partition, and a large file may produce empty splits.
    num_splits = min(len(df.inputFiles()), df.rdd.getNumPartitions())
    return (
        df.coalesce(partitions)
        if num_splits >= partitions
        else df.repartition(partitions)
    )


def write_by_date(features: DataFrame, output: str) -> WriteResult:
    """Write features partitioned by transaction date; unparseable timestamps get a null date."""
    txn_date = times.utc_date(times.parse_instant(F.col("timestamp")))
    # Rebalance so that small partitions get one file and skewed ones are split across tasks.
    dated_features = features.withColumn("txn_date", txn_date).hint(
        "rebalance", "txn_date"
    )
    return write_table(dated_features, output, partition_by=["txn_date"])


def summarize_date_partitions(dated_features: DataFrame) -> DataFrame:
    """Summarize row counts and risk scores for each date partition of a feature table."""
    return dated_features.groupBy("txn_date").agg(
        F.count("*").alias("row_count"),
        F.count("fraud_risk_score").alias("scored_rows"),
        F.avg("fraud_risk_score").alias("avg_risk_score"),
        F.max("fraud_risk_score").alias("max_risk_score"),
    )
