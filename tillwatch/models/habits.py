"""Per-user and per-merchant baselines, and features that measure deviation from them."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import files
from tillwatch.functions import risk
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.staging import StagedDataFrame, stage_all
from tillwatch.record import COUNTRIES
from tillwatch.sources.sinks import write_table

# Pseudo-count used to smooth an account's mean log amount towards the global mean.
_SIZE_PRIOR = 2


@dataclass(frozen=True)
class GlobalStats:
    """Statistics over all transactions, used as the fallback for unseen accounts."""

    mean_size: float
    frauds: int
    labelled: int


@dataclass(frozen=True)
class Habits:
    """Account profiles from historical transactions: log amounts, home countries, fraud counts."""

    users: StagedDataFrame
    merchants: StagedDataFrame
    overall: GlobalStats

    @classmethod
    def of(cls, transactions: DataFrame) -> "Habits":
        """Compute user, merchant and global statistics from ``transactions``."""
        users, merchants = stage_all(
            transactions.groupBy("user_id").agg(*_size_sums("user"), _home_country()),
            transactions.groupBy("merchant_id").agg(
                *_size_sums("merchant"),
                risk.fraud_count().alias("merchant_frauds"),
                F.count("is_fraud").alias("merchant_labelled"),
            ),
        )
        global_stats = merchants.rows.agg(
            F.try_divide(F.sum("merchant_size_sum"), F.sum("merchant_sized")).alias(
                "mean_size"
            ),
            F.sum("merchant_frauds").alias("frauds"),
            F.sum("merchant_labelled").alias("labelled"),
        )
        return cls(users, merchants, GlobalStats(*global_stats.fillna(0).first()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Habits":
        """Load the profiles written by ``save``."""
        tables = stage_all(
            *(spark.read.parquet(f"{path}/{n}") for n in ("users", "merchants"))
        )
        return cls(
            *tables, GlobalStats(**files.read_json(spark, f"{path}/overall.json"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the profiles to the directory at ``path``."""
        write_table(self.users.rows, f"{path}/users")
        write_table(self.merchants.rows, f"{path}/merchants")
        files.write_json(spark, f"{path}/overall.json", asdict(self.overall))

    def describe(self, transactions: DataFrame) -> DataFrame:
        """Add account statistics, the log amount (``size``) and deviation features.

        ``size_for_user`` and ``size_for_merchant`` are ``size`` minus the account's smoothed mean.
        ``abroad`` is 1 outside the user's home country. Each feature is null if its input is null.
        """
        enriched = lookup_join(
            lookup_join(transactions, self.users, ["user_id"]),
            self.merchants,
            ["merchant_id"],
        )
        return enriched.withColumn("size", _size()).withColumns(
            {
                "size_for_user": F.col("size") - self._usual_size("user"),
                "size_for_merchant": F.col("size") - self._usual_size("merchant"),
                "abroad": (F.col("country") != F.col("home_country")).cast("int"),
            }
        )

    def _usual_size(self, account_type: str) -> Column:
        total, count = (
            F.zeroifnull(f"{account_type}_{stat}") for stat in ("size_sum", "sized")
        )
        return (total + _SIZE_PRIOR * self.overall.mean_size) / (count + _SIZE_PRIOR)


def _size() -> Column:
    return risk.amount_log(F.abs("amount"))


def _size_sums(account_type: str) -> list[Column]:
    return [
        F.sum(_size()).alias(f"{account_type}_size_sum"),
        F.count("amount").alias(f"{account_type}_sized"),
    ]


def _home_country() -> Column:
    """Aggregate: the most frequent country in ``COUNTRIES``, or null if none of them occurs."""
    country_counts = (
        F.struct(
            F.count_if(F.col("country") == code).alias("payments"),
            F.lit(code).alias("code"),
        )
        for code in COUNTRIES
    )
    top_country = F.greatest(*country_counts)
    return F.when(top_country["payments"] > 0, top_country["code"]).alias(
        "home_country"
    )
