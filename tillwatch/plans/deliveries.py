"""Incrementally update stored tables from daily deliveries of new, late and corrected payments.

All jobs are idempotent: a rerun on the same directory skips completed work and resumes the rest.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import files, settings
from tillwatch.functions import money, risk, times
from tillwatch.operators import corrections
from tillwatch.operators.corrections import INITIAL_LOAD, PAYMENT_KEY
from tillwatch.operators.lookup import join_null_safe, lookup_join
from tillwatch.operators.staging import StagedDataFrame, stage
from tillwatch.operators.validity import filter_valid_records, filter_not_null
from tillwatch.plans import features
from tillwatch.plans.profiles import USER_FEATURES, compute_user_stats
from tillwatch.record import RECORD_COLUMNS, RECORD_SCHEMA
from tillwatch.sources import sinks
from tillwatch.sources.tables import DELIVERIES
from tillwatch.sources.versions import Versions

log = logging.getLogger(__name__)

_PROBE_ROW_LIMIT = 10_000
_MERCHANT_VERSION_SCHEMA = (
    "merchant_id bigint, merchant_txn_count bigint, merchant_avg_amount double, "
    "merchant_fraud_rate double"
)
_MERCHANT_SUMS_SCHEMA = (
    "merchant_id bigint, identified bigint, priced bigint, labelled bigint, frauds bigint, "
    f"{money.PARTS_SCHEMA}"
)
_DATED_PAYMENT_SCHEMA = (
    "transaction_id string, user_id bigint, category string, amount double, "
    "is_fraud bigint, day int"
)
_DAILY_TOTALS_SCHEMA = "txn_date date, category string, txn_count bigint, total_amount double, fraud_count bigint"


def list_delivery_numbers(deliveries: DataFrame) -> list[int]:
    """Return the delivery numbers in ascending order. With one per day, they are safe to collect."""
    return sorted(
        row.delivery_no for row in deliveries.select("delivery_no").distinct().collect()
    )


class TransactionTable:
    """A merge-on-read table of transactions.

    The history is written once. Each delivery adds a small version holding its latest changes, so
    the cost of a merge scales with the delivery rather than the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._bases = Versions(
            spark, f"{path}/base", f"{RECORD_SCHEMA}, delivery_no bigint"
        )
        self._changes = Versions(spark, f"{path}/changes", DELIVERIES.schema)

    def load(self, history: DataFrame) -> None:
        """Write the initial snapshot if it does not already exist."""
        self._bases.write(
            INITIAL_LOAD, history.withColumn("delivery_no", F.lit(INITIAL_LOAD))
        )

    def merge(self, deliveries: DataFrame) -> list[int]:
        """Apply pending deliveries in order and return their numbers."""
        applied = set(self._changes.numbers())
        pending = [
            delivery_no
            for delivery_no in list_delivery_numbers(deliveries)
            if delivery_no not in applied
        ]
        if pending and pending[0] < self._bases.newest():
            raise ValueError(f"delivery {pending[0]} is older than the last compaction")
        for delivery_no in pending:
            delivery = deliveries.filter(F.col("delivery_no") == delivery_no)
            self._changes.write(delivery_no, corrections.get_latest_changes(delivery))
            log.info("merged delivery %d", delivery_no)
        return pending

    def compact(self) -> None:
        """Write a new base snapshot so that readers do not have to replay past deliveries."""
        latest_version = max(self._changes.numbers(), default=INITIAL_LOAD)
        self._bases.write(latest_version, self.read(as_of=latest_version))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current rows, or those after delivery ``as_of``, each with its ``delivery_no``."""
        before_version = None if as_of is None else as_of + 1
        base_version = self._bases.newest(before_version)
        change_versions = [
            version
            for version in self._changes.numbers(before_version)
            if version > base_version
        ]
        changes = self._changes.read_numbered(change_versions)
        return corrections.apply_deliveries(self._bases.read(base_version), changes)


class FeatureTable:
    """A versioned feature table with one full snapshot per refresh.

    Each version also stores its applied delivery numbers and merchant sums. This state is written
    first, so it always exists for a complete version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._versions = Versions(spark, path, features.FEATURE_TABLE_SCHEMA)
        self._merchant_sums = Versions(
            spark, f"{path}/_state/merchants", _MERCHANT_SUMS_SCHEMA
        )

    def load(self, history: DataFrame) -> None:
        """Write the initial features from ``history`` if they do not already exist."""
        if not self._versions.has(INITIAL_LOAD):
            enriched_df = lookup_join(history, compute_user_stats(history), ["user_id"])
            self._store(INITIAL_LOAD, [], enriched_df, _merchant_deltas(history, 1))

    def refresh(self, deliveries: DataFrame) -> None:
        """Apply pending deliveries incrementally. The result matches a full rebuild.

        An out-of-order delivery is handled by replaying from the version that precedes it. All
        later deliveries must then be provided again, or a ``ValueError`` is raised.

        A correction cannot move a payment to another user, so user statistics are recomputed only
        for users in the pending deliveries. Other rows only get updated merchant statistics.
        """
        provided = set(list_delivery_numbers(deliveries))
        applied = self._applied(self._versions.newest())
        target_deliveries = sorted(provided.union(applied))
        if target_deliveries == applied:
            return
        base_version, pending = self._starting_point(target_deliveries)
        if missing := sorted(set(pending) - provided):
            raise ValueError(
                f"a delivery came late, so deliveries {missing} are needed again"
            )

        base_df = self._versions.read(base_version).select(
            *RECORD_COLUMNS, *USER_FEATURES
        )
        pending_df = deliveries.filter(F.col("delivery_no").isin(pending))
        affected_users = stage(pending_df.select("user_id").distinct())
        # Merging affected users separately takes two scans and two copies of their rows. If they
        # account for over half the table, one scan and one copy of all rows is cheaper.
        if _own_most_rows(affected_users, base_df):
            after_df = stage(corrections.apply_deliveries(base_df, pending_df)).rows
            enriched_df = _recompute_user_stats(after_df, affected_users)
            contributions = _merchant_deltas(after_df, 1)
        else:
            before_df = stage(
                lookup_join(
                    base_df.select(*RECORD_COLUMNS), affected_users, ["user_id"], "semi"
                )
            ).rows
            after_df = stage(corrections.apply_deliveries(before_df, pending_df)).rows
            unaffected_df = lookup_join(base_df, affected_users, ["user_id"], "anti")
            enriched_df = unaffected_df.unionByName(
                lookup_join(after_df, compute_user_stats(after_df), ["user_id"])
            )
            deltas = _merchant_deltas(before_df, -1).unionByName(
                _merchant_deltas(after_df, 1)
            )
            contributions = self._merchant_sums.read(base_version).unionByName(deltas)
        # An interrupted refresh may have left orphaned sums, so never reuse its version number.
        self._store(
            self._merchant_sums.newest() + 1,
            target_deliveries,
            enriched_df,
            contributions,
        )
        log.info("refreshed the features with deliveries %s", pending)

    def read(self) -> DataFrame:
        """Read the latest complete version."""
        return self._versions.read_latest()

    def _applied(self, version: int) -> list[int]:
        return files.read_json(self._spark, self._applied_path(version))

    def _applied_path(self, version: int) -> str:
        return f"{self._path}/_state/deliveries/{version}.json"

    def _starting_point(self, target_deliveries: list[int]) -> tuple[int, list[int]]:
        """Return the latest version built from a prefix of ``target_deliveries``, and the remainder."""
        for version in reversed(self._versions.numbers()):
            applied = self._applied(version)
            if applied == target_deliveries[: len(applied)]:
                return version, target_deliveries[len(applied) :]
        raise ValueError("a delivery came late, and no version from before it is left")

    def _store(
        self,
        version: int,
        applied: list[int],
        rows: DataFrame,
        contributions: DataFrame,
    ) -> None:
        """Write a version and its state from rows that already include user statistics."""
        files.write_json(self._spark, self._applied_path(version), applied)
        sums = (
            F.sum(name).alias(name)
            for name in contributions.drop("merchant_id").columns
        )
        self._merchant_sums.write(
            version, contributions.groupBy("merchant_id").agg(*sums)
        )
        merchant_stats = self._merchant_sums.read(version).select(
            "merchant_id",
            F.col("identified").alias("merchant_txn_count"),
            money.Parts.in_columns().mean(F.col("priced")).alias("merchant_avg_amount"),
            F.try_divide("frauds", "labelled").alias("merchant_fraud_rate"),
        )
        enriched_df = lookup_join(rows, merchant_stats, ["merchant_id"])
        self._versions.write(version, features.with_row_features(enriched_df))


def _own_most_rows(users: StagedDataFrame, rows: DataFrame) -> bool:
    """Check whether ``users`` own over half of the first rows. Affects the plan, never the result."""
    sample = stage(rows.select("user_id").coalesce(1).limit(_PROBE_ROW_LIMIT))
    matched_df = join_null_safe(
        users.rows, F.broadcast(sample.rows), ["user_id"], "inner"
    )
    return 2 * matched_df.count() > sample.row_count


def _recompute_user_stats(rows: DataFrame, users: StagedDataFrame) -> DataFrame:
    """Recompute the statistics of ``users``, leaving all other rows unchanged."""
    column_mapping = {name: f"new_{name}" for name in USER_FEATURES}
    new_stats = compute_user_stats(
        lookup_join(rows, users, ["user_id"], "semi")
    ).withColumnsRenamed(column_mapping)
    is_unaffected = F.col("new_user_txn_count").isNull()
    updates = {
        old: F.when(is_unaffected, F.col(old)).otherwise(F.col(new))
        for old, new in column_mapping.items()
    }
    return (
        lookup_join(rows, new_stats, ["user_id"])
        .withColumns(updates)
        .select(*rows.columns)
    )


def _merchant_deltas(rows: DataFrame, sign: int) -> DataFrame:
    """Return each row's signed contribution to its merchant's sums. Exact, so the sums never drift."""

    def flag_not_null(column: str) -> Column:
        return F.col(column).isNotNull().cast("long")

    contributions = {
        "identified": flag_not_null("transaction_id"),
        "priced": flag_not_null("amount"),
        "labelled": flag_not_null("is_fraud"),
        "frauds": F.col("is_fraud"),
        **money.Parts.of(F.col("amount")).named(),
    }
    deltas = (
        (value if sign > 0 else -value).alias(name)
        for name, value in contributions.items()
    )
    return rows.select("merchant_id", *deltas)


def store_merchant_versions(
    history: DataFrame, deliveries: DataFrame, path: str
) -> Versions:
    """Write snapshots of merchant statistics for the initial load and after each delivery.

    The history is read once and aggregated by validity range. Each version sums the ranges that
    cover it, which avoids floating-point subtraction.
    """
    range_sums = stage(
        corrections.build_row_validity_ranges(history, deliveries)
        .groupBy("merchant_id", "delivery_no", "replaced_by")
        .agg(
            F.count("transaction_id").alias("identified"),
            F.sum("amount").alias("spend"),
            F.count("amount").alias("priced"),
            F.sum("is_fraud").alias("frauds"),
            F.count("is_fraud").alias("labelled"),
        )
    ).rows
    aggregates = (
        F.sum("identified").alias("merchant_txn_count"),
        F.try_divide(F.sum("spend"), F.sum("priced")).alias("merchant_avg_amount"),
        F.try_divide(F.sum("frauds"), F.sum("labelled")).alias("merchant_fraud_rate"),
    )
    versions = Versions(history.sparkSession, path, _MERCHANT_VERSION_SCHEMA)
    for version in [INITIAL_LOAD, *list_delivery_numbers(deliveries)]:
        not_superseded = F.col("replaced_by").isNull() | (
            F.col("replaced_by") > version
        )
        active_ranges = range_sums.filter(
            (F.col("delivery_no") <= version) & not_superseded
        )
        versions.write(version, active_ranges.groupBy("merchant_id").agg(*aggregates))
    return versions


def user_profile_changes(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the users inserted or updated by the deliveries, with their old and new statistics."""
    affected_history = lookup_join(
        history, deliveries.select("user_id").distinct(), ["user_id"], "semi"
    )
    profiles = (
        corrections.build_before_after_rows(affected_history, deliveries)
        .groupBy("user_id")
        .agg(
            F.when(F.bool_or("before"), _spend_stats(F.col("before"))).alias("old"),
            _spend_stats(F.col("after")).alias("new"),
        )
    )
    return profiles.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "user_id",
        F.when(F.col("old").isNull(), "insert")
        .otherwise("update")
        .alias("change_kind"),
        *(
            F.col(side)[stat].alias(f"{side}_{stat}")
            for stat in ("txn_count", "total_spend", "max_spend")
            for side in ("old", "new")
        ),
    )


def _spend_stats(condition: Column) -> Column:
    amount = F.when(condition, F.col("amount"))
    return F.struct(
        F.count(F.when(condition, F.col("transaction_id"))).alias("txn_count"),
        money.total(amount).alias("total_spend"),
        money.to_cents(F.max(amount)).alias("max_spend"),
    )


class DailyTotals:
    """The count, total amount and fraud count of valid payments per category, partitioned by date.

    Alongside ``totals``, ``payments`` holds the valid history: parsed, column-pruned, partitioned by day.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._totals = f"{path}/totals"
        self._payments = f"{path}/payments"

    def load(self, history: DataFrame) -> None:
        """Write the historical payments and totals, unless the initial load is already complete."""
        if not files.exists(self._spark, f"{self._totals}/{sinks.SUCCESS_MARKER}"):
            rebalanced_df = self._dated(history).hint("rebalance", "day")
            payments = sinks.write_table(
                rebalanced_df, self._payments, partition_by=["day"]
            ).rows
            sinks.write_table(
                self._summed(payments), self._totals, partition_by=["txn_date"]
            )

    def update(self, deliveries: DataFrame) -> None:
        """Overwrite the date partitions whose totals change after applying all ``deliveries`` to date.

        Superseded payments are found using only their key columns. Only days with superseded or
        delivered rows are then read and re-aggregated, so the update is idempotent.
        """
        stored_df = self._spark.read.schema(_DATED_PAYMENT_SCHEMA).parquet(
            self._payments
        )
        delivered_keys = (
            filter_not_null(deliveries, "transaction_id")
            .select(*PAYMENT_KEY)
            .distinct()
        )
        superseded_df = stage(
            lookup_join(
                stored_df.select(*PAYMENT_KEY, "day"),
                delivered_keys,
                PAYMENT_KEY,
                "semi",
            )
        ).rows
        affected_days_df = (
            superseded_df.select("day")
            .union(self._dated(deliveries).select("day"))
            .distinct()
        )
        # Collect the days as literals for partition pruning. The list is small: one value per day.
        affected_days = [day for (day,) in affected_days_df.collect()]

        superseded_keys = superseded_df.drop("day").distinct()
        unchanged_df = lookup_join(
            stored_df.filter(F.col("day").isin(affected_days)),
            superseded_keys,
            PAYMENT_KEY,
            "anti",
        )
        upserts = self._dated(corrections.get_latest_changes(deliveries))
        new_totals = stage(self._summed(unchanged_df.unionByName(upserts))).rows
        old_totals = self.read().filter(F.unix_date("txn_date").isin(affected_days))
        unmatched_df = (
            new_totals.unionByName(old_totals)
            .groupBy(*new_totals.columns)
            .count()
            .filter(F.col("count") == 1)
        )
        changed_dates = stage(unmatched_df.select("txn_date").distinct())
        if changed_dates.row_count:
            sinks.overwrite_date_partitions(
                lookup_join(new_totals, changed_dates, ["txn_date"], "semi"),
                self._totals,
                changed_dates.rows,
            )
        log.info(
            "summed %d dates and rewrote %d",
            len(affected_days),
            changed_dates.row_count,
        )

    def read(self) -> DataFrame:
        """Read the stored daily totals."""
        totals = self._spark.read.schema(_DAILY_TOTALS_SCHEMA).parquet(self._totals)
        return totals.select("txn_date", *totals.drop("txn_date").columns)

    @staticmethod
    def _dated(transactions: DataFrame) -> DataFrame:
        day = (
            times.period_index(F.col("event_ts"), times.DAY_S).cast("int").alias("day")
        )
        return filter_valid_records(transactions).select(
            *PAYMENT_KEY, "category", "amount", "is_fraud", day
        )

    def _summed(self, payments: DataFrame) -> DataFrame:
        totals = payments.groupBy(
            F.date_from_unix_date("day").alias("txn_date"), "category"
        ).agg(
            F.count("*").alias("txn_count"),
            money.total(F.col("amount")).alias("total_amount"),
            risk.fraud_count().alias("fraud_count"),
        )
        return totals.repartition(
            settings.get_shuffle_partitions(self._spark), "txn_date"
        )
