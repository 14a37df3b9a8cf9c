"""Data quality rules, input validation for the feature job, and audits."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import record
from tillwatch.concurrency import run_concurrently
from tillwatch.functions import times
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.validity import filter_not_null
from tillwatch.plans.features import add_features
from tillwatch.sources.sinks import WriteResult, write_table

log = logging.getLogger(__name__)

_VALID_RANGES = {
    "amount": record.AMOUNT_RANGE,
    "is_fraud": record.LABEL_RANGE,
    "hour_of_day": record.HOUR_RANGE,
    "day_of_week": record.DAY_RANGE,
}
_ID_PATTERN = r"\ATXN[0-9]{10}\z"


@dataclass(frozen=True)
class ValidationRule:
    """A check on one column. A row fails if ``holds`` is false; a null result passes."""

    column: str
    check: str
    holds: Column


def _not_null_rule(column: str) -> ValidationRule:
    return ValidationRule(column, "not_null", F.col(column).isNotNull())


def _in_range_rule(column: str) -> ValidationRule:
    return ValidationRule(
        column, "in_range", F.col(column).between(*_VALID_RANGES[column])
    )


def _in_set_rule(column: str) -> ValidationRule:
    return ValidationRule(
        column, "in_set", F.col(column).isin(*record.EXPECTED_VALUES[column])
    )


def _valid_timestamp_rule() -> ValidationRule:
    raw_ts = F.col("timestamp")
    return ValidationRule(
        "timestamp", "well_formed", raw_ts.isNull() | times.is_readable(raw_ts)
    )


def record_rules() -> list[ValidationRule]:
    """Return all row-level validation rules."""
    return [
        *map(_not_null_rule, record.RECORD_COLUMNS),
        *map(_in_range_rule, _VALID_RANGES),
        *map(_in_set_rule, record.EXPECTED_VALUES),
        ValidationRule(
            "transaction_id", "well_formed", F.col("transaction_id").rlike(_ID_PATTERN)
        ),
        _valid_timestamp_rule(),
    ]


def feature_input_rules() -> list[ValidationRule]:
    """Return the rules that guarantee a valid date and a non-null value for every feature."""
    range_columns = ("amount", "hour_of_day", "day_of_week")
    required_columns = (
        "transaction_id",
        "user_id",
        "merchant_id",
        "is_fraud",
        "timestamp",
        *range_columns,
    )
    return [
        *map(_not_null_rule, required_columns),
        *map(_in_range_rule, range_columns),
        _valid_timestamp_rule(),
    ]


def data_quality_report(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return one row per check with its failed row count."""
    merchant_lookup = merchants.select("merchant_id", F.lit(True).alias("listed"))
    is_valid_merchant = F.col("merchant_id").isNull() | F.col("listed").isNotNull()
    rules = [
        *record_rules(),
        ValidationRule("merchant_id", "listed", is_valid_merchant),
    ]
    row_checks = lookup_join(transactions, merchant_lookup, ["merchant_id"]).agg(
        F.array(
            *(_check_result(r.column, r.check, F.count_if(~r.holds)) for r in rules)
        ).alias("all"),
        F.count("*").alias("total_rows"),
    )
    # Check uniqueness separately to keep the other checks' columns out of its shuffle.
    duplicate_count = F.count("transaction_id") - F.count_distinct("transaction_id")
    uniqueness_check = transactions.agg(
        F.array(_check_result("transaction_id", "unique", duplicate_count)).alias(
            "all"
        ),
        F.count("*").alias("total_rows"),
    )
    results = row_checks.unionByName(uniqueness_check).select(
        F.inline("all"), "total_rows"
    )
    return results.withColumn("passed", F.col("failed_rows") == 0)


def _check_result(column: str, check: str, failed_rows: Column) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        failed_rows.alias("failed_rows"),
    )


def validate_record_schema(df: DataFrame) -> DataFrame:
    """Select the record columns, raising ``ValueError`` if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in record.RECORD_TYPES.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise ValueError("not a table of payment records: " + "; ".join(errors))
    return df.select(*record.RECORD_COLUMNS)


@dataclass(frozen=True)
class ValidatedFeatureResult:
    """Write results for the feature and quarantine tables."""

    features: WriteResult
    quarantine: WriteResult


def run_validated_feature_job(df: DataFrame, output: str) -> ValidatedFeatureResult:
    """Quarantine rows that fail validation and compute features from the valid rows only."""
    transactions = validate_record_schema(df)
    rules = feature_input_rules()
    # A null fails its not_null rule, so the conjunction itself is never null.
    is_valid = F.lit(True)
    for rule in rules:
        is_valid &= rule.holds
    rejected = transactions.filter(~is_valid).withColumn(
        "broken_rules", _failed_rule_names(rules)
    )
    features, quarantine = run_concurrently(
        df.sparkSession,
        lambda: write_table(
            add_features(transactions.filter(is_valid)), f"{output}/features"
        ),
        lambda: write_table(rejected, f"{output}/quarantine"),
    )
    log.info(
        "%d rows passed, %d were quarantined", features.row_count, quarantine.row_count
    )
    return ValidatedFeatureResult(features, quarantine)


def _failed_rule_names(rules: Sequence[ValidationRule]) -> Column:
    names = (F.when(~rule.holds, f"{rule.column}.{rule.check}") for rule in rules)
    return F.array_compact(F.array(*names))


def transaction_id_collisions(transactions: DataFrame) -> DataFrame:
    """Classify duplicate IDs as ``repeat`` (identical rows) or ``collision`` (differing rows)."""
    rows_with_id = filter_not_null(transactions, "transaction_id")
    duplicate_ids = (
        rows_with_id.groupBy("transaction_id").count().filter(F.col("count") > 1)
    )
    # If the duplicate IDs can be broadcast, only their rows are shuffled with all columns.
    return (
        lookup_join(
            rows_with_id, duplicate_ids.drop("count"), ["transaction_id"], "semi"
        )
        .groupBy(*record.RECORD_COLUMNS)
        .count()
        .groupBy("transaction_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_records"),
            F.count_distinct("user_id").alias("distinct_users"),
        )
        .withColumn(
            "kind",
            F.when(F.col("distinct_records") == 1, "repeat").otherwise("collision"),
        )
    )


def merchant_name_audit(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Summarize each merchant's name variants and count mismatches with its registered name."""
    name_counts = (
        filter_not_null(transactions, "merchant_id", "merchant_name")
        .groupBy("merchant_id", "merchant_name")
        .agg(F.count("*").alias("uses"))
    )
    registered_names = merchants.select(
        "merchant_id", F.col("merchant_name").alias("registered_name")
    )
    is_mismatch = _normalize_name("merchant_name") != _normalize_name("registered_name")
    most_common_name = F.min(F.struct(-F.col("uses"), "merchant_name"))["merchant_name"]
    return (
        lookup_join(name_counts, registered_names, ["merchant_id"])
        .groupBy("merchant_id", "registered_name")
        .agg(
            most_common_name.alias("top_name"),
            F.sum("uses").alias("named_rows"),
            F.count("*").alias("spellings"),
            F.sum(F.col("uses") * is_mismatch.cast("long")).alias("mismatch_rows"),
        )
    )


def _normalize_name(column: str) -> Column:
    return F.regexp_replace(F.trim(F.lower(column)), " +", " ")
