"""Reports for evaluating the fraud risk score and choosing alert thresholds.

Unless noted, the input holds the score and its features, from ``features.score_transactions``.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch import settings
from tillwatch.functions import risk, times
from tillwatch.functions.choices import argmax_name
from tillwatch.functions.risk import STANDARD_RULES, RiskRules
from tillwatch.operators.auc import area_under_roc
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.running import running, running_sum
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import filter_valid_timestamps, filter_not_null
from tillwatch.record import DAY_RANGE, HOUR_RANGE

AUC_FEATURES = (
    "fraud_risk_score",
    "spend_vs_avg",
    "merchant_fraud_rate",
    "time_risk_score",
)
# The bit each dimension sets in the grouping ID (``rolled_up``) when it is rolled up.
_DIMENSION_GROUPING_BITS = {"category": 4, "country": 2, "amount_bin": 1}
_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 168
# Upper bound on a score's rounding error.
_ROUNDING_MARGIN = 1e-6


def top_risk_transactions(
    scored: DataFrame, top_n: int = 20, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Return each day's highest-scoring payments, including ties, with their largest score term.

    Qualifying scores are computed first and then joined back to the rows. Ranking the rows
    directly would send all of a day's ties, however many, to a single task.
    """
    score = F.col("fraud_risk_score")
    join_keys = {
        "txn_date": times.utc_date(F.col("event_ts")),
        "risk_score": risk.round_score(score),
    }
    daily_scores = filter_valid_timestamps(scored).select(
        join_keys["txn_date"].alias("txn_date"), score
    )
    ranks = stage(
        top_n_per_key(daily_scores, ["txn_date"], [score.desc_nulls_last()], top_n)
        .groupBy("txn_date", join_keys["risk_score"].alias("risk_score"))
        .agg(F.min("place").alias("risk_rank"))
    )
    min_score = ranks.rows.agg(F.min("risk_score") - _ROUNDING_MARGIN).scalar()
    candidates = (
        scored.filter(score >= min_score)
        .withColumn("event_ts", times.parse_instant(F.col("timestamp")))
        .withColumns(join_keys)
    )
    terms = {
        name: risk.round_score(term) for name, term in risk.score_terms(rules).items()
    }
    return lookup_join(candidates, ranks, ["txn_date", "risk_score"], "inner").select(
        "txn_date",
        "risk_rank",
        "transaction_id",
        "user_id",
        "merchant_id",
        "amount",
        "risk_score",
        argmax_name(terms).alias("main_driver"),
    )


def _labelled_scores(scored: DataFrame) -> DataFrame:
    labelled = filter_not_null(scored, "fraud_risk_score", "is_fraud")
    return labelled.select(
        risk.round_score(F.col("fraud_risk_score")).alias("score"), "is_fraud"
    )


def risk_score_deciles(scored: DataFrame) -> DataFrame:
    """Compute fraud rate, lift and cumulative recall per score decile; decile 1 is the riskiest."""
    score_counts = stage(
        _labelled_scores(scored)
        .groupBy("score")
        .agg(F.count("*").alias("payments"), risk.fraud_count().alias("frauds"))
    )
    total_payments, total_frauds = (
        score_counts.rows.agg(F.sum(name)).scalar() for name in ("payments", "frauds")
    )
    higher_score_count = total_payments - F.col("at_most")
    deciles = (
        running(
            score_counts, [], ["score"], {"at_most": running_sum(F.col("payments"))}
        )
        .withColumn(
            "decile",
            (1 + F.floor(10 * higher_score_count / total_payments)).cast("int"),
        )
        .groupBy("decile")
        .agg(
            F.sum("payments").alias("txn_count"),
            F.sum("frauds").alias("fraud_count"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )
    fraud_rate = F.col("fraud_count") / F.col("txn_count")
    # An unpartitioned window is safe here: there are at most ten rows.
    cumulative_frauds = F.sum("fraud_count").over(Window.orderBy("decile"))
    return deciles.withColumns(
        {
            "fraud_rate": fraud_rate,
            "lift": F.try_divide(fraud_rate, total_frauds / total_payments),
            "caught_share": F.try_divide(cumulative_frauds, total_frauds),
        }
    )


def risk_score_auc(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of the score and each of its three input features."""
    rounded_features = (
        risk.round_score(F.col(name)).alias(name) for name in AUC_FEATURES
    )
    feature_values = scored.select(
        "is_fraud", F.posexplode(F.array(*rounded_features)).alias("number", "value")
    )
    feature_names = scored.sparkSession.range(1).select(
        F.posexplode(F.lit(list(AUC_FEATURES))).alias("number", "feature")
    )
    auc_by_feature = feature_names.join(
        area_under_roc(feature_values, "value", ["number"]), "number", "left"
    )
    return auc_by_feature.drop("number").fillna(0, ["fraud_rows", "clean_rows"])


def risk_threshold_sweep(scored: DataFrame, max_step: int = 50) -> DataFrame:
    """Compute alerts, precision and recall at thresholds 0.0, 0.1, ..., ``max_step / 10``."""
    # Scores are rounded to six decimals, so they can be bucketed exactly as integer millionths.
    score_tenths = F.floor(F.rint(F.col("score") * 1_000_000) / 100_000)
    clamped_step = F.greatest(F.least(score_tenths, F.lit(max_step)), F.lit(-1)).cast(
        "int"
    )
    step_counts = (
        _labelled_scores(scored)
        .groupBy(clamped_step.alias("step"))
        .agg(F.count("*").alias("payments"), risk.fraud_count().alias("frauds"))
    )
    # Step -1 holds negative scores, which never raise an alert but can be false negatives.
    steps = scored.sparkSession.range(-1, max_step + 1).select(
        F.col("id").cast("int").alias("step")
    )
    # Unpartitioned windows are safe here: there is only one row per step.
    step_desc_window = Window.orderBy(F.desc("step"))
    total_frauds = F.sum("frauds").over(Window.partitionBy())
    alerts, true_positives = (
        F.sum(name).over(step_desc_window) for name in ("payments", "frauds")
    )
    return (
        steps.join(step_counts, "step", "left")
        .fillna(0)
        .select(
            "step",
            (F.col("step") / 10).alias("threshold"),
            alerts.alias("alerts"),
            true_positives.alias("caught"),
            (total_frauds - true_positives).alias("missed"),
            F.try_divide(true_positives, alerts).alias("alert_precision"),
            F.try_divide(true_positives, total_frauds).alias("alert_recall"),
        )
        .filter(F.col("step") >= 0)
    )


def fraud_rate_breakdown(scored: DataFrame) -> DataFrame:
    """Compute fraud rate and mean score by category, country and amount bin, with subtotals."""
    partial_aggs = {
        "payments": F.count("*"),
        "frauds": F.sum("is_fraud"),
        "labelled": F.count("is_fraud"),
        "score_sum": F.sum("fraud_risk_score"),
        "scores": F.count("fraud_risk_score"),
    }
    # Pre-aggregate to one row per user and cube cell to limit skew from high-volume users.
    per_user = scored.groupBy(*_DIMENSION_GROUPING_BITS, "user_id").agg(
        *(expr.alias(name) for name, expr in partial_aggs.items())
    )
    user_columns = [
        f"user_{grouping_id}"
        for grouping_id in range(2 ** len(_DIMENSION_GROUPING_BITS))
    ]
    # The cube expands its input eightfold, so reduce it to one row per cell first.
    cells = (
        _with_deduplicated_user_ids(per_user)
        .groupBy(*_DIMENSION_GROUPING_BITS)
        .agg(
            *(F.sum(n).alias(n) for n in partial_aggs),
            *(F.count(n).alias(n) for n in user_columns),
        )
    )
    grouping_id = F.grouping_id().cast("int")
    metrics = {
        "txn_count": F.sum("payments"),
        "user_count": F.array(*map(F.sum, user_columns))[grouping_id],
        "fraud_rate": F.try_divide(F.sum("frauds"), F.sum("labelled")),
        "avg_risk_score": F.try_divide(F.sum("score_sum"), F.sum("scores")),
    }
    return (
        cells.cube(*_DIMENSION_GROUPING_BITS)
        .agg(
            grouping_id.alias("rolled_up"),
            *(metric.alias(n) for n, metric in metrics.items()),
        )
        .select("rolled_up", *_DIMENSION_GROUPING_BITS, *metrics)
    )


def _with_deduplicated_user_ids(per_user: DataFrame) -> DataFrame:
    """Add ``user_<grouping_id>`` columns: the user ID on its first row per group, otherwise null.

    Each user appears once per group, so per-cell counts sum to the group's distinct user count.
    """
    user_id = F.col("user_id")
    dimensions = list(_DIMENSION_GROUPING_BITS)
    # Rows are far larger in memory than in the shuffle, so AQE must not coalesce these partitions.
    df = per_user.repartition(
        settings.get_shuffle_partitions(per_user.sparkSession), user_id
    )
    # Each subset of three dimensions is a prefix of some rotation, so three sorts cover all eight.
    for rotation in range(len(dimensions)):
        sort_columns, user_id_columns = (
            dimensions[rotation:] + dimensions[:rotation],
            {},
        )
        user_window = Window.partitionBy(user_id).orderBy(*sort_columns)
        change_flags = [
            ~F.lag(name).over(user_window).eqNullSafe(F.col(name))
            for name in sort_columns
        ]
        for prefix_len in range(len(sort_columns) + 1):
            column = f"user_{sum(_DIMENSION_GROUPING_BITS[name] for name in sort_columns[prefix_len:])}"
            if column not in df.columns:
                is_first = reduce(
                    operator.or_,
                    change_flags[:prefix_len],
                    F.row_number().over(user_window) == 1,
                )
                user_id_columns[column] = F.when(is_first, user_id)
        df = df.withColumns(user_id_columns)
    return df


def time_risk_profile(
    transactions: DataFrame, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Compare rule-based time risk with observed fraud per hour of week. Takes unscored records."""
    day = F.col("day_of_week")
    hour = F.col("hour_of_day")
    observed_counts = (
        filter_not_null(transactions, "is_fraud")
        .filter(day.between(*DAY_RANGE) & hour.between(*HOUR_RANGE))
        .groupBy(day, hour)
        .agg(F.count("*").alias("txn_count"), risk.fraud_count().alias("fraud_count"))
    )
    week_hours = transactions.sparkSession.range(_HOURS_PER_WEEK).select(
        F.floor(F.col("id") / _HOURS_PER_DAY).alias("day_of_week"),
        (F.col("id") % _HOURS_PER_DAY).alias("hour_of_day"),
    )
    # An unpartitioned window is safe here: there are only 168 rows, one per hour of the week.
    total_frauds, total_payments = (
        F.sum(n).over(Window.partitionBy()) for n in ("fraud_count", "txn_count")
    )
    fraud_rate = F.try_divide("fraud_count", "txn_count")
    return (
        week_hours.join(observed_counts, week_hours.columns, "left")
        .fillna(0)
        .select(
            day,
            hour,
            risk.time_risk_score(hour, day, rules).alias("time_risk_score"),
            "txn_count",
            "fraud_count",
            fraud_rate.alias("fraud_rate"),
            F.try_divide(fraud_rate, F.try_divide(total_frauds, total_payments)).alias(
                "lift"
            ),
        )
    )
