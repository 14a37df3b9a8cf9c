"""Drift between live events and historical transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import risk
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import filter_valid_records
from tillwatch.plans.features import Baseline

MONITORED_FEATURES = ("amount_bin", "category", "currency", "country")
# Additive smoothing, so that a value missing from one table still has a nonzero proportion.
_SMOOTHING = 0.5


def feature_drift(history: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each monitored feature's population stability index (PSI) and its per-value terms."""

    def select_tagged_features(df: DataFrame, is_live: bool) -> DataFrame:
        binned = df.withColumn("amount_bin", risk.amount_bin(F.col("amount")))
        return binned.select(*MONITORED_FEATURES, F.lit(is_live).alias("live"))

    counts = stage(
        select_tagged_features(history, is_live=False)
        .unionByName(select_tagged_features(events, is_live=True))
        .unpivot("live", list(MONITORED_FEATURES), "feature", "feature_value")
        .groupBy("feature", "feature_value")
        .agg(
            F.count_if(~F.col("live")).alias("history_rows"),
            F.count_if("live").alias("event_rows"),
        )
    ).rows
    count_columns = ("history_rows", "event_rows")
    totals = counts.groupBy("feature").agg(
        *(
            F.sum(F.col(column) + _SMOOTHING).alias(f"all_{column}")
            for column in count_columns
        )
    )

    def smoothed_proportion(column: str) -> Column:
        return (F.col(column) + _SMOOTHING) / F.col(f"all_{column}")

    expected, actual = map(smoothed_proportion, count_columns)
    psi_term = (actual - expected) * F.log(actual / expected)
    terms = lookup_join(counts, totals, ["feature"]).select(
        *counts.columns, psi_term.alias("psi_term")
    )
    feature_psi = terms.groupBy("feature").agg(F.sum("psi_term").alias("feature_psi"))
    return lookup_join(terms, feature_psi, ["feature"])


def live_score_skew(history: DataFrame, events: DataFrame) -> DataFrame:
    """Compare live and batch scores of valid events, per category and overall (null category).

    The live score uses only the history as its baseline. The batch score is what the next feature
    job computes once the events are appended to the history. Events from new users have only a
    batch score.
    """
    columns = ("transaction_id", "user_id", "merchant_id", "amount", "is_fraud")
    live_df = stage(
        filter_valid_records(events).select(
            *columns, "category", "hour_of_day", "day_of_week"
        )
    ).rows
    history_df = history.select(*columns)
    baselines = {
        "live_score": history_df,
        "batch_score": history_df.union(live_df.select(*columns)),
    }
    for score_name, baseline_df in baselines.items():
        score = F.col("fraud_risk_score").alias(score_name)
        live_df = (
            Baseline.for_scoring(baseline_df)
            .apply(live_df)
            .select(*live_df.columns, score)
        )

    live_score = F.col("live_score")
    batch_score = F.col("batch_score")
    abs_diff = F.abs(live_score - batch_score)
    category_scores = live_df.select(
        F.explode(F.array("category", F.lit(None))), live_score, batch_score
    )
    # The placeholder preserves the overall row for empty input without affecting the aggregates.
    placeholder = events.sparkSession.range(1).select(F.lit(False).alias("is_event"))
    return (
        category_scores.toDF("category", *baselines)
        .withColumn("is_event", F.lit(True))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            F.count_if("is_event").alias("event_count"),
            F.count(abs_diff).alias("compared_count"),
            F.count_if(live_score.isNull() & batch_score.isNotNull()).alias(
                "batch_only_count"
            ),
            *(
                F.avg(F.when(abs_diff.isNotNull(), F.col(n))).alias(f"avg_{n}")
                for n in baselines
            ),
            F.avg(abs_diff).alias("avg_gap"),
            F.max(abs_diff).alias("max_gap"),
        )
    )
