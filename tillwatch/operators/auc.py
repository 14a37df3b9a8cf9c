"""Exact area under the ROC curve (AUC), computed without a pairwise join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import risk
from tillwatch.operators.running import running, running_sum
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import filter_not_null


def area_under_roc(
    df: DataFrame, score_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute AUC per key: the fraction of fraud/non-fraud pairs ``score_col`` ranks correctly.

    Ties count as half. Rows with a null score or label are excluded. ``auc`` is null unless both
    classes are present.
    """
    counts_by_score = (
        filter_not_null(df, score_col, "is_fraud")
        .groupBy(*keys, score_col)
        .agg(
            risk.fraud_count().alias("fraud"),
            F.count_if(F.col("is_fraud") == 0).alias("clean"),
        )
    )
    negatives_below = F.col("clean_so_far") - F.col("clean") / 2
    pair_count = F.sum("fraud").cast("double") * F.sum("clean")
    return (
        running(
            stage(counts_by_score),
            keys,
            [score_col],
            {"clean_so_far": running_sum(F.col("clean"))},
        )
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("fraud"), F.lit(0)).alias("fraud_rows"),
            F.coalesce(F.sum("clean"), F.lit(0)).alias("clean_rows"),
            F.try_divide(F.sum(F.col("fraud") * negatives_below), pair_count).alias(
                "auc"
            ),
        )
    )
