"""Fraud analysis on the bipartite user-merchant transaction graph."""

from itertools import cycle, islice, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import risk, times
from tillwatch.operators.components import connected_components
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.staging import StagedDataFrame, stage
from tillwatch.operators.validity import filter_valid_timestamps, filter_not_null

_ACCOUNT_TYPES = {"merchant_id": "merchant", "user_id": "user"}


def fraud_rings(transactions: DataFrame, period_s: int = times.HOUR_S) -> DataFrame:
    """Find connected components of users linked by fraud at the same merchant in the same period.

    Periods default to clock hours. Within each merchant and period, every user is linked to the
    minimum user ID. This gives the same components with one edge per user instead of one per pair.
    """
    group_keys = ["merchant_id", "period"]
    fraud_counts = stage(
        filter_valid_timestamps(
            filter_not_null(transactions, "user_id", "merchant_id").filter(
                F.col("is_fraud") == 1
            )
        )
        .withColumn("period", times.period_index(F.col("event_ts"), period_s))
        .groupBy("user_id", *group_keys)
        .agg(F.count("*").alias("fraud_rows"))
    ).rows
    hubs = fraud_counts.groupBy(*group_keys).agg(F.min("user_id").alias("hub"))
    edges = lookup_join(fraud_counts, hubs, group_keys).select("user_id", "hub")
    components = connected_components(edges).withColumnRenamed("node", "user_id")

    user_fraud_counts = fraud_counts.groupBy("user_id").agg(
        F.sum("fraud_rows").alias("fraud_rows")
    )
    members = stage(components.join(user_fraud_counts, "user_id")).rows
    rings = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("fraud_rows").alias("ring_fraud_rows"),
    )
    return lookup_join(members, rings, ["component"]).drop("component", "fraud_rows")


def fraud_risk_propagation(
    transactions: DataFrame, steps: int = 10, own_weight: float = 0.15
) -> DataFrame:
    """Blend each account's fraud rate with its neighbours' weighted mean risk ``steps`` times.

    The graph is bipartite: user risk depends only on merchants, and vice versa. Each join can
    therefore propagate two consecutive iterations at once, which halves the passes over the edges.
    """
    edges = stage(
        filter_not_null(transactions, *_ACCOUNT_TYPES)
        .groupBy(*_ACCOUNT_TYPES)
        .agg(
            F.count("*").alias("payments"),
            risk.fraud_count().alias("frauds"),
            F.count("is_fraud").alias("labelled"),
        )
    ).rows
    own_rate = F.coalesce(F.try_divide(F.sum("frauds"), F.sum("labelled")), F.lit(0.0))

    def blend_risk(risk_column: str) -> Column:
        neighbour_risk = F.sum(F.col("payments") * F.col(risk_column)) / F.sum(
            "payments"
        )
        # Neighbour risk is null before step 0, so each account starts at its own fraud rate.
        return F.coalesce(
            own_weight * own_rate + (1 - own_weight) * neighbour_risk, own_rate
        )

    def stage_state(
        df: DataFrame, key: str, previous: Column, current: Column
    ) -> StagedDataFrame:
        account_risk = df.groupBy(key).agg(own_rate, previous, current)
        return stage(account_risk.toDF(key, "own_fraud_rate", "previous", "current"))

    keys = list(islice(cycle(_ACCOUNT_TYPES), steps + 2))
    prev_state = None
    state = stage_state(edges, keys[0], F.lit(None).cast("double"), own_rate)
    for source_key, target_key in pairwise(keys):
        joined = lookup_join(edges, state, [source_key])
        prev_state = state
        state = stage_state(
            joined, target_key, blend_risk("previous"), blend_risk("current")
        )
    return _select_account_risk(prev_state, keys[-2], "current").union(
        _select_account_risk(state, keys[-1], "previous")
    )


def _select_account_risk(
    state: StagedDataFrame, key: str, risk_column: str
) -> DataFrame:
    return state.rows.select(
        F.lit(_ACCOUNT_TYPES[key]).alias("account_kind"),
        F.col(key).alias("account_id"),
        "own_fraud_rate",
        F.least(risk_column, F.lit(1.0)).alias("propagated_risk"),
    )
