"""Outlier-resistant mean spend per user, computed by iterative sigma clipping.

Each iteration drops amounts more than three sample standard deviations above the mean of the
remaining amounts, until none are dropped. For most users, the amounts are collected into an array
and trimmed after a single shuffle. The few skewed users with too many rows for an array need one
distributed aggregation per iteration.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.lookup import lookup_join, split_skewed_keys
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import filter_not_null


def robust_spend_baseline(
    transactions: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute the count, mean and max of each user's positive amounts after trimming outliers."""
    payments = filter_not_null(transactions, "user_id").filter(F.col("amount") > 0)
    non_skewed, skewed = split_skewed_keys(
        payments.select("user_id", "amount"), "user_id"
    )
    baselines = [_trim_in_arrays(non_skewed, num_stddevs, max_iterations)]
    if skewed is not None:
        baselines += _trim_by_aggregation(
            stage(skewed).rows, num_stddevs, max_iterations
        )
    return reduce(DataFrame.unionByName, baselines)


def _trim_in_arrays(
    payments: DataFrame, num_stddevs: float, max_iterations: int
) -> DataFrame:
    def trim_once(state: Column, iteration: Column) -> Column:
        retained = state["kept"]
        effective_iterations = state["effective"]

        def build_next_state(remaining: Column) -> Column:
            any_removed = (F.size(remaining) < F.size(retained)).cast("int")
            return F.struct(
                remaining.alias("kept"),
                (effective_iterations + any_removed).alias("effective"),
            )

        next_state = F.transform(
            F.array(_drop_high_outliers(retained, num_stddevs)), build_next_state
        )[0]
        return F.when(
            (effective_iterations == iteration) & (F.size(retained) > 1), next_state
        ).otherwise(state)

    initial_state = F.struct(
        F.col("amounts").alias("kept"), F.lit(0).alias("effective")
    )
    retained = F.col("end.kept")
    return (
        payments.groupBy("user_id")
        # Sort so that floating-point sums are deterministic regardless of shuffle order.
        .agg(F.sort_array(F.collect_list("amount")).alias("amounts"))
        .withColumn(
            "end",
            F.aggregate(F.lit(list(range(max_iterations))), initial_state, trim_once),
        )
        .select(
            "user_id",
            F.size("amounts").cast("long").alias("txn_count"),
            F.size(retained).cast("long").alias("kept_count"),
            (F.aggregate(retained, F.lit(0.0), _add_amount) / F.size(retained)).alias(
                "robust_avg_spend"
            ),
            F.array_max(retained).alias("max_kept_amount"),
            F.col("end.effective").alias("rounds"),
        )
    )


def _add_amount(total: Column, amount: Column) -> Column:
    return total + amount


def _drop_high_outliers(amounts: Column, num_stddevs: float) -> Column:
    """Apply one trimming iteration. Finish functions bind each sum so it is evaluated only once."""
    count = F.size(amounts)

    def trim_using_total(total: Column) -> Column:
        mean = total / count

        def filter_by_upper_bound(sum_of_squares: Column) -> Column:
            upper_bound = mean + num_stddevs * F.sqrt(sum_of_squares / (count - 1))
            return F.filter(amounts, lambda amount: amount <= upper_bound)

        def add_squared_deviation(acc: Column, amount: Column) -> Column:
            return acc + (amount - mean) * (amount - mean)

        return F.aggregate(
            amounts, F.lit(0.0), add_squared_deviation, filter_by_upper_bound
        )

    return F.aggregate(amounts, F.lit(0.0), _add_amount, trim_using_total)


def _trim_by_aggregation(
    payments: DataFrame, num_stddevs: float, max_iterations: int
) -> Iterator[DataFrame]:
    """Yield, for each iteration, the baselines of users that converged or reached the limit."""
    # The floating-point mean of identical amounts can fall just below them, so skip the bound.
    has_variance = F.min("amount") < F.max("amount")
    upper_bound = F.when(
        has_variance, F.avg("amount") + num_stddevs * F.stddev_samp("amount")
    )
    has_outliers = (F.col("max_kept_amount") > F.col("ceiling")).eqNullSafe(True)
    retained = payments.withColumn("txn_count", F.lit(0))
    for iteration in range(max_iterations + 1):
        user_stats = stage(
            retained.groupBy("user_id").agg(
                F.greatest(F.max("txn_count"), F.count("*")).alias("txn_count"),
                F.count("*").alias("kept_count"),
                F.avg("amount").alias("robust_avg_spend"),
                F.max("amount").alias("max_kept_amount"),
                F.when(F.lit(iteration < max_iterations), upper_bound).alias("ceiling"),
            )
        )
        if not user_stats.row_count:
            return
        yield user_stats.rows.filter(~has_outliers).drop("ceiling").withColumn(
            "rounds", F.lit(iteration)
        )
        with_bounds = lookup_join(payments, user_stats, ["user_id"], "inner")
        retained = with_bounds.filter(
            has_outliers & (F.col("amount") <= F.col("ceiling"))
        )
