"""Daily transaction volume forecasts per category.

The forecast is the product of a linear trend, a weekday factor and the category's share. Trend and
weekday seasonality are pooled across categories to limit noise from low-volume ones.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import times
from tillwatch.operators.staging import stage
from tillwatch.operators.validity import filter_valid_timestamps
from tillwatch.record import CATEGORIES

FORECAST_START = date(2023, 3, 18)

# Shrinkage prior: a category's own weekday pattern gets half weight at this many transactions.
_PATTERN_PRIOR = 2_000
# Added to the variance of the day offsets to shrink the slope towards zero for short histories.
_LEVEL_PRIOR = 7
_RECENT_DAYS = 28


def forecast_category_volume(
    transactions: DataFrame,
    start: date = FORECAST_START,
    horizon_days: int = 14,
    half_life_days: float = 182,
) -> DataFrame:
    """Return forecast and actual counts per category and day, beginning at ``start``.

    Trains on all days before ``start``, with weights that halve every ``half_life_days``.
    The first aggregation leaves one row per category and day, so the windows below cover only a
    few thousand rows per year regardless of input size.
    """
    day, train_count = F.col("day"), F.col("seen")

    def weighted_sum(value: Column, *keys: str) -> Column:
        return F.sum(value * F.col("weight")).over(Window.partitionBy(*keys))

    def weighted_mean(value: Column, *keys: str) -> Column:
        return F.try_divide(
            weighted_sum(value, *keys),
            weighted_sum(F.when(value.isNotNull(), 1), *keys),
        )

    def group_factor(key: str) -> Column:
        return F.coalesce(
            F.try_divide(weighted_mean(train_count, key), weighted_mean(train_count)),
            F.lit(1.0),
        )

    level, day_delta = F.col("level"), F.col("lead")
    slope = F.zeroifnull(
        F.try_divide(
            weighted_mean(day_delta * level),
            weighted_mean(day_delta * day_delta) + _LEVEL_PRIOR,
        )
    )
    trend = F.greatest(weighted_mean(level) + slope * day_delta, F.lit(0.0))
    observed, expected = (
        F.zeroifnull(weighted_sum(F.col(name), "category", "weekday"))
        for name in ("seen", "pooled")
    )
    category_weekday_factor = (observed + _PATTERN_PRIOR) / (expected + _PATTERN_PRIOR)
    return (
        _with_training_counts(
            _daily_counts(transactions, start, horizon_days), half_life_days
        )
        .withColumn("weekday_factor", group_factor("weekday"))
        .withColumn("level", F.try_divide(train_count, F.col("weekday_factor")))
        .withColumn("lead", day - weighted_mean(F.when(level.isNotNull(), day)))
        .withColumn(
            "pooled", trend * F.col("weekday_factor") * group_factor("category")
        )
        .withColumn("forecast_count", F.col("pooled") * category_weekday_factor)
        .filter(day >= 0)
        .select("category", "txn_date", "actual_count", "forecast_count")
    )


def _daily_counts(transactions: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Count transactions per category and day, where ``day`` is the offset from ``start``.

    Missing days are zero-filled if they are recent or within a week after a transaction. Longer
    gaps, such as after a timestamp from an unset clock, are treated as inactive and get no rows.
    """
    day = F.col("day")
    day_offset = F.date_diff(times.utc_date(F.col("event_ts")), F.lit(start))
    counts = stage(
        filter_valid_timestamps(
            transactions.filter(F.col("category").isin(*CATEGORIES))
        )
        .groupBy("category", day_offset.alias("day"))
        .agg(F.count("*").alias("actual_count"))
    ).rows
    recent_days = transactions.sparkSession.range(-_RECENT_DAYS, horizon_days).select(
        F.col("id").cast("int")
    )
    days = (
        counts.select(F.explode(F.sequence(day, day + 6)).alias("day"))
        .union(recent_days)
        .distinct()
    )
    return (
        days.filter(day < horizon_days)
        .withColumn("category", F.explode(F.lit(list(CATEGORIES))))
        .join(counts, ["category", "day"], "left")
        .fillna(0)
        .withColumn("txn_date", F.date_add(F.lit(start), "day"))
        .withColumn("weekday", F.weekday("txn_date"))
    )


def _with_training_counts(counts: DataFrame, half_life_days: float) -> DataFrame:
    """Add the outlier-capped training count and its weight; both are null in the forecast period."""
    day = F.col("day")
    count = F.col("actual_count")
    weight = F.col("weight")
    recent_total = F.when(day.between(-_RECENT_DAYS, -1), F.col("day_total"))
    # Sparse early history is unreliable, so down-weight it until it totals a typical day's volume.
    running_total = F.sum(count).over(Window.orderBy(day))
    median_total = F.col("usual")
    ramp_up = (
        F.least(F.try_divide(running_total, median_total), F.sign(running_total)) ** 2
    )
    frequency = F.zeroifnull(F.round(100 * weight)).cast("long")
    weighted_median = F.percentile(count, 0.5, frequency).over(
        Window.partitionBy("category", "weekday")
    )
    # Cap at 1.5 times the weighted median plus four standard deviations of Poisson noise.
    upper_bound = 1.5 * weighted_median + 4 * F.sqrt(weighted_median + 1)
    return (
        counts.withColumn("day_total", F.sum(count).over(Window.partitionBy(day)))
        .withColumn("usual", F.median(recent_total).over(Window.partitionBy()))
        .withColumn("weight", F.when(day < 0, ramp_up * F.pow(2, day / half_life_days)))
        .withColumn("seen", F.when(day < 0, F.least(count, upper_bound)))
    )
