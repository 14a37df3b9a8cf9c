"""Batch job entry points that read their input tables from a data directory.

Each job takes a Spark session and ``data_dir``. Jobs that write results also accept ``output``,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.files import new_output_path
from tillwatch.plans import (
    behaviour,
    capacity,
    cleaning,
    correlations,
    deliveries,
    drift,
    features,
    latency,
    network,
    profiles,
    quality,
    runs,
    score_reports,
    sketches,
    spend_baseline,
    traffic,
    velocity,
)
from tillwatch.sources.sinks import write_table
from tillwatch.sources.tables import DELIVERIES, EVENTS, HISTORY, MERCHANTS, RUNS, SENDS


def _scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.score_transactions(HISTORY.read(spark, data_dir))


def fraud_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history with its 14 amount, user, merchant, time and risk features."""
    output = output or new_output_path(spark, "features")
    return features.run_feature_job(spark, HISTORY.path(data_dir), output).rows


def validated_fraud_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows that fail validation and write features for the valid rows."""
    raw_df = spark.read.parquet(HISTORY.path(data_dir))
    output = output or new_output_path(spark, "validated-features")
    return quality.run_validated_feature_job(raw_df, output).features.rows


def features_by_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write features partitioned by transaction date and summarize each partition."""
    features_df = features.add_features(HISTORY.read(spark, data_dir))
    result = features.write_by_date(
        features_df, output or new_output_path(spark, "features-by-date")
    )
    return features.summarize_date_partitions(result.rows)


def user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the spend features as a table with one row per user."""
    user_stats = profiles.compute_user_stats(HISTORY.read(spark, data_dir))
    return write_table(
        user_stats, output or new_output_path(spark, "user-profiles")
    ).rows


def merchant_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each merchant's volume and fraud rate, joined with the merchant lookup table."""
    history = HISTORY.read(spark, data_dir)
    merchants = MERCHANTS.read(spark, data_dir)
    output = output or new_output_path(spark, "merchant-profiles")
    return write_table(profiles.merchant_profiles(history, merchants), output).rows


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round every amount to cents and clip it to the valid range."""
    amounts = HISTORY.read(spark, data_dir).select("transaction_id", "amount")
    return cleaning.with_normalized_amount(amounts)


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format event time strings into timestamps and a canonical string format."""
    return cleaning.with_event_time(
        EVENTS.read(spark, data_dir).select("seq", "timestamp")
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hour and weekday from each transaction's timestamp and validate the stored values."""
    columns = ("transaction_id", "timestamp", "hour_of_day", "day_of_week")
    return cleaning.with_calendar_parts(HISTORY.read(spark, data_dir).select(*columns))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions that fail each data quality check."""
    history = HISTORY.read(spark, data_dir)
    merchants = MERCHANTS.read(spark, data_dir)
    return quality.data_quality_report(history, merchants)


def transaction_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and distinguish exact duplicates from ID collisions."""
    return quality.transaction_id_collisions(HISTORY.read(spark, data_dir))


def merchant_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check merchant names on transactions against the merchant lookup table."""
    history = HISTORY.read(spark, data_dir)
    merchants = MERCHANTS.read(spark, data_dir)
    return quality.merchant_name_audit(history, merchants)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between live events and historical transactions."""
    return drift.feature_drift(
        HISTORY.read(spark, data_dir), EVENTS.read(spark, data_dir)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features, the amount and the fraud label."""
    return correlations.feature_correlations(
        features.add_features(HISTORY.read(spark, data_dir))
    )


def live_score_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between live scores and scores from the next batch run."""
    return drift.live_score_skew(
        HISTORY.read(spark, data_dir), EVENTS.read(spark, data_dir)
    )


def upsert_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the history into a table and upsert the daily deliveries."""
    table = deliveries.TransactionTable(
        spark, output or new_output_path(spark, "transactions")
    )
    table.load(HISTORY.read(spark, data_dir))
    table.merge(DELIVERIES.read(spark, data_dir))
    return table.read()


def refresh_fraud_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature table from the history and refresh it with the deliveries."""
    table = deliveries.FeatureTable(
        spark, output or new_output_path(spark, "refreshed-features")
    )
    table.load(HISTORY.read(spark, data_dir))
    table.refresh(DELIVERIES.read(spark, data_dir))
    return table.read()


def merchant_profile_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a version history of the merchant features as of each delivery."""
    history = HISTORY.read(spark, data_dir)
    updates = DELIVERIES.read(spark, data_dir)
    output = output or new_output_path(spark, "merchant-versions")
    return deliveries.store_merchant_versions(history, updates, output).read_numbered()


def user_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users whose spend statistics were changed by the deliveries."""
    history = HISTORY.read(spark, data_dir)
    updates = DELIVERIES.read(spark, data_dir)
    return deliveries.user_profile_changes(history, updates)


def daily_totals_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build daily category totals and backfill the dates affected by late-arriving data."""
    table = deliveries.DailyTotals(
        spark, output or new_output_path(spark, "daily-totals")
    )
    table.load(HISTORY.read(spark, data_dir))
    table.update(DELIVERIES.read(spark, data_dir))
    return table.read()


def top_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's 20 highest-scoring transactions with their largest score component."""
    return score_reports.top_risk_transactions(_scored_history(spark, data_dir))


def risk_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the risk score concentrates fraud in its top deciles."""
    return score_reports.risk_score_deciles(_scored_history(spark, data_dir))


def risk_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the risk score and its inputs."""
    return score_reports.risk_score_auc(_scored_history(spark, data_dir))


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert count, precision and recall for each candidate threshold."""
    return score_reports.risk_threshold_sweep(_scored_history(spark, data_dir))


def fraud_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud rate with the mean score by category, country and amount bin."""
    return score_reports.fraud_rate_breakdown(_scored_history(spark, data_dir))


def time_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the night and weekend risk weights for each hour of the week."""
    return score_reports.time_risk_profile(HISTORY.read(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the risk score using statistics from earlier transactions only."""
    return behaviour.point_in_time_features(HISTORY.read(spark, data_dir))


def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's activity over the trailing hour and day for each transaction."""
    return velocity.user_velocity(HISTORY.read(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges made within a minute under different transaction IDs."""
    return behaviour.double_charges(HISTORY.read(spark, data_dir))


def merchant_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's rolling seven-day fraud rate with its historical rate."""
    return behaviour.merchant_fraud_trend(HISTORY.read(spark, data_dir))


def robust_spend_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean spend, excluding high outliers."""
    return spend_baseline.robust_spend_baseline(HISTORY.read(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users linked by fraud at the same merchant in the same hour."""
    return network.fraud_rings(HISTORY.read(spark, data_dir))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate fraud rates over the user-merchant graph to find accounts linked to fraud."""
    return network.fraud_risk_propagation(HISTORY.read(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p95 and p99 latency per category and overall."""
    return latency.latency_percentiles(EVENTS.read(spark, data_dir))


def recent_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's latency sample: the 10,000 most recent events."""
    return latency.recent_latencies(EVENTS.read(spark, data_dir))


def backlog_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events produced but not yet received at the end of each window."""
    return latency.backlog_depth(EVENTS.read(spark, data_dir))


def latency_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive windows whose p99 latency exceeds ten seconds into episodes."""
    return latency.latency_breach_episodes(EVENTS.read(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late events for each candidate watermark delay."""
    return latency.lateness_profile(EVENTS.read(spark, data_dir))


def window_category_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly category metrics over the history, with a running count."""
    return traffic.window_category_backfill(HISTORY.read(spark, data_dir))


def throughput_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's throughput and peak per-second rate."""
    return traffic.throughput_peaks(EVENTS.read(spark, data_dir))


def window_flush_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long gaps in traffic delayed each window's flush."""
    return traffic.window_flush_delays(EVENTS.read(spark, data_dir))


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redeliveries inflate each category's count and total."""
    return traffic.redelivery_impact(EVENTS.read(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumer's final statistics from its stored events."""
    return traffic.run_summary(EVENTS.read(spark, data_dir))


def failure_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid events each run receives before three consecutive invalid events stop it."""
    return runs.failure_cutoff(EVENTS.read(spark, data_dir))


def load_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's target rate alongside its throughput, latency and dropped events."""
    return runs.load_test_report(
        *(table.read(spark, data_dir) for table in (RUNS, SENDS, EVENTS))
    )


def producer_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's per-second send rate with its steady, burst or ramp load profile."""
    return runs.producer_pacing(RUNS.read(spark, data_dir), SENDS.read(spark, data_dir))


def capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the queue size each standard consumer needs to avoid drops, per run and overall."""
    return capacity.capacity_plan(SENDS.read(spark, data_dir))


def drop_rate_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of sent events that never arrived, per window."""
    return runs.drop_rate_by_window(
        SENDS.read(spark, data_dir), EVENTS.read(spark, data_dir)
    )


def queue_depth_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's mean and peak queue depth with its queue capacity."""
    return runs.queue_depth_by_run(
        EVENTS.read(spark, data_dir), RUNS.read(spark, data_dir)
    )


def consumer_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrival gaps over two seconds and distinguish consumer stalls from an idle producer."""
    return runs.consumer_stalls(
        EVENTS.read(spark, data_dir), SENDS.read(spark, data_dir)
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per minute, per hour and overall."""
    return sketches.approx_latency_percentiles(EVENTS.read(spark, data_dir))


def approx_distinct_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches per merchant and estimate daily, monthly and overall distinct users."""
    daily_sketches = sketches.daily_user_sketches(HISTORY.read(spark, data_dir))
    result = write_table(
        daily_sketches, output or new_output_path(spark, "user-sketches")
    )
    return sketches.estimate_distinct_users(result.rows)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and merchants with at least 0.5% of all transactions."""
    return sketches.find_heavy_hitters(HISTORY.read(spark, data_dir))


def approx_risk_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentile rank (0 to 1) of each transaction's risk score."""
    return sketches.with_risk_percentile(_scored_history(spark, data_dir)).select(
        "transaction_id",
        "user_id",
        "merchant_id",
        "fraud_risk_score",
        "risk_percentile",
    )
