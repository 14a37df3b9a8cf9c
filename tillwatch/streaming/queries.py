"""Entry points that run the streaming jobs on the tables in a data directory.

Each job processes its input with the trigger settings in ``pace`` and returns what it wrote. When
rerun with the same ``output``, it processes only new files. Without ``output`` it starts from
scratch under ``spark.checkpoint.dir``. ``size_s`` is the window duration in seconds.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.windows import WINDOW_S
from tillwatch.sources.tables import EVENTS, HISTORY, MESSAGES, SENDS, with_arrival_time
from tillwatch.streaming import accounts, intake, monitor, overdue, sessions, windows
from tillwatch.streaming.consumer import DEFAULT_TRIGGER, Consumer, Pace
from tillwatch.streaming.feed import read_ordered_events, read_unordered_stream
from tillwatch.streaming.run_consumer import consume_runs


def stream_source(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Write every incoming event, filling in missing arrival timestamps."""
    consumer = Consumer.at(spark, output, pace)
    return consumer.write(
        with_arrival_time(read_unordered_stream(consumer, EVENTS, data_dir)), "events"
    )


def quarantine_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Split events into valid and quarantined records, and return the quarantined ones."""
    consumer = Consumer.at(spark, output, pace)
    return intake.route_events(
        read_unordered_stream(consumer, EVENTS, data_dir), consumer
    ).rejected


def exactly_once_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Deduplicate by transaction id, keeping the first valid event."""
    consumer = Consumer.at(spark, output, pace)
    return intake.deduplicate_events(
        read_ordered_events(consumer, data_dir), consumer
    ).accepted


def ingest_json_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Parse JSON messages into typed records, quarantine invalid ones, and return their union."""
    consumer = Consumer.at(spark, output, pace)
    result = intake.ingest_messages(
        read_unordered_stream(consumer, MESSAGES, data_dir), consumer
    )
    return result.accepted.unionByName(
        result.rejected.drop("payload"), allowMissingColumns=True
    )


def closed_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    size_s: int = WINDOW_S,
) -> DataFrame:
    """Write the transaction count, total amount and fraud count once per closed window."""
    consumer = Consumer.at(spark, output, pace)
    return windows.write_window_totals(
        read_ordered_events(consumer, data_dir), consumer, size_s
    )


def window_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    size_s: int = WINDOW_S,
) -> DataFrame:
    """Write a nested report per closed window, and return it flattened to one row per category."""
    consumer = Consumer.at(spark, output, pace)
    events = read_ordered_events(consumer, data_dir)
    return windows.flatten_report(windows.write_window_report(events, consumer, size_s))


def sliding_window_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    size_s: int = WINDOW_S,
) -> DataFrame:
    """Write category metrics for windows that slide by half their duration."""
    consumer = Consumer.at(spark, output, pace)
    events = read_ordered_events(consumer, data_dir)
    return windows.write_sliding_stats(
        events, consumer, size_s, slide_s=max(1, size_s // 2)
    )


def event_time_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    size_s: int = WINDOW_S,
) -> DataFrame:
    """Write totals per event-time window, allowing one minute for late events."""
    consumer = Consumer.at(spark, output, pace)
    return windows.write_event_time_windows(
        read_ordered_events(consumer, data_dir), consumer, size_s
    )


def window_top_merchants(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    size_s: int = WINDOW_S,
) -> DataFrame:
    """Write the top five merchants by revenue in each closed window."""
    consumer = Consumer.at(spark, output, pace)
    return windows.write_top_merchants(
        read_ordered_events(consumer, data_dir), consumer, size_s
    )


def approx_active_users_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    size_s: int = WINDOW_S,
) -> DataFrame:
    """Write approximate distinct user and merchant counts for each closed window."""
    consumer = Consumer.at(spark, output, pace)
    return windows.write_active_accounts(
        read_ordered_events(consumer, data_dir), consumer, size_s
    )


def user_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Sessionize each user's payments with a 30-second inactivity gap."""
    consumer = Consumer.at(spark, output, pace)
    return sessions.write_user_sessions(
        read_ordered_events(consumer, data_dir), consumer
    )


def stream_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    size_s: int = WINDOW_S,
) -> DataFrame:
    """Report totals, latency, queue depth and the running count per closed window."""
    return monitor.run_monitor(
        spark, EVENTS.path(data_dir), output, size_s, pace=pace
    ).report()


def live_consumer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    size_s: int = WINDOW_S,
) -> DataFrame:
    """Report windowed category metrics, latency and final statistics for each run."""
    return consume_runs(spark, EVENTS.path(data_dir), output, size_s, pace=pace).flat()


def stream_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    size_s: int = WINDOW_S,
) -> DataFrame:
    """Drain the stream and report its final statistics."""
    consumer = Consumer.at(spark, output, pace)
    return monitor.summarize_stream(
        read_unordered_stream(consumer, EVENTS, data_dir), consumer, size_s
    )


def rolling_latency_percentiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    size_s: int = WINDOW_S,
) -> DataFrame:
    """Write latency percentiles over each category's last 10,000 events at every window close."""
    consumer = Consumer.at(spark, output, pace)
    events = read_ordered_events(consumer, data_dir)
    return monitor.write_rolling_percentiles(events, consumer, size_s=size_s)


def live_clock_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    size_s: int = WINDOW_S,
) -> DataFrame:
    """Timestamp events on read, and report latency and throughput per processing-time window."""
    consumer = Consumer.at(spark, output, pace)
    return monitor.monitor_processing_time(
        read_unordered_stream(consumer, EVENTS, data_dir), consumer, size_s
    )


def score_event_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Compute a risk score for each streaming event using historical statistics."""
    consumer = Consumer.at(spark, output, pace)
    events = read_unordered_stream(consumer, EVENTS, data_dir)
    return accounts.write_risk_scores(events, HISTORY.read(spark, data_dir), consumer)


def live_user_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Incrementally update the historical user profiles with streaming events."""
    consumer = Consumer.at(spark, output, pace)
    events = read_unordered_stream(consumer, EVENTS, data_dir)
    return accounts.update_user_profiles(
        events, HISTORY.read(spark, data_dir), consumer
    )


def running_spend_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Alert on payments that exceed five times the user's running mean."""
    consumer = Consumer.at(spark, output, pace)
    return accounts.write_spend_alerts(
        read_ordered_events(consumer, data_dir), consumer
    )


def merchant_fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Flag five-minute windows in which a merchant's fraud rate doubles."""
    consumer = Consumer.at(spark, output, pace)
    events = read_ordered_events(consumer, data_dir)
    return accounts.write_merchant_alerts(
        events, HISTORY.read(spark, data_dir), consumer
    )


def overdue_sends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Report the sends that were not received within ten seconds."""
    consumer = Consumer.at(spark, output, pace)
    sends = read_unordered_stream(consumer, SENDS, data_dir)
    events = read_ordered_events(consumer, data_dir)
    return overdue.write_overdue_sends(sends, events, consumer)
