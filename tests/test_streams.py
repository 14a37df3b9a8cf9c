"""Tests for streaming jobs on small feeds with hand-computed results. Invalid input is synthetic."""

import logging
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    append_parquet_file,
    at,
    make_event,
    make_dataframe,
    make_payment,
    collect_sorted_tuples,
)
from tillwatch.sources.tables import EVENTS, HISTORY, MESSAGES
from tillwatch.streaming import accounts, intake, monitor, sessions, windows
from tillwatch.streaming.consumer import Consumer
from tillwatch.streaming.run_consumer import RunConsumer

WORKED_EXAMPLE = [
    make_event(1, made=0.4, arrived=0.5, category="grocery", amount=10.00),
    make_event(2, made=1.3, arrived=1.5, category="grocery", amount=20.50),
    make_event(3, made=2.2, arrived=2.5, category="travel", amount=100.00, is_fraud=1),
    make_event(4, made=3.1, arrived=3.5, category="travel", amount=50.00),
    make_event(5, made=4.5, arrived=5.0, category="dining", amount=5.25),
    make_event(6, made=5.4, arrived=6.0, category="dining", amount=4.75),
    make_event(7, made=5.8, arrived=6.5, category="grocery", amount=1.00),
    make_event(8, made=6.2, arrived=7.0, category="retail", amount=7.00),
]


@pytest.fixture
def consumer(spark, tmp_path):
    return Consumer(spark, str(tmp_path / "consumer"))


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that appends rows to a source table and returns it as a stream."""

    def append_and_stream(rows, table=EVENTS):
        append_parquet_file(tmp_path, table, rows)
        return table.stream(spark, tmp_path)

    return append_and_stream


def test_monitor_withholds_open_window_until_closed_after_restart(feed, consumer):
    closed_windows = [
        (at(0), at(3), 3, 130.50, 1, 200, 300, 300, 0, 3),
        (at(3), at(6), 2, 55.25, 0, 400, 500, 500, 2, 5),
    ]
    invalid_event = make_event(9, arrived=9.2, amount=None)
    first_run = monitor.Monitor(consumer, size_s=3, last_n=4).run(
        feed([*WORKED_EXAMPLE, invalid_event])
    )
    assert (
        collect_sorted_tuples(first_run.report())
        == collect_sorted_tuples(first_run.live_report())
        == closed_windows
    )
    assert collect_sorted_tuples(
        intake.Quarantine(consumer).read(), "seq", "reject_reason"
    ) == [(9, "no_amount")]

    second_run = monitor.Monitor(consumer, size_s=3, last_n=4).run(
        feed([make_event(10, arrived=9.5)])
    )
    assert collect_sorted_tuples(second_run.report()) == [
        *closed_windows,
        (at(6), at(9), 3, 12.75, 0, 700, 800, 800, 0, 8),
    ]
    assert collect_sorted_tuples(second_run.summary()) == [
        (9, 1, 9.0, 1.0, 700, 800, 800, 4, 3)
    ]


def test_monitor_reads_each_event_once(spark, feed, consumer):
    read_count = spark.sparkContext.accumulator(0)
    count_reads = F.udf(
        lambda seq: read_count.add(1) or True, "boolean"
    ).asNondeterministic()
    stream_monitor = monitor.Monitor(consumer, size_s=3).run(
        feed(WORKED_EXAMPLE).filter(count_reads("seq"))
    )
    assert (stream_monitor.report().count(), stream_monitor.summary().count()) == (2, 1)
    assert read_count.value == len(WORKED_EXAMPLE)


def test_monitor_corrects_queue_depths_and_quarantines_late_events(feed, consumer):
    monitor.Monitor(consumer).run(feed([make_event(1, 5), make_event(2, 15)]))
    stream_monitor = monitor.Monitor(consumer).run(
        feed([make_event(3, 9), make_event(4, 12, made=1), make_event(5, 20)])
    )
    assert collect_sorted_tuples(
        stream_monitor.live_report(), "total_processed", "queue_depth"
    ) == [(1, 0), (3, 0)]
    assert collect_sorted_tuples(
        stream_monitor.report(), "total_processed", "queue_depth"
    ) == [(1, 1), (3, 0)]
    assert collect_sorted_tuples(
        intake.Quarantine(consumer).read(), "seq", "reject_reason"
    ) == [(3, "late")]


def test_monitor_stops_permanently_at_retry_limit(feed, consumer):
    for batch_seqs in (range(4), range(4, 8), range(8, 10)):
        events = feed(
            [
                make_event(n, n, amount=None if n in (1, 3, 4) else 1.0)
                for n in batch_seqs
            ]
        )
        stream_monitor = monitor.Monitor(consumer, retries=2).run(events)
    assert collect_sorted_tuples(
        stream_monitor.summary(), "total_processed", "total_dropped"
    ) == [(2, 3)]


def test_windows_and_retry_limit_apply_per_run(feed, consumer):
    def make_invalid_event(seq, arrival_time):
        return make_event(seq, arrival_time, run_id=2, timestamp="soon")

    RunConsumer(consumer, 3, 2, 2).run(
        feed([*WORKED_EXAMPLE[:5], make_invalid_event(20, 1)])
    )
    remaining_events = [
        *WORKED_EXAMPLE[5:],
        make_invalid_event(21, 6),
        make_event(22, 7, run_id=2),
    ]
    run_consumer = RunConsumer(consumer, size_s=3, retries=2, last_n=2).run(
        feed(remaining_events)
    )
    columns = (
        "window_start",
        "window_end",
        "total_txns",
        "total_amount",
        "queue_depth",
        "p50",
    )
    assert collect_sorted_tuples(run_consumer.reports(), *columns) == [
        (at(0.5), at(3.5), 4, 180.5, 1, 400),
        (at(3.5), at(6.5), 3, 11.0, 2, 700),
    ]
    assert collect_sorted_tuples(run_consumer.final_statistics()) == [
        (1, 8, 0, 8 / 6.5, 800, 800, 800, None, 2),
        (2, 0, 2, 0, 0, 0, 0, 21, 0),
    ]


def test_stream_summary_matches_worked_example(feed, consumer):
    summary = monitor.summarize_stream(feed(WORKED_EXAMPLE), consumer, size_s=3)
    assert collect_sorted_tuples(summary) == [(8, 0, 6.5, 8 / 6.5, 500, 800, 800, 8, 2)]


def test_window_report_is_written_with_nested_schema(feed, consumer):
    report = windows.write_window_report(feed(WORKED_EXAMPLE[:4]), consumer, size_s=3)
    assert [row.asDict(recursive=True) for row in report.collect()] == [
        {
            "window_start": "2024-01-01T00:00:00",
            "window_end": "2024-01-01T00:00:03",
            "window_size_s": 3,
            "categories": {
                "grocery": {"count": 2, "total": 30.5, "avg": 15.25, "max": 20.5},
                "travel": {"count": 1, "total": 100.0, "avg": 100.0, "max": 100.0},
            },
            "total_txns": 3,
            "total_amount": 130.5,
            "fraud_count": 1,
        }
    ]


def test_out_of_order_events_are_counted_within_allowed_lateness_and_logged_beyond_it(
    feed, consumer, caplog
):
    windows.write_window_totals(
        feed([make_event(1, 5), make_event(2, 25)]), consumer, lateness_s=10
    )
    out_of_order_events = [make_event(3, 6), make_event(4, 15), make_event(5, 30)]
    totals = windows.write_window_totals(
        feed(out_of_order_events), consumer, lateness_s=10
    )
    assert collect_sorted_tuples(totals, "window_start", "total_txns") == [
        (at(0), 1),
        (at(10), 1),
    ]
    assert "out of arrival order" in caplog.text


def test_resume_with_different_window_size_raises(feed, consumer):
    events = feed(WORKED_EXAMPLE)
    windows.write_window_totals(events, consumer, size_s=3)
    with pytest.raises(ValueError, match="was started with"):
        windows.write_window_totals(events, consumer, size_s=5)


def test_event_time_windows_tolerate_clock_skew_and_route_late_events_to_side_output(
    spark, feed, consumer, caplog
):
    caplog.set_level(logging.INFO, "tillwatch")
    windows.write_event_time_windows(
        feed([make_event(1, 1), make_event(2, 2, made=9_000)]), consumer
    )
    boundary_events = [make_event(3, 69.999999, made=5), make_event(4, 70, made=5)]
    totals = windows.write_event_time_windows(feed(boundary_events), consumer)
    assert collect_sorted_tuples(totals, "window_start", "total_txns") == [(at(0), 2)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{consumer.folder}/late_events"), "seq"
    ) == [(4,)]
    assert "1 events came too late" in caplog.text


def test_session_closes_one_microsecond_after_gap(feed, consumer):
    def ingest_and_collect_sessions(*rows):
        closed_sessions = sessions.write_user_sessions(feed(rows), consumer)
        return collect_sorted_tuples(
            closed_sessions, "session_start", "last_arrival", "txn_count"
        )

    assert (
        ingest_and_collect_sessions(make_event(1, 0), make_event(2, 30, user_id=None))
        == []
    )
    assert ingest_and_collect_sessions(
        make_event(3, 30), make_event(4, 60.000001, user_id=None)
    ) == [(at(0), at(30), 2)]


def test_each_event_is_routed_to_exactly_one_table(feed, consumer):
    rows = [
        make_event(1, 0, category="", amount=-1.0, user_id=None),
        make_event(2, 0, timestamp="soon", category=None),
        make_event(3, 0, category=None, amount=None),
    ]
    routed = intake.route_events(feed(rows), consumer)
    assert collect_sorted_tuples(routed.accepted, "seq") == [(1,)]
    reasons = collect_sorted_tuples(routed.rejected, "seq", "reject_reason")
    assert reasons == [(2, "bad_timestamp"), (3, "no_category")]


def test_rejected_messages_keep_their_payload(feed, consumer):
    messages = [(1, at(0), '{"amount": 1'), (2, at(0), '{"amount": 1}')]
    messages.append((3, at(0), '{"amount": 2e999}'))
    rejected = intake.ingest_messages(feed(messages, MESSAGES), consumer).rejected
    assert collect_sorted_tuples(rejected, "payload", "reject_reason", "amount") == [
        ('{"amount": 1', "malformed", None),
        ('{"amount": 1}', "bad_timestamp", 1.0),
        ('{"amount": 2e999}', "bad_timestamp", None),
    ]


def test_no_spend_alert_at_exactly_five_times_mean(feed, consumer):
    amounts_by_user = {
        1: [0.1] * 5 + [0.505],
        2: [0.1] * 5 + [0.506],
        3: [0.1] * 4 + [99.0],
    }
    amounts_by_user[4] = [0.0] * 4 + [5.0, 6e300, 4e300]
    rows = [
        make_event(10 * user + index, index, user_id=user, amount=amount)
        for user, amounts in amounts_by_user.items()
        for index, amount in enumerate(amounts)
    ]
    alerts = accounts.write_spend_alerts(feed(rows), consumer)
    assert collect_sorted_tuples(alerts, "seq", "prior_count", "prior_avg") == [
        (25, 5, 0.1),
        (45, 5, 1.0),
    ]


def test_merchant_alert_fires_at_exactly_twice_baseline_fraud_rate(
    spark, feed, consumer
):
    history_rows = [
        make_payment(merchant_id=m, is_fraud=int(n < 3))
        for m in (1, 2)
        for n in range(20)
    ]
    live_events = [
        make_event(
            100 * merchant + index, 1, merchant_id=merchant, is_fraud=int(index < 3)
        )
        for merchant, count in {1: 10, 2: 11, 3: 50}.items()
        for index in range(count)
    ]
    window_closing_event = make_event(999, 300, merchant_id=None)
    history = make_dataframe(spark, HISTORY, history_rows)
    alerts = accounts.write_merchant_alerts(
        feed([*live_events, window_closing_event]), history, consumer
    )
    assert collect_sorted_tuples(alerts, "merchant_id", "alert") == [
        (1, True),
        (2, False),
        (3, True),
    ]


def test_processing_time_monitor_counts_each_event_once_at_read_time(feed, consumer):
    start_time = time.time()
    monitor.monitor_processing_time(feed(WORKED_EXAMPLE), consumer)
    report = monitor.monitor_processing_time(
        feed([make_event(9, 8), make_event(10, 8, amount=None)]), consumer
    )
    elapsed_s = time.time() - start_time
    report_rows = report.toArrow().to_pylist()
    assert sum(row["busy_s"] for row in report_rows) < elapsed_s
    assert sum(row["total_txns"] for row in report_rows) == 9
    for row in report_rows:
        age_s = (row["window_start"] - at(0)).total_seconds()
        assert row["age_p50"] / 1_000 == pytest.approx(age_s, abs=20)
        assert 0 <= row["processing_p50"] <= row["processing_p99"] < 1_000 * elapsed_s
        assert row["throughput"] == pytest.approx(row["total_txns"] / row["busy_s"])


def test_sink_failure_stops_all_queries_of_long_running_job(spark, feed, tmp_path):
    def fail(*_):
        raise OSError("failure made up for the test")

    interval_consumer = Consumer(spark, str(tmp_path / "endless"), interval="1 second")
    events = feed(WORKED_EXAMPLE)
    with pytest.raises(StreamingQueryException):
        interval_consumer.run(
            interval_consumer.append(events, "log"),
            interval_consumer.each_batch(events, "failing", fail),
        )
    assert not spark.streams.active
