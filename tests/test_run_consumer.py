"""Tests for RunConsumer's window assignment and the number of rows it sorts."""

import random

import pytest

from tests.builders import append_parquet_file, at, make_event, collect_sorted_tuples
from tests.comparing import assert_matches_sql
from tillwatch import settings
from tillwatch.operators.running import running
from tillwatch.sources.tables import EVENTS
from tillwatch.streaming.consumer import Consumer
from tillwatch.streaming.run_consumer import RunConsumer


def consume(spark, folder, *batches, **kwargs):
    for events in batches:
        append_parquet_file(folder, EVENTS, events)
        run_consumer = RunConsumer(Consumer(spark, f"{folder}/job"), **kwargs)
        run_consumer.run(EVENTS.stream(spark, folder))
    return run_consumer


def test_windows_and_queue_depths_avoid_extra_event_sort(spark, tmp_path, monkeypatch):
    sorted_row_counts = []

    def running_spy(rows, *args, **kwargs):
        sorted_row_counts.append(rows.row_count)
        return running(rows, *args, **kwargs)

    monkeypatch.setattr("tillwatch.streaming.run_consumer.running", running_spy)
    run_consumer = consume(
        spark,
        tmp_path,
        [make_event(n, n / 20, made=(n - 2) / 20) for n in range(1_000)],
    )
    assert_matches_sql(run_consumer.flat(), "live_consumer", tmp_path)
    assert collect_sorted_tuples(run_consumer.reports(), "queue_depth") == [(2,)] * 4
    assert sum(sorted_row_counts) < 50


@pytest.mark.parametrize(
    "conf", [{}, {settings.BROADCAST_BYTES_KEY: 0, settings.ROWS_PER_TASK_KEY: 200}]
)
def test_windows_and_queue_depths_handle_ties_nulls_and_duplicates(
    spark, tmp_path, conf
):
    rng = random.Random(8)
    arrivals = sorted(rng.randrange(90) for _ in range(1_200))
    timings = [
        (arrival_time, arrival_time - rng.choice([-1, 0, 1, 10, 25]))
        for arrival_time in arrivals
    ]
    # Injected faults: one transaction ID for all events, null amounts, and a run with no valid event.
    events = [
        make_event(
            seq, *timing, transaction_id="again", amount=1.5 if seq % 9 else None
        )
        for seq, timing in enumerate(timings)
    ]
    invalid_event = make_event(2_000, 3, run_id=2, category=None)
    with settings.overridden(spark, conf):
        run_consumer = consume(
            spark, tmp_path, [*events[:700], invalid_event], events[700:]
        )
    assert_matches_sql(run_consumer.flat(), "live_consumer", tmp_path)

    valid_events = [
        (seq, *map(at, timing)) for seq, timing in enumerate(timings) if seq % 9
    ]
    for processed, end, depth in collect_sorted_tuples(
        run_consumer.reports(), "processed", "window_end", "queue_depth"
    ):
        ingested_count = 700 if valid_events[processed - 1][0] < 700 else len(events)
        assert depth == sum(
            seq < ingested_count and event_time < end <= arrival_time
            for seq, arrival_time, event_time in valid_events
        )


def test_late_event_is_assigned_to_open_window(spark, tmp_path):
    on_time = [make_event(1, 100), make_event(2, 110, made=109)]
    delayed = [
        make_event(3, 5, made=3),
        make_event(4, 120, made=117),
        make_event(5, 120, made=119),
    ]
    run_consumer = consume(spark, tmp_path, on_time, delayed, last_n=3)
    assert collect_sorted_tuples(
        run_consumer.reports(), "window_start", "total_txns", "queue_depth", "p50"
    ) == [
        (at(100), 2, 1, 1_000),
        (at(110), 2, 2, 2_000),
    ]
