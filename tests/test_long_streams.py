"""Tests that long-running and live streams lose no data and keep a constant per-batch cost."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import append_parquet_file, at, make_event, collect_sorted_tuples
from tests.comparing import assert_matches_sql
from tillwatch import settings
from tillwatch.sources.tables import EVENTS, SENDS, read_stream
from tillwatch.sources.versions import Versions
from tillwatch.streaming import feed, intake, overdue, queries
from tillwatch.streaming.consumer import Consumer, Pace
from tillwatch.streaming.monitor import Monitor
from tillwatch.streaming.run_consumer import RunConsumer


@pytest.fixture
def one_partition(spark):
    with settings.overridden(spark, {settings.SHUFFLE_PARTITIONS_KEY: 1}):
        yield


@pytest.fixture
def folders_opened(monkeypatch):
    """Record how many version directories each read of a versioned table opens."""
    counts, original_read = [], Versions.read_numbered

    def spy_read(table, versions):
        versions = list(versions)
        counts.append(len(versions))
        return original_read(table, versions)

    monkeypatch.setattr(Versions, "read_numbered", spy_read)
    return counts


def stream_one_file_per_batch(spark, folder, table, batches):
    for rows in batches:
        append_parquet_file(folder, table, rows)
        time.sleep(0.01)
    return read_stream(spark, table.path(folder), table.schema, files_per_batch=1)


def wait_for_rows(read_rows, min_rows):
    deadline = time.monotonic() + 180
    while len(rows := read_rows()) < min_rows and time.monotonic() < deadline:
        time.sleep(0.5)
    return rows


@pytest.mark.parametrize("name", ["stream_monitor", "closed_windows", "live_consumer"])
def test_input_split_by_run_loses_no_rows_with_one_file_per_batch(
    spark, data_dir, tmp_path, name
):
    events = pq.read_table(EVENTS.path(data_dir)).to_pylist()
    for file_index in range(3):
        append_parquet_file(
            tmp_path, EVENTS, [row for row in events if row["run_id"] % 3 == file_index]
        )
    result_df = getattr(queries, name)(
        spark, tmp_path, f"{tmp_path}/job", Pace(files_per_batch=1)
    )
    assert_matches_sql(result_df, name, data_dir)
    source_log_files = tmp_path.glob("job/_progress/*/sources/0/[0-9]")
    assert sorted(Counter(path.parent for path in source_log_files).values()) == [1, 3]


def test_input_above_batch_size_is_split_into_batches_automatically(
    spark, odd_dir, folders_opened
):
    with settings.overridden(spark, {settings.BATCH_BYTES_KEY: 1}):
        deduplicated_df = queries.exactly_once_events(spark, odd_dir)
    assert_matches_sql(deduplicated_df, "exactly_once_events", odd_dir)
    assert folders_opened == [3, 3]


def test_event_for_closed_window_is_routed_to_late_events(spark, tmp_path):
    for rows in (
        [make_event(1, 5), make_event(2, 25)],
        [make_event(3, 6), make_event(4, 35)],
    ):
        append_parquet_file(tmp_path, EVENTS, rows)
        totals_df = queries.closed_windows(spark, tmp_path, f"{tmp_path}/job")
    assert collect_sorted_tuples(totals_df, "window_start", "total_txns") == [
        (at(0), 1),
        (at(20), 1),
    ]
    assert collect_sorted_tuples(
        feed.get_late_events(Consumer(spark, f"{tmp_path}/job")).read_all(), "seq"
    ) == [(3,)]


@pytest.mark.parametrize(
    ("job", "table", "count", "expected"),
    [
        (
            Monitor,
            Monitor.live_report,
            "total_processed",
            [(2, 20, 0, 1), (3, 10, 0, 0)],
        ),
        (RunConsumer, RunConsumer.reports, "processed", [(3, 30, 0, 1), (4, 10, 0, 0)]),
    ],
)
def test_windows_are_readable_while_job_is_running(
    spark, tmp_path, job, table, count, expected
):
    append_parquet_file(
        tmp_path,
        EVENTS,
        [make_event(1, 0), make_event(2, 4), make_event(3, 11, made=9)],
    )
    consumer = Consumer.at(spark, f"{tmp_path}/job", Pace(interval="200 milliseconds"))
    streaming_job = job(consumer)

    def read_report():
        return collect_sorted_tuples(
            table(streaming_job), count, "total_amount", "p50", "queue_depth"
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming_job.run, feed.read_ordered_events(consumer, tmp_path)
        )
        try:
            assert wait_for_rows(read_report, 1) == expected[:1]
            append_parquet_file(tmp_path, EVENTS, [make_event(4, 21)])
            assert wait_for_rows(read_report, 2) == expected
            assert not future.done()
        finally:
            consumer.stop()
    future.result()


@pytest.mark.usefixtures("one_partition")
def test_deduplicates_across_thirty_batches_without_rereading_them(
    spark, tmp_path, folders_opened
):
    batches = [[make_event(seq, seq)] for seq in range(30)]
    batches[-1].append(batches[0][0] | {"seq": 99, "arrival_ts": at(99)})
    events_df = stream_one_file_per_batch(spark, tmp_path, EVENTS, batches)
    result = intake.deduplicate_events(events_df, Consumer(spark, f"{tmp_path}/job"))
    assert folders_opened == [30, 30]
    assert collect_sorted_tuples(result.accepted, "seq") == [
        (seq,) for seq in range(30)
    ]


@pytest.mark.usefixtures("one_partition")
def test_send_matching_limits_receipt_reads_and_retains_two_snapshots(
    spark, tmp_path, folders_opened
):
    send_times = range(0, 200, 20)
    sends_df = stream_one_file_per_batch(
        spark, tmp_path, SENDS, [[(n, 1, at(n), f"TXN{n:010}")] for n in send_times]
    )
    half_matched_batches = [[make_event(n + n % 40 // 20, n + 1)] for n in send_times]
    events_df = stream_one_file_per_batch(spark, tmp_path, EVENTS, half_matched_batches)
    overdue_df = overdue.write_overdue_sends(
        sends_df, events_df, Consumer(spark, f"{tmp_path}/job")
    )
    assert max(folders_opened[:-1]) == 2
    assert collect_sorted_tuples(overdue_df, "send_id") == [
        (20,),
        (60,),
        (100,),
        (140,),
    ]
    assert len(list(Path(tmp_path, "job", "pending").iterdir())) == 2
