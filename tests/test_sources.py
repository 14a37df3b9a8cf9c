"""Tests for synthetic data, sinks, versioned tables and streaming sources."""

import json
import math
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    make_event,
    make_dataframe,
    make_payment,
    collect_sorted_tuples,
)
from tillwatch import files, settings
from tillwatch.sources import sinks
from tillwatch.sources.queries import repartition
from tillwatch.sources.replay import EventReplay
from tillwatch.sources.tables import EVENTS, HISTORY, read_event_stream
from tillwatch.sources.versions import UpsertTable, Versions
from tillwatch.streaming.consumer import Consumer

PAIRS = "key bigint, value string"


def read_parquet_footers(folder):
    return [pq.read_metadata(path) for path in Path(folder).glob("*.parquet")]


def test_write_chunked_distributes_duplicate_rows_evenly(spark, tmp_path):
    duplicates = make_dataframe(spark, HISTORY, [make_payment()] * 400)
    written = sinks.write_chunked(
        duplicates, str(tmp_path), partitions=4, chunk_size=50
    )
    assert written.row_count == 400
    assert [footer.num_rows for footer in read_parquet_footers(tmp_path)] == [50] * 8
    assert {
        footer.row_group(0).column(0).compression
        for footer in read_parquet_footers(tmp_path)
    } == {"SNAPPY"}


def test_write_table_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        sinks.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_repartition_produces_sixteen_balanced_partitions(spark, data_dir):
    sizes = collect_sorted_tuples(
        repartition(spark, data_dir).groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(sizes) == 16 and sizes[-1][0] - sizes[0][0] <= 4


def test_version_is_invisible_until_committed_then_immutable(spark, tmp_path):
    versions = Versions(spark, str(tmp_path), PAIRS)
    assert collect_sorted_tuples(versions.read_all()) == []
    with pytest.raises(LookupError):
        versions.newest()

    versions.write(2, make_dataframe(spark, PAIRS, [(1, "old")]))
    uncommitted_writer = make_dataframe(spark, PAIRS, [(1, "half")]).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{tmp_path}/version_no=10")
    assert collect_sorted_tuples(versions.read_latest()) == [(1, "old")]
    with pytest.raises(LookupError):
        versions.read(10)

    versions.write(10, make_dataframe(spark, PAIRS, [(1, "new")]))
    versions.write(10, make_dataframe(spark, PAIRS, [(1, "replayed")]))
    assert collect_sorted_tuples(versions.read_numbered()) == [
        (2, 1, "old"),
        (10, 1, "new"),
    ]
    assert collect_sorted_tuples(versions.read_latest(before=10)) == [(1, "old")]


def test_upsert_keeps_latest_row_per_key_across_full_snapshots(spark, tmp_path):
    versions = Versions(spark, str(tmp_path), PAIRS)
    table = UpsertTable(versions, "key", full_every=2)
    changes = [[(None, "a"), (1, "a")], [(2, "b")], [(None, "c")], [(2, "d")]]
    lookup_keys = make_dataframe(spark, "key bigint", [(None,), (2,), (3,)])
    row_counts = []
    for version, rows in enumerate(changes):
        table.upsert(version, make_dataframe(spark, PAIRS, rows))
        row_counts.append(versions.read(version).count())
        if version == 2:
            assert collect_sorted_tuples(table.rows_of(lookup_keys, before=2)) == [
                (None, "a"),
                (2, "b"),
            ]
    assert collect_sorted_tuples(table.read()) == [(None, "c"), (1, "a"), (2, "d")]
    assert (row_counts, versions.numbers()) == ([2, 1, 3, 1], [2, 3])


def test_lookup_of_many_keys_avoids_broadcast(spark, tmp_path, capsys):
    table = UpsertTable(Versions(spark, str(tmp_path), PAIRS), "key")
    table.upsert(
        0, make_dataframe(spark, PAIRS, [(key, "old") for key in (None, 1, 2, 99)])
    )
    table.upsert(1, make_dataframe(spark, PAIRS, [(2, "new")]))
    lookup_keys = make_dataframe(
        spark, "key bigint", [(key,) for key in (None, *range(50))]
    )
    with settings.overridden(spark, {settings.ROWS_PER_TASK_KEY: 20}):
        matches = table.rows_of(lookup_keys, before=2)
    assert collect_sorted_tuples(matches) == [(None, "old"), (1, "old"), (2, "new")]
    matches.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_supersede_retains_snapshots_from_previous_runs(spark, tmp_path):
    for versions in ([0], [1, 2, 3, 4]):
        snapshots = Versions(spark, str(tmp_path), PAIRS)
        for version in versions:
            snapshots.supersede(version, make_dataframe(spark, PAIRS, []))
    assert snapshots.numbers() == [0, 3, 4]


def test_json_event_arrival_time_defaults_to_ingestion_time(spark, tmp_path):
    records = [make_payment(seq=1, arrival_ts=at(5).isoformat()), make_payment(seq=2)]
    source = tmp_path / "events.json"
    source.write_text("\n".join(map(json.dumps, records)))
    events = read_event_stream(spark, str(source), "json")
    written = Consumer(spark, str(tmp_path / "log")).write(events, "events")
    (_, provided_ts), (_, ingestion_ts) = collect_sorted_tuples(
        written, "seq", "arrival_ts"
    )
    assert provided_ts == at(5)
    assert abs(ingestion_ts.timestamp() - source.stat().st_mtime) < 300


def test_replay_is_read_in_arrival_order_in_bounded_batches(spark, tmp_path):
    reversed_events = make_dataframe(
        spark, EVENTS, [make_event(seq, arrived=100 - seq) for seq in range(100)]
    )
    EventReplay(reversed_events, f"{tmp_path}/feed", file_count=4).release()
    seq_bounds = []

    def record_seq_bounds(batch, _):
        seq_bounds.extend(batch.agg(F.max("seq"), F.min("seq")).first())

    consumer = Consumer(spark, f"{tmp_path}/consumer")
    events = read_event_stream(spark, f"{tmp_path}/feed", files_per_batch=1)
    consumer.run(consumer.each_batch(events, "spans", record_seq_bounds))
    assert (len(seq_bounds), seq_bounds[0], seq_bounds[-1]) == (8, 99, 0)
    assert seq_bounds == sorted(seq_bounds, reverse=True)


def test_small_cluster_keeps_default_shuffle_partitions():
    conf = SimpleNamespace(get=lambda name, *default: default[0] if default else "200")
    context = SimpleNamespace(master="yarn", defaultParallelism=2)
    assert (
        settings.get_shuffle_partitions(
            SimpleNamespace(sparkContext=context, conf=conf)
        )
        == 200
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
