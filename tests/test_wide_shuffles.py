"""Compare jobs with their reference SQL when a skewed key spans hundreds of shuffle partitions."""

import random

import pytest

from tests.builders import append_parquet_file, make_event
from tests.comparing import assert_matches_sql
from tillwatch import settings
from tillwatch.cli import get_jobs
from tillwatch.operators.staging import stage
from tillwatch.sources.tables import EVENTS

MANY_PARTITIONS_CONF = {
    settings.SHUFFLE_PARTITIONS_KEY: 200,
    settings.ROWS_PER_TASK_KEY: 1_000,
}


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write one minute of synthetic events, heavily skewed to one user and one category."""
    rng = random.Random(5)
    folder = tmp_path_factory.mktemp("busy")
    events = (
        make_event(
            seq,
            arrived=seq // 4 / 100,
            made=seq // 4 / 100 - rng.expovariate(0.5),
            user_id=1 if seq % 50 else 2,
            category="grocery" if seq % 70 else "travel",
            amount=round(rng.lognormvariate(3, 1.5), 2),
            is_fraud=int(seq % 11 == 0),
        )
        for seq in range(24_000)
    )
    append_parquet_file(folder, EVENTS, events)
    return str(folder)


def assert_matches_sql_with_many_partitions(spark, job_name, folder):
    with settings.overridden(spark, MANY_PARTITIONS_CONF):
        assert_matches_sql(get_jobs()[job_name](spark, folder), job_name, folder)


def test_lateness_profile_with_many_partitions(spark, busy_dir):
    assert_matches_sql_with_many_partitions(spark, "lateness_profile", busy_dir)


def test_running_spend_alerts_for_skewed_user_with_many_partitions(spark, busy_dir):
    assert_matches_sql_with_many_partitions(spark, "running_spend_alerts", busy_dir)


def test_rolling_percentiles_for_skewed_category_with_many_partitions(spark, busy_dir):
    assert_matches_sql_with_many_partitions(
        spark, "rolling_latency_percentiles", busy_dir
    )


def test_monitor_row_numbering_with_many_partitions(spark, busy_dir):
    assert_matches_sql_with_many_partitions(spark, "stream_monitor", busy_dir)


def test_monitor_stages_batch_events_only_once(spark, busy_dir, monkeypatch):
    staged_results = []

    def stage_spy(rows):
        staged_results.append(stage(rows))
        return staged_results[-1]

    for module in ("streaming.monitor", "operators.rolling", "operators.ranking"):
        monkeypatch.setattr(f"tillwatch.{module}.stage", stage_spy)
    assert_matches_sql_with_many_partitions(spark, "stream_monitor", busy_dir)
    assert [result.row_count for result in staged_results] == [24_000, 6]
