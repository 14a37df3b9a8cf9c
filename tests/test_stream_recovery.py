"""Tests that streaming results are unaffected by micro-batch boundaries and crash recovery."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import append_parquet_file
from tests.comparing import assert_matches_sql
from tests.sessions import NON_UTC_CONF
from tillwatch import plain_sql, settings
from tillwatch.cli import get_jobs
from tillwatch.sources.tables import EVENTS, HISTORY, MESSAGES, SENDS
from tillwatch.sources.versions import Versions
from tillwatch.streaming import queries
from tillwatch.streaming.consumer import Pace

STREAM_JOBS = {
    name: job
    for name, job in get_jobs().items()
    if job.__module__ == queries.__name__ and plain_sql.has_statement(name)
}
# These jobs use Spark's built-in file sink, so no library code runs inside a micro-batch.
FILE_SINK_JOBS = {
    "closed_windows",
    "event_time_windows",
    "sliding_window_stats",
    "stream_source",
    "user_sessions",
    "window_report",
}


def list_commit_files(output_dir):
    """Return each sink's checkpoint commit files in batch order, excluding the feed query."""
    commit_dirs = (
        path
        for path in Path(output_dir).glob("_progress/*/commits")
        if path.parent.name != "feed"
    )
    return [
        sorted(commit_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for commit_dir in commit_dirs
    ]


def crash_and_resume(spark, name, rows, folder, doomed):
    """Simulate a crash on the first part of the input, then resume on the rest in two interleaved files."""
    input_dir = str(folder / "feed")
    output_dir = str(folder / "output")
    append_parquet_file(input_dir, HISTORY, rows[HISTORY])
    # The replayed batch must produce output, and the first sessions close late in the input.
    split_fraction = 3 / 4 if name == "user_sessions" else 1 / 3
    split_indices = {
        table: int(len(rows[table]) * split_fraction)
        for table in (EVENTS, SENDS, MESSAGES)
    }
    for table, split_index in split_indices.items():
        append_parquet_file(input_dir, table, rows[table][:split_index])

    if name in FILE_SINK_JOBS:
        assert not STREAM_JOBS[name](spark, input_dir, output_dir).isEmpty()
        deleted_commits = [commits[-1] for commits in list_commit_files(output_dir)]
        for commit in deleted_commits:
            commit.unlink()
    else:
        doomed.add(output_dir)
        with pytest.raises(StreamingQueryException, match="crash made up for the test"):
            STREAM_JOBS[name](spark, input_dir, output_dir)
        assert list_commit_files(output_dir) == [[]]
        deleted_commits = []

    for table, split_index in split_indices.items():
        for part in range(2):
            append_parquet_file(input_dir, table, rows[table][split_index:][part::2])
    assert_matches_sql(
        STREAM_JOBS[name](spark, input_dir, output_dir, Pace(files_per_batch=1)),
        name,
        input_dir,
    )
    assert all(commit.exists() for commit in deleted_commits)
    assert all(len(commits) >= 3 for commits in list_commit_files(output_dir))


@pytest.fixture(scope="module")
def recoveries(request, spark, odd_rows, tmp_path_factory):
    """Return a completed future per selected job. Small jobs mostly wait, so they run concurrently."""
    tests = (
        item for item in request.session.items if "recoveries" in item.fixturenames
    )
    job_dirs = {
        test.callspec.params["name"]: tmp_path_factory.mktemp("job") for test in tests
    }
    original_write = Versions.write
    outputs_to_fail = set()

    def write_and_crash(table, version, rows):
        """Write one of the batch's tables, then fail before Spark can commit the batch."""
        original_write(table, version, rows)
        output_dir = str(Path(table._path).parent)
        if output_dir in outputs_to_fail and list_commit_files(output_dir):
            outputs_to_fail.discard(output_dir)
            raise OSError("crash made up for the test")

    with pytest.MonkeyPatch.context() as patch, settings.overridden(
        spark, NON_UTC_CONF
    ):
        patch.setattr(Versions, "write", write_and_crash)
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(
                    crash_and_resume, spark, name, odd_rows, job_dir, outputs_to_fail
                )
                for name, job_dir in job_dirs.items()
            }


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_result_is_complete_after_recovery_with_bounded_batches(recoveries, name):
    recoveries[name].result()


@pytest.mark.parametrize(("ahead", "behind"), [(EVENTS, SENDS), (SENDS, EVENTS)])
def test_overdue_sends_when_one_stream_lags(spark, odd_rows, tmp_path, ahead, behind):
    input_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "output")
    append_parquet_file(input_dir, ahead, odd_rows[ahead])
    append_parquet_file(input_dir, behind, [])
    assert queries.overdue_sends(spark, input_dir, output_dir).isEmpty()

    append_parquet_file(input_dir, behind, odd_rows[behind])
    assert_matches_sql(
        queries.overdue_sends(spark, input_dir, output_dir), "overdue_sends", input_dir
    )
