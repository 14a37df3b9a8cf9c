"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from tillwatch import cli
from tillwatch.sources.tables import EVENTS


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)

    def run_command(command):
        cli.main(command.split())
        return capsys.readouterr().out

    return run_command


def test_list_describes_every_job(run):
    lines = [line.split(maxsplit=1) for line in run("list").splitlines()]
    assert [name for name, _ in lines] == sorted(cli.get_jobs())


def test_generate_then_features(spark, run, tmp_path):
    run(f"generate --rows 120 --seed 1 --chunk-size 50 --output {tmp_path}/data")
    run(f"features --input {tmp_path}/data --output {tmp_path}/features --partitions 2")
    features = spark.read.parquet(f"{tmp_path}/features")
    assert (features.count(), len(features.columns)) == (120, 26)


def test_replay_then_monitor(run, odd_dir, tmp_path):
    run(f"replay --input {EVENTS.path(odd_dir)} --feed {tmp_path}/feed --files 2")
    stdout = run(
        f"monitor --source {tmp_path}/feed --output {tmp_path}/monitor --window 300"
    )
    assert "|2024-01-01 00:05:00|2024-01-01 00:10:00|" in stdout
    assert "|windows_flushed|" in stdout


def test_consume_prints_final_statistics_per_run(run, odd_dir, tmp_path):
    stdout = run(
        f"consume --source {EVENTS.path(odd_dir)} --output {tmp_path} --retries 99"
    )
    assert stdout.count("NULL|") == 4


def test_run_forwards_stream_options_only_to_jobs_that_accept_them(
    run, odd_dir, tmp_path
):
    options = f"--data {odd_dir} --output {tmp_path} --window 300 --files-per-batch 2"
    assert "|2024-01-01T00:05:00|2024-01-01T00:10:00|" in run(
        f"run window_report {options}"
    )
    assert (tmp_path / "_progress" / "window_report" / "sources" / "0" / "1").exists()
    with pytest.raises(SystemExit, match="stream options"):
        run(f"run row_count {options}")


def test_run_writes_report_for_job_without_output_table(spark, run, odd_dir, tmp_path):
    run(f"run time_risk_profile --data {odd_dir} --output {tmp_path}/report")
    assert spark.read.parquet(f"{tmp_path}/report").count() == 168
