"""Command-line interface: ``python -m tillwatch <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch import files
from tillwatch.models import queries as model_jobs
from tillwatch.operators.windows import WINDOW_S
from tillwatch.plans import queries as batch_jobs
from tillwatch.plans import views
from tillwatch.plans.features import run_feature_job
from tillwatch.plans.runs import RETRY_LIMIT
from tillwatch.session import build_session
from tillwatch.sources import queries as source_jobs
from tillwatch.sources import sinks, synthetic
from tillwatch.sources.replay import EventReplay
from tillwatch.sources.tables import ALL_TABLES, EVENT_SCHEMA
from tillwatch.streaming import queries as stream_jobs
from tillwatch.streaming.consumer import DEFAULT_TRIGGER, Pace
from tillwatch.streaming.monitor import run_monitor
from tillwatch.streaming.run_consumer import consume_runs

Job = Callable[..., DataFrame]


def get_jobs() -> dict[str, Job]:
    """Return all jobs that run on a data directory, keyed by name."""
    return {
        name: function
        for module in (source_jobs, batch_jobs, views, stream_jobs, model_jobs)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    synthetic.generate_table(spark, args.rows, args.output, args.seed, args.chunk_size)


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    run_feature_job(spark, args.input, args.output, args.partitions)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    EventReplay(
        spark.read.schema(EVENT_SCHEMA).parquet(args.input), args.feed, args.files
    ).release()


def _trigger_config_from_args(args: argparse.Namespace) -> Pace:
    return Pace(args.files_per_batch, args.interval)


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        "retries": args.retries,
        "file_format": args.format,
        "pace": _trigger_config_from_args(args),
    }
    monitor = run_monitor(spark, args.source, args.output, args.window, **options)
    monitor.report().orderBy("window_start", ascending=False).show(truncate=False)
    monitor.summary().show()


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {"file_format": args.format, "pace": _trigger_config_from_args(args)}
    run_consumer = consume_runs(
        spark, args.source, args.output, args.window, args.retries, **options
    )
    run_consumer.final_statistics().orderBy("run_id").show()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = get_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    requested_options = {"pace": _trigger_config_from_args(args), "size_s": args.window}
    options = {
        name: value
        for name, value in requested_options.items()
        if value not in (None, DEFAULT_TRIGGER)
    }
    if options.keys() - job_params:
        raise SystemExit(f"{args.job} does not take all of the stream options given")
    if args.output:
        for table in ALL_TABLES:
            files.validate_input_outside_output(
                spark, table.path(args.data), args.output
            )
    if "output" in job_params:
        result = job(spark, args.data, args.output, **options)
    elif args.output:
        result = sinks.write_table(job(spark, args.data), args.output).rows
    else:
        result = job(spark, args.data)
    result.show()


def _add_stream_options(parser: argparse.ArgumentParser, window: int | None) -> None:
    parser.add_argument(
        "--window", type=int, default=window, help="window size in seconds"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="bound the intake of a micro-batch"
    )
    parser.add_argument(
        "--interval", help="keep watching at this pace, such as '10 seconds'"
    )


def _add_consumer_options(parser: argparse.ArgumentParser, retries: int | None) -> None:
    parser.add_argument("--source", required=True, help="file or folder of events")
    parser.add_argument(
        "--output", required=True, help="folder for tables and progress"
    )
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument(
        "--retries",
        type=int,
        default=retries,
        help="stop at this many invalid events in a row",
    )
    _add_stream_options(parser, WINDOW_S)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``action`` to its handler."""
    parser = argparse.ArgumentParser(prog="tillwatch")
    parser.add_argument(
        "--cores", type=int, help="run on this many local cores, not on a cluster"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable | None, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("list", None, "name and describe the jobs that 'run' knows")

    cmd_parser = add_command(
        "run", _run, "run one job on a data folder and show its first rows"
    )
    cmd_parser.add_argument("job", choices=sorted(get_jobs()), metavar="job")
    cmd_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    cmd_parser.add_argument("--output", help="folder for the job's tables and progress")
    _add_stream_options(cmd_parser, window=None)

    cmd_parser = add_command(
        "generate", _generate, "write a seeded table of synthetic transactions"
    )
    cmd_parser.add_argument("--output", required=True, help="folder to replace")
    cmd_parser.add_argument(
        "--rows", type=int, required=True, help="how many rows to make"
    )
    cmd_parser.add_argument("--seed", type=int, default=synthetic.DEFAULT_SEED)
    cmd_parser.add_argument(
        "--chunk-size", type=int, default=sinks.CHUNK_SIZE, help="rows per file"
    )

    cmd_parser = add_command(
        "features", _features, "add the 14 features to a table of transactions"
    )
    cmd_parser.add_argument(
        "--input", required=True, help="Parquet file or folder of transactions"
    )
    cmd_parser.add_argument("--output", required=True, help="folder to replace")
    cmd_parser.add_argument(
        "--partitions", type=int, help="spread the rows over this many first"
    )

    cmd_parser = add_command(
        "replay", _replay, "copy stored events into a feed, in arrival order"
    )
    cmd_parser.add_argument(
        "--input", required=True, help="Parquet file or folder of events"
    )
    cmd_parser.add_argument(
        "--feed", required=True, help="folder that a stream job watches"
    )
    cmd_parser.add_argument("--files", type=int, default=sinks.DEFAULT_WRITE_PARTITIONS)

    cmd_parser = add_command(
        "monitor", _monitor, "report totals, latency and queue depth per window"
    )
    _add_consumer_options(cmd_parser, retries=None)

    cmd_parser = add_command(
        "consume", _consume, "report each run's windows and final statistics"
    )
    _add_consumer_options(cmd_parser, retries=RETRY_LIMIT)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.action is None:
        for name, job in sorted(get_jobs().items()):
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    args.action(build_session(cores=args.cores), args)
