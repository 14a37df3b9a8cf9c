"""Run one corpus job: ``python -m tillwatch.llm <job> --data <folder> --output <new folder>``."""

import argparse
from collections.abc import Sequence

from tillwatch.llm import queries
from tillwatch.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.archived_pages,
        queries.site_quality,
        queries.languages,
        queries.repeated_passages,
        queries.toxicity,
        queries.packed_pieces,
        queries.packed_conversations,
        queries.rule_quality,
        queries.contamination,
        queries.near_duplicates,
        queries.shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the result of the named job as a new Parquet table."""
    parser = argparse.ArgumentParser(
        prog="python -m tillwatch.llm", description=main.__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder with the text tables")
    parser.add_argument("--output", required=True, help="folder to create")
    parser.add_argument(
        "--cores", type=int, help="run on this many local cores, not on a cluster"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(cores=args.cores), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
