"""A two-level index from URL keys to the archive records that captured them.

The lower level has one ``key {json}`` line per capture, globally sorted by key and compressed in
blocks. The upper level is a sparse directory with one row per block: its first key, last key and
byte range. A lookup binary-searches the directory and reads only the matching blocks.

Each index file stores its part of the directory in a sidecar file. Only the per-file key ranges are
broadcast, and each task loads the sidecars that cover its keys, one at a time.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import Columns, batch_rows, map_batches, iter_rows
from tillwatch.llm.members import MemberReader, MemberWriter

LOCATION_SCHEMA = "file string, offset bigint, length bigint"

_SPAN_SCHEMA = f"first_key string, last_key string, {LOCATION_SCHEMA}"
_REQUEST_SCHEMA = f"low string, high string, {LOCATION_SCHEMA}"
_MAX_UNICODE_CHAR = "\U0010ffff"


def write_index(captures: DataFrame, folder: str, lines_per_block: int = 1_000) -> None:
    """Index ``captures`` (url_key, file, offset, length) in a new, fully qualified ``folder``.

    Captures are range-partitioned by key and location, so a single URL can span many files.
    """
    sort_cols = ("url_key", "file", "offset")
    lines = (
        captures.select(*sort_cols, "length")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            "url_key", F.to_json(F.struct("file", "offset", "length")).alias("location")
        )
    )
    write = partial(
        _write_blocks, folder=f"{folder}/blocks", lines_per_block=lines_per_block
    )
    map_batches(lines, _SPAN_SCHEMA, write).write.parquet(f"{folder}/files")


def find_captures(keys: DataFrame, folder: str, as_prefix: bool = False) -> DataFrame:
    """Return the ``url_key`` and location of each capture matching the single column of ``keys``.

    With ``as_prefix``, keys are matched as prefixes. Null keys are ignored, and each capture is
    returned at most once.
    """
    spark = keys.sparkSession
    # Safe to collect: one row per index file, at most one per shuffle partition of the index write.
    files = spark.read.schema(_SPAN_SCHEMA).parquet(f"{folder}/files").collect()
    file_spans = spark.sparkContext.broadcast(sorted(map(tuple, files)))

    high = F.concat("low", F.lit(_MAX_UNICODE_CHAR if as_prefix else "")).alias("high")
    lookup_keys = keys.toDF("low").dropna().distinct().repartitionByRange("low")
    search = partial(_search_directories, folder=f"{folder}/blocks", files=file_spans)
    requests = map_batches(
        lookup_keys.sortWithinPartitions("low").select("low", high),
        _REQUEST_SCHEMA,
        search,
    )
    # Repartition by block to spread the reads for a hot key across many tasks.
    requests_by_block = requests.repartition("file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    read = partial(_search_blocks, folder=f"{folder}/blocks")
    matches = map_batches(requests_by_block, f"url_key string, {LOCATION_SCHEMA}", read)
    return matches.distinct() if as_prefix else matches


def find_overlapping_spans(
    spans: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Return the spans (first key, last key, ...) that overlap [low, high]. Input must be sorted."""
    start = bisect_left(spans, low, key=itemgetter(1))
    return spans[start : bisect_right(spans, high, lo=start, key=itemgetter(0))]


def _write_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, lines_per_block: int
) -> Iterator[Columns]:
    lines, directory = iter_rows(batches), []
    with MemberWriter(folder, ".cdxj.gz") as block_writer:
        while block := list(islice(lines, lines_per_block)):
            byte_range = block_writer.append(
                "".join(f"{key} {location}\n" for key, location in block).encode()
            )
            directory.append(
                (block[0][0], block[-1][0], block_writer.name, *byte_range)
            )
    if directory:
        with MemberWriter(folder, ".directory.gz") as directory_writer:
            byte_range = directory_writer.append(json.dumps(directory).encode())
        yield from batch_rows(
            [(directory[0][0], directory[-1][1], directory_writer.name, *byte_range)]
        )


def _search_directories(
    batches: Iterator[pa.RecordBatch], folder: str, files: Broadcast
) -> Iterator[Columns]:
    def iter_requests(reader: MemberReader) -> Iterator[tuple]:
        cached_file, directory = None, []
        for low, high in iter_rows(batches):
            for file in find_overlapping_spans(files.value, low, high):
                if file != cached_file:
                    cached_file, directory = file, json.loads(reader.read(*file[2:]))
                yield from (
                    (low, high, *block[2:])
                    for block in find_overlapping_spans(directory, low, high)
                )

    with MemberReader(folder) as reader:
        yield from batch_rows(iter_requests(reader))


def _search_blocks(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    def iter_captures(reader: MemberReader) -> Iterator[tuple]:
        for block, requests in groupby(iter_rows(batches), key=itemgetter(2, 3, 4)):
            lines = reader.read(*block).decode().split("\n")[:-1]
            keys, locations = zip(*(line.split(" ", 1) for line in lines), strict=True)
            for low, high, *_ in requests:
                for index in range(bisect_left(keys, low), bisect_right(keys, high)):
                    yield keys[index], *json.loads(locations[index]).values()

    with MemberReader(folder) as reader:
        yield from batch_rows(iter_captures(reader))
