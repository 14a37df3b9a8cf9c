"""WARC 1.1 archives of web pages (ISO 28500), with a capture index for lookup by URL.

Each record is a separate gzip member, so it can be fetched by byte range. Duplicate payloads are
stored once, and the other pages are written as revisit records that reference the original.
"""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import files
from tillwatch.llm.batches import (
    Columns,
    batch_rows,
    map_batches,
    iter_rows,
    to_utf8_bytes,
)
from tillwatch.llm.capture_index import LOCATION_SCHEMA, find_captures, write_index
from tillwatch.llm.members import MemberReader, MemberWriter
from tillwatch.llm.urls import url_key
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.staging import stage

_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Archive:
    """A folder with WARC files in ``records`` and their capture index in ``index``."""

    folder: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1_000,
        file_bytes: int = 1 << 30,
        lines_per_block: int = 1_000,
    ) -> None:
        """Write one record per row of ``pages`` (page_id, url, html). The folder must not exist.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        largest id is the response and the rest are revisits. Files roll over at ``file_bytes``.

        Null html is written as an empty payload, and payloads are never truncated. A null or empty
        URL is written as ``about:blank``. Duplicate rows each get a record, and all rows tied for
        the largest id are responses. Null ids sort lowest. Empty input produces an empty archive,
        and extra columns are ignored.
        """
        spark = pages.sparkSession
        if files.exists(spark, self.folder):
            raise FileExistsError(f"{self.folder} is there already")
        folder = files.qualify_path(spark, self.folder)
        write_partition = partial(
            _write_records,
            folder=f"{folder}/records",
            date=datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
            file_bytes=file_bytes,
        )
        records = _with_originals(pages, min_revisit_bytes)
        captures = stage(
            map_batches(records, f"url_key string, {LOCATION_SCHEMA}", write_partition)
        ).rows
        write_index(captures, f"{folder}/index", lines_per_block)

    def fetch(self, urls: DataFrame, as_prefix: bool = False) -> DataFrame:
        """Fetch all records matching column ``url`` by URL key, or by key prefix if ``as_prefix``.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page id),
        ``payload`` (null for revisits), and the ``payload_bytes`` and SHA-1 ``payload_digest`` of
        the full payload. Only the required index blocks and records are read, each once.
        """
        folder = files.qualify_path(urls.sparkSession, self.folder)
        captures = find_captures(
            urls.select(url_key("url")), f"{folder}/index", as_prefix
        )
        # Stage because range partitioning scans its input twice. Tasks then read in offset order.
        locations = stage(captures.drop("url_key")).rows
        partitioned = locations.repartitionByRange(
            _num_read_tasks(locations), "file", "offset"
        )
        read_partition = partial(_read_records, folder=f"{folder}/records")
        return map_batches(
            partitioned.sortWithinPartitions("file", "offset"),
            _RECORD_SCHEMA,
            read_partition,
        )


def _num_read_tasks(locations: DataFrame) -> int:
    """Derive the task count from total record size; Spark would use the far smaller location table."""
    total_bytes = locations.agg(F.sum("length")).first()[0] or 0
    cores = locations.sparkSession.sparkContext.defaultParallelism
    return max(1 + (total_bytes >> 27), min(cores, 1 + (total_bytes >> 20)))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's digest and, for deduplicated payloads, the original page's id and URL."""
    payload = to_utf8_bytes("html")
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .filter((F.col("pages") > 1) & _original_field("page_id").isNotNull())
        .drop("pages")
    )
    return lookup_join(hashed_pages, originals, ["digest"]).select(
        url_key("url").alias("url_key"),
        *hashed_pages.columns,
        _original_field("page_id").alias("original_id"),
        _original_field("url").alias("original_url"),
    )


def _original_field(field: str) -> Column:
    return F.col("original")[field]


def _write_records(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[Columns]:
    def write_pages(pages: Iterator[tuple]) -> Iterator[tuple]:
        for first_page in pages:
            with MemberWriter(folder, ".warc.gz") as writer:
                writer.append(_build_warcinfo_record(writer.name, date))
                for key, *page in chain([first_page], pages):
                    yield key, writer.name, *writer.append(
                        _build_page_record(date, *page)
                    )
                    if writer.size >= file_bytes:
                        break

    return batch_rows(write_pages(iter_rows(batches)))


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tillwatch\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
    original_url: str | None,
) -> bytes:
    # The original's record id is deterministic, so other tasks can derive it without coordination.
    original_uuid = uuid.uuid5(uuid.NAMESPACE_URL, f"{date} {original_id} {digest}")
    is_original = original_id is not None and (page_id, url) == (
        original_id,
        original_url,
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{(original_uuid if is_original else uuid.uuid4()).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if original_id is None or page_id == original_id:
        return _serialize_record(
            headers, _serialize_headers("HTTP/1.1 200 OK", http_headers) + payload
        )
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{original_uuid.urn}>",
        "WARC-Refers-To-Target-URI": _target_uri(original_url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original_id,
    }
    return _serialize_record(
        headers, _serialize_headers("HTTP/1.1 200 OK", http_headers)
    )


def _target_uri(url: str | None) -> str:
    return quote(url, _URL_PUNCTUATION) if url else _PLACEHOLDER_URL


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    return (
        _serialize_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _read_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    with MemberReader(folder) as reader:
        yield from batch_rows(
            _parse_record(reader.read(*location)) for location in iter_rows(batches)
        )


def _parse_record(record: bytes) -> tuple:
    headers, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["Content-Length"])]
    )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        page_id,
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        refers_to,
        int(http_headers["Content-Length"]),
        headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        payload if headers["WARC-Type"] == "response" else None,
    )


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
