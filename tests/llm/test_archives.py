"""Tests for WARC files and their capture index, including parsing them without the library.

All pages are synthetic.
"""

import gzip
import hashlib
import json
from pathlib import Path

import pytest

from tests.builders import make_dataframe, collect_sorted_tuples
from tests.llm.corpus import generate_prose, with_clashing_columns
from tillwatch import settings
from tillwatch.llm.tables import PAGES
from tillwatch.llm.urls import first_folder_of, host_of, url_key
from tillwatch.llm.warc import Archive

HOSTS = ("www.example.com", "blog.example.com", "example.org")
HOT_URL = "http://example.net/busy"
PAGE_ROWS = [
    (n, f"https://{HOSTS[n % 3]}/{n}", generate_prose(n % 40, 200)) for n in range(60)
]
PAGE_ROWS += [(n, HOT_URL, f"<p>{n}</p>") for n in range(60, 100)]


def write(spark, folder):
    archive = Archive(f"{folder}/my archive")
    with settings.overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pages = with_clashing_columns(make_dataframe(spark, PAGES, PAGE_ROWS))
        archive.write(pages, file_bytes=8_000, lines_per_block=7)
    return archive


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("archive"))


def make_urls_df(spark, *texts):
    return make_dataframe(spark, "url string", [(url,) for url in texts])


def read_warc_records(path):
    remaining = gzip.decompress(path.read_bytes())
    while remaining:
        header_block, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header_block.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        assert (version, remaining[size : size + 4]) == ("WARC/1.1", b"\r\n\r\n")
        yield headers, remaining[:size].partition(b"\r\n\r\n")[2]
        remaining = remaining[size + 4 :]


def test_url_keys_are_canonicalized_with_reversed_host(spark):
    expected = {
        "https://WWW.Example.com:443/A/b/?y&x#top": (
            "com,example)/a/b?x&y",
            "example.com",
            "A",
        ),
        "http://me@m.example.com.:8080": ("com,example,m:8080)/", "m.example.com", ""),
        "example.org/a b\n": ("org,example)/a%20b%20", "example.org", ""),
        None: (")/", "", ""),
    }
    columns = (extract("url") for extract in (url_key, host_of, first_folder_of))
    parsed_df = make_urls_df(spark, *expected).select("url", *columns)
    assert {url: tuple(parts) for url, *parts in parsed_df.collect()} == expected


def test_files_are_valid_warc_and_revisits_reference_original_payload(archive):
    paths = list(Path(archive.folder, "records").iterdir())
    assert len(paths) > 4 and all(path.stat().st_size < 10_000 for path in paths)
    assert {next(read_warc_records(path))[0]["WARC-Type"] for path in paths} == {
        "warcinfo"
    }
    records = {
        headers["WARC-Record-ID"]: (headers, body)
        for p in paths
        for headers, body in read_warc_records(p)
    }

    restored_pages = []
    for headers, body in records.values():
        if headers["WARC-Type"] != "warcinfo":
            payload = (
                records[headers["WARC-Refers-To"]][1]
                if headers["WARC-Type"] == "revisit"
                else body
            )
            assert (
                headers["WARC-Payload-Digest"]
                == f"sha1:{hashlib.sha1(payload).hexdigest()}"
            )
            assert (body == b"") == (int(headers["Page-ID"]) < 20)
            restored_pages.append(
                (int(headers["Page-ID"]), headers["WARC-Target-URI"], payload.decode())
            )
    assert sorted(restored_pages) == PAGE_ROWS


def test_index_is_globally_sorted(archive):
    contents = (
        gzip.decompress(p.read_bytes()) for p in Path(archive.folder).rglob("*.cdxj.gz")
    )
    keys_per_file = sorted(
        [line.split()[0] for line in content.splitlines()] for content in contents
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert (
        len(keys_per_file) > 1 and len(keys) == len(PAGE_ROWS) and keys == sorted(keys)
    )


def test_fetch_matches_url_variants_across_blocks_and_files(spark, archive):
    urls_df = make_urls_df(
        spark, "http://example.com/30/#x", "https://example.com/31", HOT_URL, HOT_URL
    )
    captures = collect_sorted_tuples(
        archive.fetch(urls_df), "page_id", "url", "payload"
    )
    assert captures == [
        (n, url, html.encode()) for n, url, html in PAGE_ROWS if n == 30 or n >= 60
    ]


def test_prefix_fetch_returns_all_site_pages_without_duplicates(spark, archive):
    captures_df = archive.fetch(
        make_urls_df(spark, "example.org", "example.org/2"), as_prefix=True
    )
    assert collect_sorted_tuples(captures_df, "page_id") == [
        (n,) for n in range(2, 60, 3)
    ]


def test_fetch_skips_unrelated_blocks_and_orphan_files(spark, tmp_path):
    archive = write(spark, tmp_path)
    key = "org,example)/29"
    # Corrupt every block that cannot contain the key, and add a partial file like a failed task's.
    blocks_dir = Path(archive.folder, "index", "blocks")
    for directory_file in blocks_dir.glob("*.directory.gz"):
        for min_key, max_key, filename, offset, size in json.loads(
            gzip.decompress(directory_file.read_bytes())
        ):
            if not min_key <= key <= max_key:
                with open(blocks_dir / filename, "r+b") as file:
                    file.seek(offset)
                    file.write(bytes(size))
    Path(archive.folder, "records", "half-written.warc.gz").write_bytes(b"\x1f\x8b")
    assert collect_sorted_tuples(
        archive.fetch(make_urls_df(spark, "example.org/29")), "page_id"
    ) == [(29,)]


def test_write_raises_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        archive.write(make_dataframe(spark, PAGES, []))
