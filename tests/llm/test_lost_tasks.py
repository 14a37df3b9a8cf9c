"""Tests that results are unchanged when each input task fails after its last row and is retried."""

import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.builders import append_parquet_file, make_dataframe, collect_sorted_tuples
from tests.llm.corpus import generate_prose
from tillwatch import files
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.near_duplicates import near_duplicate_groups
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.sharding import assign_shards
from tillwatch.llm.substrings import remove_repeated_passages
from tillwatch.llm.tables import BENCHMARK, DOCUMENTS
from tillwatch.llm.warc import Archive


def archived(docs):
    pages = docs.selectExpr(
        "doc_id AS page_id", "'example.com/' || doc_id AS url", "text AS html"
    )
    archive = Archive(files.new_output_path(docs.sparkSession, "archive"))
    archive.write(pages, file_bytes=2_000)
    return archive.fetch(pages)


def decontaminated(docs):
    return find_contamination(
        docs, make_dataframe(docs.sparkSession, BENCHMARK, [(1, generate_prose(3, 20))])
    )


OPERATORS = {
    "archive": archived,
    "decontamination": decontaminated,
    "near duplicates": near_duplicate_groups,
    "packing": pack_documents,
    "sharding": lambda docs: assign_shards(docs, 3, F.length("text"), "text", "doc_id"),
    "substrings": remove_repeated_passages,
}


def fail_first_attempts(df, folder):
    """Pass rows through, failing each task's first attempt and leaving a marker file in ``folder``."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (folder / f"{uuid.uuid4()}.lost").touch()
            raise OSError("this attempt is lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_does_not_drop_or_duplicate_rows(spark, tmp_path, name):
    rows = [
        (n, generate_prose(n % 7, 200) + " more" * (n % 3), "aa", "web", None)
        for n in range(40)
    ]
    for part in range(2):
        append_parquet_file(tmp_path, DOCUMENTS, rows[part::2])
    docs = DOCUMENTS.read(spark, tmp_path)
    operator = OPERATORS[name]

    expected = collect_sorted_tuples(operator(docs))
    assert len(expected) == len(rows)
    assert (
        collect_sorted_tuples(operator(fail_first_attempts(docs, tmp_path))) == expected
    )
    assert len(list(tmp_path.glob("*.lost"))) >= 2
