import pytest

from tests.builders import append_parquet_file
from tests.llm import corpus
from tillwatch.llm.tables import ALL_TABLES


@pytest.fixture(scope="session")
def odd_texts():
    return corpus.build_edge_case_tables()


@pytest.fixture(scope="session")
def odd_corpus(odd_texts, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd-corpus")
    for table, rows in odd_texts.items():
        for part in range(3):
            append_parquet_file(output_dir, table, reversed(rows[part::3]))
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ALL_TABLES:
        append_parquet_file(output_dir, table, [])
    return str(output_dir)
