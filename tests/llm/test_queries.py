"""Tests for corpus queries on typical, edge-case and empty tables, and column name collisions."""

import pytest

from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    assert_matches_sql,
    make_documents,
    generate_prose,
    with_clashing_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.language import fit_language_model
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.quality_rules import score_by_rules
from tillwatch.llm.sharding import assign_shards
from tillwatch.llm.site_quality import fit_quality_classifier, score_by_site
from tillwatch.llm.substrings import remove_repeated_passages
from tillwatch.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tillwatch.llm.toxicity import fit_toxicity_model

QUERIES_WITH_SQL = {
    "archived_pages": queries.archived_pages,
    "repeated_passages": queries.repeated_passages,
    "text_counts": queries.rule_quality,
    "contamination": queries.contamination,
}
QUERIES_WITHOUT_SQL = {
    "site_quality": "quality",
    "languages": "score",
    "toxicity": "score",
    "rule_quality": "quality",
    "near_duplicates": "kept",
}
PASSTHROUGH_OPERATORS = {
    "language": lambda docs, *_: fit_language_model(docs).predict(docs),
    "toxicity": lambda docs, labels, _: fit_toxicity_model(docs, labels).score(docs),
    "substrings": lambda docs, *_: remove_repeated_passages(docs),
    "decontamination": lambda docs, _, benchmark: find_contamination(docs, benchmark),
    "near duplicates": lambda docs, *_: drop_near_duplicates(docs),
    "sharding": lambda docs, *_: assign_shards(docs, 2, "doc_id", "text", "doc_id"),
}
REPORTING_OPERATORS = {
    "packing": lambda docs, *_: pack_documents(docs),
    "rules": lambda docs, *_: score_by_rules(docs),
    "sites": lambda docs, labels, _: score_by_site(
        docs, fit_quality_classifier(docs, labels), "lang", "lang"
    ),
}


@pytest.mark.parametrize("tables", ["data_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES_WITH_SQL[name](spark, input_dir), name, input_dir)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", ["archived_pages", "repeated_passages"])
def test_query_matches_reference_sql_without_broadcasts(spark, odd_corpus, name):
    assert_matches_sql(QUERIES_WITH_SQL[name](spark, odd_corpus), name, odd_corpus)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_every_edge_case_row_gets_a_valid_score(spark, odd_corpus, name):
    scores = collect_sorted_tuples(
        getattr(queries, name)(spark, odd_corpus), "doc_id", QUERIES_WITHOUT_SQL[name]
    )
    assert [row[:1] for row in scores] == collect_sorted_tuples(
        DOCUMENTS.read(spark, odd_corpus), "doc_id"
    )
    assert all(0 <= score <= 1 for _, score in scores)


@pytest.mark.parametrize("name", [*QUERIES_WITHOUT_SQL, "packed_pieces", "shards"])
def test_empty_tables_give_empty_results(spark, empty_corpus, name):
    assert getattr(queries, name)(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", PASSTHROUGH_OPERATORS | REPORTING_OPERATORS)
def test_operator_handles_column_name_collisions(spark, odd_corpus, name):
    docs = make_documents(
        spark, [generate_prose(seed, 60) for seed in range(3)]
    ).selectExpr("*", "'aa' AS lang")
    inputs = docs, LABELS.read(spark, odd_corpus), BENCHMARK.read(spark, odd_corpus)
    result = (PASSTHROUGH_OPERATORS | REPORTING_OPERATORS)[name](
        *map(with_clashing_columns, inputs)
    ).toArrow()
    assert len(result) == 3
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    if name in PASSTHROUGH_OPERATORS:
        for column in ("id", "_id", "key", "variant", "row", "kept", "a.b", "c`d"):
            assert result[column].to_pylist() == ["extra"] * 3
