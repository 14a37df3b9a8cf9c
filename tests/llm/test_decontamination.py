"""Tests for benchmark decontamination: spans, the contamination threshold, shards and blocks."""

from tests.builders import make_dataframe, collect_sorted_tuples
from tests.llm.corpus import make_documents, generate_words
from tillwatch.llm.decontamination import remove_contaminated_spans, find_contamination
from tillwatch.llm.tables import BENCHMARK, DOCUMENTS


def test_overlapping_matches_merge_into_removable_spans(spark):
    benchmark_df = make_dataframe(
        spark, BENCHMARK, [(10, "a b c d"), (9, "D, e"), (3, "z z z")]
    )
    docs = make_documents(
        spark, ["Keep: A-b c d e. Keep\nb c d", "keep a b", "c d keep", None]
    )
    flagged_df = find_contamination(docs, benchmark_df, window=3)
    spans = [{"start": 1, "end": 6}, {"start": 7, "end": 10}]
    assert collect_sorted_tuples(
        flagged_df, "doc_id", "n_hit", "spans", "item_ids"
    ) == [
        (0, 8, spans, ["10", "9"]),
        *((doc_id, 0, [], []) for doc_id in (1, 2, 3)),
    ]
    expected = ["Keep: Keep\n", "keep a b", "c d keep", None]
    assert collect_sorted_tuples(
        remove_contaminated_spans(flagged_df), "doc_id", "text"
    ) == list(enumerate(expected))


def test_contamination_threshold_is_five_percent_of_words(spark):
    benchmark_words = generate_words("item", 13)
    texts = [
        " ".join(generate_words(1, count) + benchmark_words) for count in (247, 248)
    ] + [" ".join(benchmark_words[1:]), ""]
    benchmark_df = make_dataframe(spark, BENCHMARK, [(1, " ".join(benchmark_words))])
    actual = collect_sorted_tuples(
        find_contamination(make_documents(spark, texts), benchmark_df),
        "doc_id",
        "contaminated",
    )
    assert actual == list(enumerate([True, False, False, False]))


def test_results_are_independent_of_shard_and_block_size(spark, data_dir):
    docs = DOCUMENTS.read(spark, data_dir)
    benchmark_df = BENCHMARK.read(spark, data_dir)
    expected = collect_sorted_tuples(find_contamination(docs, benchmark_df))
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_tuples(
            find_contamination(
                docs, benchmark_df, block_bytes=4_000, shard_bytes=90_000
            )
        )
        == expected
    )


def test_empty_benchmark_has_no_matches_and_no_shuffle(spark, capsys):
    flagged_df = find_contamination(
        make_documents(spark, ["a b"]), make_dataframe(spark, BENCHMARK, [])
    )
    assert collect_sorted_tuples(flagged_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]
    flagged_df.explain()
    assert "Exchange" not in capsys.readouterr().out
