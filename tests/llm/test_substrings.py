"""Tests for substring deduplication against a brute-force sliding-window search."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_tuples
from tests.llm.corpus import make_documents, split, generate_words
from tillwatch import settings
from tillwatch.llm import substrings
from tillwatch.llm.substrings import difference_cover, remove_repeated_passages


def deduplicate_by_brute_force(texts, window):
    seen, deduplicated = set(), []
    for words in map(split, texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
        seen.update(ngrams)
    return deduplicated


def assert_matches_brute_force(spark, texts, window, period):
    result = remove_repeated_passages(
        make_documents(spark, texts).repartition(3), window, period
    )
    actual = collect_sorted_tuples(result, "doc_id", "text", "n_words", "n_removed")
    assert [split(row[1]) for row in actual] == deduplicate_by_brute_force(
        texts, window
    )
    assert all(
        len(split(text)) == n_words - n_removed
        for _, text, n_words, n_removed in actual
    )


def test_difference_cover_is_valid_for_every_period():
    for period in range(1, 80):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_window_length_duplicate_at_every_offset_pair(spark):
    texts = [
        " ".join(
            [
                *generate_words((side, *case), case[side]),
                *generate_words(case, case[2]),
                f"end{side}",
            ]
        )
        for case in [
            (a, b, length) for a in range(31) for b in range(31) for length in (49, 50)
        ]
        for side in (0, 1)
    ]
    assert_matches_brute_force(spark, texts, window=50, period=31)


@pytest.mark.parametrize(("window", "period"), [(9, 7), (10, 10), (8, 1)])
def test_matches_brute_force_on_two_word_vocabulary(spark, window, period):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(90))) for _ in range(40)]
    assert_matches_brute_force(spark, texts + texts[:5], window, period)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        "a b c d",
        "x\n\ny a\tb c z \r\n",
        "a b",
        None,
        "a b c a b c",
        " p q r p q r",
    ]
    result = remove_repeated_passages(make_documents(spark, texts), window=3, period=2)
    expected = ["a b c d", "x\n\ny z \r\n", "a b", None, "", " p q r p q r"]
    assert collect_sorted_tuples(result, "doc_id", "text") == list(enumerate(expected))


def test_passage_shared_by_all_documents_does_not_skew_shuffle(spark, monkeypatch):
    shuffle_inputs = []
    map_batches = substrings.map_batches
    monkeypatch.setattr(
        substrings,
        "map_batches",
        lambda *args: shuffle_inputs.append(map_batches(*args)) or shuffle_inputs[-1],
    )
    texts = [f"first{number} " + "again " * 500 for number in range(200)]
    remove_repeated_passages(make_documents(spark, texts))
    for occurrences in shuffle_inputs:
        rows_per_key = Counter(collect_sorted_tuples(occurrences, "hash"))
        assert rows_per_key.total() > 10_000
        assert max(rows_per_key.values()) <= 4


def test_texts_are_shuffled_only_once(spark, data_dir, capsys):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    static_plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings.overridden(spark, static_plan_conf):
        remove_repeated_passages(docs).filter(F.col("n_removed") > 0).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)
