"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe, collect_sorted_tuples
from tests.llm.corpus import make_documents, generate_prose, generate_words
from tillwatch.llm import near_duplicates, queries
from tillwatch.llm.chosen_path import Forest
from tillwatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillwatch.llm.tables import DOCUMENTS

SMALL_LEAF_FOREST = Forest(leaf_sets=12)


def groups_by_brute_force(rows, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        min_size, max_size = sorted((len(left), len(right)))
        if None not in (left_id, right_id) and 5 * min_size >= 4 * max_size > 0:
            if 9 * len(left & right) >= 4 * (min_size + max_size):
                merged = groups[left_id] | groups[right_id]
                groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def assert_matches_brute_force(result_df, docs, shingle_size):
    expected = groups_by_brute_force(
        collect_sorted_tuples(docs, "doc_id", "text"), shingle_size
    )
    assert sorted(collect_sorted_tuples(result_df), key=str) == sorted(
        expected, key=str
    )


def replace_random_words(words, seed, num_replacements):
    indices = random.Random(seed).sample(range(len(words)), num_replacements)
    return " ".join(
        f"new{seed}" if i in indices else word for i, word in enumerate(words)
    )


def fill_template(template, seed, count):
    return " ".join([*template, *(f"own{seed}-{i}" for i in range(count))])


@pytest.fixture
def compared_cells(monkeypatch):
    """Capture the (cell, doc_id) candidate DataFrames that are verified on full shingle sets."""
    captured = []
    original = near_duplicates._confirmed_links

    def spy(cells, **kwargs):
        captured.append(cells)
        return original(cells, **kwargs)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", spy)
    return captured


@pytest.mark.parametrize("tables", ["data_dir", "odd_corpus"])
def test_query_matches_brute_force(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_brute_force(
        queries.near_duplicates(spark, input_dir), DOCUMENTS.read(spark, input_dir), 4
    )


def test_meets_recall_target_at_threshold_without_false_positives(spark):
    texts = [
        " ".join(f"{pair}-{i}" for i in range(count))
        for pair in range(2_000)
        for count in (104, 84 if pair % 2 else 83)
    ]
    dropped = collect_sorted_tuples(
        near_duplicate_groups(make_documents(spark, texts)).filter("NOT kept")
    )
    assert all(
        doc_id % 4 == 3 and component_id == doc_id - 1
        for doc_id, _, component_id, _ in dropped
    )
    assert len(dropped) >= 999


@pytest.mark.parametrize("size", [None, "as_if_huge"])
def test_large_cluster_with_mixed_similarity_matches_brute_force(
    spark, request, compared_cells, size
):
    if size:
        request.getfixturevalue(size)
    base = generate_words("base", 150)
    variant = replace_random_words(base, "relative", 7).split()
    texts = [replace_random_words(base, seed, seed % 7) for seed in range(240)]
    texts += [replace_random_words(variant, seed, seed % 3) for seed in range(20)] + [
        generate_prose(1, 99)
    ] * 50
    docs = make_documents(spark, texts)
    assert_matches_brute_force(
        near_duplicate_groups(docs, 4, SMALL_LEAF_FOREST), docs, 4
    )

    assert len(compared_cells) == 2
    for cells in compared_cells:
        assert 0 < cells.groupBy("cell").count().agg(F.max("count")).first()[0] < 50


def test_highly_similar_documents_avoid_pairwise_comparison(spark, compared_cells):
    base = generate_words("base", 300)
    docs = make_documents(
        spark, [replace_random_words(base, seed, 1) for seed in range(1_500)]
    )
    assert set(
        collect_sorted_tuples(
            near_duplicate_groups(docs, forest=SMALL_LEAF_FOREST), "component_id"
        )
    ) == {(0,)}
    assert sum(cells.count() for cells in compared_cells) < 1_500 * 12


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_templated_pages_avoid_pairwise_comparison(
    spark, compared_cells, with_bare_template
):
    # Jaccard similarity is at most 0.75 between pages, but above 0.8 with the template itself.
    template = generate_words("template", 170)
    texts = [fill_template(template, seed, 28 + seed % 5) for seed in range(1_500)]
    docs = make_documents(spark, texts + [" ".join(template)] * with_bare_template)
    kept_count = (
        near_duplicate_groups(docs, forest=SMALL_LEAF_FOREST).filter("kept").count()
    )
    assert kept_count == (1 if with_bare_template else 1_500)
    assert sum(cells.count() for cells in compared_cells) < 1_500 * 12


def test_two_large_groups_just_below_threshold_avoid_pairwise_comparison(
    spark, compared_cells
):
    bases = [
        fill_template(generate_words("template", 260), group_id, 40).split()
        for group_id in range(2)
    ]
    docs = make_documents(
        spark, [replace_random_words(bases[seed % 2], seed, 1) for seed in range(1_500)]
    )
    groups = near_duplicate_groups(docs, forest=SMALL_LEAF_FOREST)
    assert collect_sorted_tuples(groups, "doc_id", "component_id") == [
        (n, n % 2) for n in range(1_500)
    ]
    assert sum(cells.count() for cells in compared_cells) < 1_500 * 12


def test_finds_pairs_at_threshold_among_pages_below_threshold(spark):
    # Pages share 160 shingles, so two with 19 and 21 unique shingles have a similarity of exactly 0.8.
    template = generate_words("template", 164)
    unique_counts = [19, *(21 + seed % 4 for seed in range(300))]
    rows = list(
        enumerate(
            fill_template(template, seed, count)
            for seed, count in enumerate(unique_counts)
        )
    )
    rows += [
        *rows[:9],
        (2, fill_template(template, "second", 21)),
        (None, " ".join(template)),
    ]
    docs = make_dataframe(spark, "doc_id bigint, text string", rows)
    groups = near_duplicate_groups(docs, forest=SMALL_LEAF_FOREST)
    assert_matches_brute_force(groups, docs, 5)
    assert groups.filter("component_id = 0").select("doc_id").distinct().count() == 77


def test_transitive_matches_form_one_group(spark):
    words = generate_words("line", 400)
    texts = [" ".join(words[start : start + 100]) for start in range(296, -1, -8)]
    assert set(
        collect_sorted_tuples(
            near_duplicate_groups(make_documents(spark, texts)), "component_id"
        )
    ) == {(0,)}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, text.swapcase().replace("Ä", "ä").replace("É", "é")),
    ]
    rows += [
        (9, f"{text} more"),
        (None, text),
        (None, text),
        (1, None),
        (2, None),
        (3, "short"),
    ]
    deduped_df = drop_near_duplicates(
        make_dataframe(spark, "doc_id bigint, text string", rows)
    )
    assert collect_sorted_tuples(deduped_df) == [
        (None, text),
        (None, text),
        (1, None),
        (2, None),
        (3, "short"),
        rows[0],
    ]


def test_higher_recall_requires_more_trees():
    assert 1 < Forest(recall=0.9).trees < Forest().trees < Forest(recall=0.99999).trees
    with pytest.raises(ValueError, match="recall"):
        Forest(recall=1)
