"""Tests for minimax sharding against a brute-force search over all shard boundaries."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import accumulate, pairwise
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_dataframe, collect_sorted_tuples
from tillwatch.llm import queries
from tillwatch.llm.sharding import (
    Group,
    assign_shards,
    minimax_boundaries,
    write_shards,
)
from tillwatch.llm.tables import DOCUMENTS


def run_minimax_split(sizes, shards, block=1):
    """Return the shard sizes and the number of groups read to compute them."""
    edges = [0, *accumulate(sizes)]
    groups = [Group(*span, key) for key, span in enumerate(pairwise(edges))]
    seen = set()

    def read_groups(offsets):
        block_ids = {
            g.key // block
            for g in groups
            if any(g.start <= pos < g.end for pos in offsets)
        }
        block_groups = [group for group in groups if group.key // block in block_ids]
        seen.update(block_groups)
        return block_groups

    boundaries = [0, *minimax_boundaries(edges[-1], shards, read_groups), len(sizes)]
    return [sum(sizes[start:end]) for start, end in pairwise(boundaries)], len(seen)


@cache
def least_capacity(sizes, shards):
    if shards == 1 or not sizes:
        return sum(sizes)
    split_points = range(1, len(sizes) + 1)
    return min(
        max(sum(sizes[:n]), least_capacity(sizes[n:], shards - 1)) for n in split_points
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 500), max_size=25), st.integers(1, 7)
)
def test_split_minimizes_largest_shard(sizes, shards):
    shard_sizes, _ = run_minimax_split(sizes, shards)
    assert len(shard_sizes) <= shards and sum(shard_sizes) == sum(sizes)
    assert max(shard_sizes) == least_capacity(tuple(sizes), shards)
    assert all(shard_sizes) or not sizes


def test_reads_only_blocks_near_shard_boundaries():
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(7, 1)) + 1 for _ in range(50_000)]
    shard_sizes, groups_read = run_minimax_split(sizes, 10, block=128)
    assert groups_read < 4_000
    assert max(shard_sizes) - min(shard_sizes) < 2 * max(sizes)


@pytest.mark.parametrize("tables", ["data_dir", "odd_corpus"])
def test_every_row_has_a_slot_and_equal_texts_share_a_shard(
    spark, request, capsys, tables
):
    input_dir = request.getfixturevalue(tables)
    result = queries.shards(spark, input_dir)
    texts = [
        (row[0], (row[1] or "").encode())
        for row in collect_sorted_tuples(DOCUMENTS.read(spark, input_dir))
    ]
    rows = collect_sorted_tuples(
        result, "doc_id", "size", "text_crc32", "shard", "slot"
    )
    expected = [(doc_id, len(text) + 16, crc32(text)) for doc_id, text in texts]
    assert sorted((row[:3] for row in rows), key=str) == sorted(expected, key=str)

    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for _, size, checksum, shard, slot in rows:
        slots_by_shard[shard].append(slot)
        shards_by_text[size, checksum].add(shard)
    assert sorted(slots_by_shard) == list(range(min(40, len(shards_by_text))))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_group_is_isolated_and_other_shards_are_balanced(spark, tmp_path):
    rows = [(7, None, 10)] * 1_000 + [(n, f"group {n}", 10) for n in range(2_000)]
    df = make_dataframe(spark, "id bigint, name string, size bigint", rows)
    write_shards(assign_shards(df, 5, "size", "name", "id"), f"{tmp_path}/shards")
    actual = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/shards"), "shard", "slot"
    )
    counts = enumerate([1_000, 500, 500, 500, 500])
    assert actual == [(shard, slot) for shard, count in counts for slot in range(count)]
