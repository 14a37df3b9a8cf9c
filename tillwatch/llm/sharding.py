"""Size-balanced sharding that keeps groups intact, using minimax contiguous partitioning.

Groups are sorted in a fixed order and given offsets by cumulative size. A binary search finds the
minimum capacity at which a greedy pass fits in the requested number of shards, and shard boundaries
are chosen within that capacity.

Group offsets are stored in a table of blocks and fetched lazily. The search assumes that unfetched
ranges can be split anywhere, which gives a lower bound on the capacity, then fetches only the blocks
containing its split points. Once all split points are on known group boundaries, the bound is the
exact optimum. All row-level processing uses built-in SQL functions.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch import settings
from tillwatch.operators.running import running_count_if, running
from tillwatch.operators.search import with_bucket_index
from tillwatch.operators.staging import StagedDataFrame, stage

_GROUPS_PER_BLOCK = 128
_RANGES_PER_PARTITION = 8
_MIN_KEY = -(1 << 63)


class Group(NamedTuple):
    """A group's cumulative size offsets and sort key."""

    start: int
    end: int
    key: int


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size_col: Column | str,
    group_col: Column | str,
    order_col: Column | str,
) -> DataFrame:
    """Add ``shard`` and a consecutive per-shard ``slot``, replacing columns with those names.

    Rows with the same ``group_col`` share a shard and are sorted by the integer ``order_col``.
    Oversized groups that need their own shard come first. The rest are sorted by hash, which
    randomizes their order. The boundaries minimize the largest shard size for that ordering.

    Null group keys form one group, a null order counts as 0, and a null or zero size as 1. Ties and
    duplicate rows get distinct slots. If there are too few groups, the trailing shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = stage(
        df.select(
            F.struct("*").alias("row"),
            F.greatest(size_col, F.lit(1)).cast("long").alias("size"),
            F.xxhash64(group_col).alias("key"),
            F.coalesce(order_col, F.lit(0)).alias("order"),
            F.monotonically_increasing_id().alias("serial"),
        )
    ).rows
    groups = stage(keyed_df.groupBy("key").agg(F.sum("size").alias("size")))
    total = groups.rows.agg(F.sum("size")).first()[0] or 0
    sort_key = _oversized_first_key(groups.rows, total, n_shards)
    blocks = _build_group_blocks(groups, sort_key)
    boundary_keys = minimax_boundaries(
        total, n_shards, lambda offsets: _collect_groups_at_offsets(blocks, offsets)
    )

    sharded_df = _with_bucket_index(
        keyed_df.withColumn("key", sort_key), "shard", boundary_keys, F.col("key")
    )
    ranked_df = running(
        stage(sharded_df),
        ["shard"],
        ["key", "order", "serial"],
        {"rank": running_count_if()},
    )
    passthrough_cols = (
        name for name in df.columns if name.lower() not in ("shard", "slot")
    )
    return ranked_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        F.col("shard").cast("int"),
        (F.col("rank") - 1).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def minimax_boundaries(
    total: int, n_shards: int, fetch_groups: Callable[[Sequence[int]], Iterable[Group]]
) -> list[int]:
    """Return the first group key of each non-empty shard, excluding the first shard.

    ``fetch_groups`` must return at least the groups containing the given sorted offsets.
    """
    cache = _GroupCache(total)
    while True:
        capacity = bisect_left(
            range(total), True, key=lambda size: cache.fits(size, n_shards)
        )
        cache.unread.clear()
        splits = cache.even_cuts(capacity, n_shards)
        boundary_keys = [cache.group_at(split).key for split in splits if split < total]
        if not cache.unread:
            return boundary_keys
        cache.known = sorted({*cache.known, *fetch_groups(sorted(cache.unread))})


class _GroupCache:
    """A cache of fetched groups that records the offsets of cache misses."""

    def __init__(self, total: int):
        self.total = total
        self.known: list[Group] = []
        self.unread: set[int] = set()

    def group_at(self, offset: int) -> Group:
        """Return the group at ``offset``, or record a miss and return an empty placeholder."""
        offset = max(0, min(offset, self.total))
        index = bisect_right(self.known, offset, key=lambda group: group.start)
        if index and offset < self.known[index - 1].end:
            return self.known[index - 1]
        if offset < self.total:
            self.unread.add(offset)
        return Group(offset, offset, 0)

    def fits(self, capacity: int, n_shards: int) -> bool:
        """Return whether greedy packing fits all groups into ``n_shards`` of this capacity."""
        offset = 0
        for _ in range(n_shards):
            offset = self.group_at(offset + capacity).start
        return offset == self.total

    def even_cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Return the split offsets that divide the remaining size most evenly within ``capacity``.

        Greedy splits would leave all the unused capacity in the last shards.
        """
        lower_bounds = [self.total]
        for _ in range(n_shards - 1):
            min_start = lower_bounds[-1] - capacity
            group = self.group_at(min_start)
            lower_bounds.append(group.start if group.start >= min_start else group.end)
        splits = [0]
        for n_remaining in range(n_shards, 1, -1):
            start = splits[-1]
            target = start + (self.total - start) // n_remaining
            group = self.group_at(target)
            round_down = (
                start < group.start and target - group.start <= group.end - target
            )
            nearest = group.start if round_down else group.end
            upper_bound = self.group_at(start + capacity).start
            splits.append(max(lower_bounds[n_remaining - 1], min(nearest, upper_bound)))
        return splits[1:]


def _oversized_first_key(groups: DataFrame, total: int, n_shards: int) -> Column:
    """Build a sort key that puts groups larger than the average remaining shard size first."""
    oversized_keys = []
    for key, size in groups.orderBy(F.desc("size"), "key").limit(n_shards).collect():
        if size * (n_shards - len(oversized_keys)) > total:
            oversized_keys.append(key)
            total -= size
    position = F.array_position(_long_array_literal(oversized_keys), F.col("key"))
    return F.when(position > 0, position + _MIN_KEY).otherwise(F.col("key"))


def _build_group_blocks(groups: StagedDataFrame, sort_key: Column) -> DataFrame:
    """Build blocks of consecutive groups, computing prefix sums in parallel over key ranges."""
    spark = groups.rows.sparkSession
    target_ranges = _RANGES_PER_PARTITION * settings.get_shuffle_partitions(spark)
    bits = max(
        1, min(target_ranges, groups.row_count // _GROUPS_PER_BLOCK).bit_length()
    )
    key_range = (F.shiftright("key", 64 - bits) + (1 << bits - 1)).cast("int")
    bucketed_df = groups.rows.withColumn("key", sort_key).withColumn("range", key_range)
    range_sizes = dict(bucketed_df.groupBy("range").agg(F.sum("size")).collect())
    range_offsets = accumulate(
        (range_sizes.get(index, 0) for index in range(1 << bits)), initial=0
    )

    range_window = Window.partitionBy("range").orderBy("key")
    end = F.get(_long_array_literal(range_offsets), "range") + F.sum("size").over(
        range_window
    )
    block = F.floor(F.row_number().over(range_window) / _GROUPS_PER_BLOCK)
    return stage(
        bucketed_df.withColumns({"end": end, "block": block})
        .withColumn("start", F.col("end") - F.col("size"))
        .groupBy("range", "block")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_list(F.struct(*Group._fields)).alias("groups"),
        )
    ).rows


def _collect_groups_at_offsets(
    blocks: DataFrame, offsets: Sequence[int]
) -> list[Group]:
    contains_offset = F.exists(
        _long_array_literal(offsets),
        lambda x: (F.col("start") <= x) & (x < F.col("end")),
    )
    return [
        Group(*group)
        for block in blocks.filter(contains_offset).collect()
        for group in block.groups
    ]


def _with_bucket_index(
    df: DataFrame, output_col: str, boundaries: list[int], value: Column
) -> DataFrame:
    return with_bucket_index(
        df,
        output_col,
        lambda index: F.get(_long_array_literal(boundaries), index) <= value,
        len(boundaries),
    )


def _long_array_literal(values: Iterable[int]) -> Column:
    return F.from_json(F.lit(str(list(values))), "array<bigint>")
