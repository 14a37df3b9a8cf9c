"""Candidate generation for dense nodes, whose members cannot be separated by further splitting.

Members of a dense node are first linked within random blocks. Those in the largest connected
component, the core, need no further comparison with each other. The rest are outliers, which are
compared with the other members one block pair (a cell) at a time, so candidates are never capped
and no cell holds more than two blocks.

When there are many outliers, an exact overlap bound prunes most of those comparisons. Sets in
different components can only share shingles that occur in multiple components. The number of such
shingles in a set determines its ``reach``: the size of the largest set it could still match. Two
sets must each be within the other's reach, so at least one is *open*, meaning its reach is at least
its own size. Pages that fill a shared template with unique text are not open, and neither are two
large clusters of duplicates whose similarity to each other is just below the threshold.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.batches import Columns, annotate
from tillwatch.llm.chosen_path import Forest
from tillwatch.llm.shingles import shingle_sets
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.staging import stage, refresh_size_estimate

_INITIAL_BLOCKS_PER_SET = 2
# Up to this many outlier blocks, exhaustive comparison is cheaper than computing overlap bounds.
_OUTLIER_BLOCK_THRESHOLD = 3


def assign_initial_cells(dense_members: DataFrame, forest: Forest) -> DataFrame:
    """Assign each set to a random block in its largest dense nodes, to link most near-duplicates early."""
    load_window = Window.partitionBy("doc_id").orderBy(F.desc("node_load"), "node")
    block = _random_block(_num_blocks(F.col("node_load"), forest))
    return (
        dense_members.withColumn("place", F.row_number().over(load_window))
        .filter(F.col("place") <= _INITIAL_BLOCKS_PER_SET)
        .select(F.xxhash64("node", block).alias("cell"), "doc_id")
    )


def assign_remaining_cells(
    dense_members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    forest: Forest,
) -> DataFrame:
    """Return (cell, doc_id) rows covering each pair in a dense node that could link two ``components``."""
    members = lookup_join(dense_members, components, ["doc_id"])
    members = members.withColumn("component", F.coalesce("component", "doc_id"))
    members = _merge_dense_nodes(stage(members.drop("node_load")).rows, forest)
    block_plan = stage(_plan_blocks(members, forest).drop("cost"))
    members = lookup_join(members, block_plan, ["node"], "inner")

    needs_pruning = F.col("stray_blocks") > _OUTLIER_BLOCK_THRESHOLD
    # Using the same value for every size and reach disables pruning.
    candidates = members.filter(~needs_pruning).withColumns(
        {"size": F.lit(0), "reach": F.lit(0)}
    )
    if not block_plan.rows.filter(needs_pruning).isEmpty():
        unpruned = members.filter(needs_pruning)
        overlap_bounds = _compute_overlap_bounds(unpruned, texts, shingle_words, forest)
        with_bounds = lookup_join(unpruned, overlap_bounds, ["doc_id"], "inner")
        matchable = _with_candidate_kinds(with_bounds, forest).filter(
            F.size("partners") > 0
        )
        candidates = candidates.union(stage(matchable.select(*candidates.columns)).rows)
    return _assign_block_pairs(_with_candidate_kinds(candidates, forest))


def _plan_blocks(members: DataFrame, forest: Forest) -> DataFrame:
    """Return the core, outlier block count and maximum total cell load of each node with outliers."""
    outlier_blocks = _num_blocks(F.sum("load") - F.max("load"), forest)
    return (
        members.groupBy("node", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("node")
        .agg(
            F.max_by("component", F.struct("load", "component")).alias("core"),
            outlier_blocks.alias("stray_blocks"),
            (outlier_blocks * F.sum("load").cast("double")).alias("cost"),
        )
        .filter(F.col("stray_blocks") > 0)
    )


def _merge_dense_nodes(members: DataFrame, forest: Forest) -> DataFrame:
    """Keep the dense nodes with outliers, merging those that share a core when it lowers the cost.

    Every tree finds nearly the same dense node, so its texts would otherwise be shuffled once per tree.
    """
    unmerged_plan = stage(
        _plan_blocks(members, forest).withColumn("pool", F.xxhash64("core"))
    )
    unresolved = lookup_join(members, unmerged_plan, ["node"], "inner")
    merged = (
        unresolved.withColumn("node", F.col("pool")).select(*members.columns).distinct()
    )
    savings = (
        unmerged_plan.rows.select("pool", "cost")
        .union(_plan_blocks(merged, forest).select("node", -F.col("cost")))
        .groupBy("pool")
        .agg(F.sum("cost").alias("saving"))
    )
    target_node = F.when(F.col("saving") > 0, F.col("pool")).otherwise(F.col("node"))
    reassigned = lookup_join(unresolved, savings, ["pool"]).withColumn(
        "node", target_node
    )
    return refresh_size_estimate(
        stage(reassigned.select(*members.columns).distinct())
    ).rows


def _compute_overlap_bounds(
    members: DataFrame, texts: DataFrame, shingle_words: int, forest: Forest
) -> DataFrame:
    """Compute ``size`` and ``reach`` for each ``doc_id`` that shares a shingle with another component.

    An ID with multiple texts gets their minimum size and maximum reach.
    """
    member_texts = lookup_join(
        texts, members.select("doc_id", "component").distinct(), ["doc_id"], "inner"
    )
    compute_shingles = partial(_compute_shingle_arrays, shingle_words=shingle_words)
    shingles = (
        annotate(
            stage(member_texts.distinct()).rows,
            "size bigint, shingles array<bigint>",
            compute_shingles,
        )
        .drop("text")
        .select("doc_id", "component", "size", F.explode("shingles").alias("shingle"))
    )
    is_shared = (F.min("component") < F.max("component")).alias("in_several")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(is_shared)
        .filter("in_several")
        .select("shingle")
    )
    numerator, denominator = forest.exact_threshold.as_integer_ratio()
    max_match_size = F.floor(
        F.col("count") * (numerator + denominator) / numerator
    ) - F.col("size")
    return (
        lookup_join(shingles, shared_shingles, ["shingle"], "semi")
        .groupBy("doc_id", "size")
        .count()
        .groupBy("doc_id")
        .agg(F.min("size").alias("size"), F.max(max_match_size).alias("reach"))
    )


def _compute_shingle_arrays(texts: list[bytes], shingle_words: int) -> Columns:
    sets = shingle_sets(texts, shingle_words)
    return [len(shingles) for shingles in sets], [
        shingles.view(np.int64) for shingles in sets
    ]


def _with_candidate_kinds(members: DataFrame, forest: Forest) -> DataFrame:
    """Add each set's ``kind``, its node's ``kinds`` (up to four), and those it can match (``partners``)."""
    size = F.col("size")
    max_match_size = F.col("reach")
    in_core = F.col("component") == F.col("core")
    is_open = max_match_size >= size
    kind = F.struct(in_core.alias("in_core"), is_open.alias("is_open"))
    members = members.withColumn("kind", kind)
    node_kinds = (
        members.groupBy("node", "kind")
        .agg(
            _num_blocks(F.sum("load"), forest).alias("blocks"),
            F.min(size).alias("least_size"),
            F.max(max_match_size).alias("greatest_reach"),
        )
        .groupBy("node")
        .agg(F.collect_list(F.struct("kind", "blocks", "least_size", "greatest_reach")))
        .toDF("node", "kinds")
    )

    def can_match(other: Column) -> Column:
        has_outlier = ~(in_core & other["kind"]["in_core"])
        within_bounds = (other["least_size"] <= max_match_size) & (
            size <= other["greatest_reach"]
        )
        return has_outlier & within_bounds & (is_open | other["kind"]["is_open"])

    return lookup_join(members, node_kinds, ["node"]).withColumn(
        "partners", F.filter("kinds", can_match)
    )


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Assign each set to a block of its kind, then pair that block with every block of its partners."""
    own_kind = F.filter("kinds", lambda entry: entry["kind"] == F.col("kind"))[0]
    partner_blocks = F.sequence(F.lit(0), F.col("partner.blocks") - 1)
    cell = F.xxhash64("node", F.least("own", "met"), F.greatest("own", "met"))
    return (
        members.withColumn("own", F.xxhash64("kind", _random_block(own_kind["blocks"])))
        .withColumn("partner", F.explode("partners"))
        .withColumn("block", F.explode(partner_blocks))
        .withColumn("met", F.xxhash64("partner.kind", "block"))
        .select(cell.alias("cell"), "doc_id")
    )


def _num_blocks(load: Column, forest: Forest) -> Column:
    return F.ceil(load / forest.leaf_shingles)


def _random_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "doc_id"), num_blocks)
