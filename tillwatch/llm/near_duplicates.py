"""Near-duplicate detection using a chosen-path similarity join on MinHash tokens.

1. Deduplicate documents with identical shingle sets, keeping the smallest ``doc_id``.
2. Route the remaining sets, without their texts, through the trees of a ``Forest``.
3. Compare all pairs of sketches within each small node. Each cluster of candidates forms a cell.
4. Join each cell to its texts, verify pairs on the full sets, and link each group to its lowest id.
5. Split oversized nodes that branching cannot shrink into cells in two passes; see ``crowds``.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import (
    Columns,
    annotate,
    map_batches,
    unique_column_name,
    to_utf8_bytes,
)
from tillwatch.llm.chosen_path import Forest
from tillwatch.llm.crowds import assign_initial_cells, assign_remaining_cells
from tillwatch.llm.shingles import (
    TOKENS,
    component_labels,
    minhash_signatures,
    shingle_sets,
    jaccard_adjacency,
)
from tillwatch.operators.components import connected_components
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.staging import stage

_SKETCH_SCHEMA = "n_shingles bigint, digest binary, tokens array<int>, sketch binary"


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, forest: Forest = Forest()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their word shingles meets the forest's
    threshold. There are no false positives, and the forest's recall bounds the false negative rate.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    marked ``kept``.

    Texts are never truncated. A text with fewer than ``shingle_words`` words is a single shingle.
    Null or blank texts are never linked. Rows with a null ``doc_id`` are never linked and always
    kept. Rows that share a ``doc_id`` share a component. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes("text")).toDF(
        "doc_id", "text"
    )
    sketch_texts = partial(_compute_sketches, shingle_words=shingle_words)
    sketches = stage(annotate(texts, _SKETCH_SCHEMA, sketch_texts).drop("text")).rows
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    unique_sets = stage(
        sketches.filter(is_linkable)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_shingles", "tokens", "sketch")),
        )
    ).rows
    components = _find_components(
        unique_sets.drop("digest", "copies"), texts, shingle_words, forest
    )
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("least"))
    canonical_ids = lookup_join(components, min_ids, ["component"]).select(
        F.col("doc_id").alias("original"), "least"
    )

    duplicate_sets = unique_sets.filter(F.col("copies") > 1).select(
        "digest", F.col("doc_id").alias("original")
    )
    rows = sketches.select("doc_id", "n_shingles", F.when(is_linkable, F.col("digest")))
    rows = lookup_join(
        rows.toDF("doc_id", "n_shingles", "digest"), duplicate_sets, ["digest"]
    )
    rows = rows.withColumn("original", F.coalesce("original", "doc_id"))
    rows = lookup_join(rows, canonical_ids, ["original"])
    component_id = F.coalesce("least", "original")
    is_canonical = component_id.eqNullSafe(F.col("doc_id"))
    return rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, forest: Forest = Forest()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``near_duplicate_groups`` group, keeping all columns.

    If several rows share the canonical ``doc_id``, the one with the longest text is kept. All rows
    with a null ``doc_id`` are kept.
    """
    join_key, kept_col, row_col = (
        unique_column_name(docs, name) for name in ("id", "kept", "row")
    )
    duplicate_ids = (
        near_duplicate_groups(docs, shingle_words, forest)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
        .select(F.col("doc_id").alias(join_key), F.col("kept").alias(kept_col))
    )
    flagged = lookup_join(
        docs.withColumn(join_key, F.col("doc_id").cast("long")),
        duplicate_ids,
        [join_key],
    )
    sort_key = F.struct(F.length("text"), F.xxhash64(F.to_json(F.struct("*"))))
    deduplicated = (
        flagged.filter(kept_col)
        .groupBy(join_key)
        .agg(F.max_by(F.struct("*"), sort_key))
    )
    unique_docs = flagged.filter(F.col(kept_col).isNull())
    return unique_docs.union(
        deduplicated.toDF(join_key, row_col).select(f"{row_col}.*")
    ).drop(join_key, kept_col)


def _find_components(
    sets: DataFrame, texts: DataFrame, shingle_words: int, forest: Forest
) -> DataFrame:
    """Return the connected ``component`` of each ``doc_id`` that is linked to another."""
    leaves, oversized_nodes = forest.descend(sets)
    cells = _find_candidate_cells(leaves, forest)
    if oversized_nodes is not None:
        oversized_nodes = stage(
            oversized_nodes.select("node", "node_load", "doc_id", "load")
        ).rows
        cells = cells.unionByName(assign_initial_cells(oversized_nodes, forest))
    cells = stage(cells).rows
    candidate_texts = lookup_join(
        texts, cells.select("doc_id").distinct(), ["doc_id"], "semi"
    )
    if oversized_nodes is not None:
        candidate_texts = stage(candidate_texts).rows
    verify = partial(
        _confirmed_links,
        texts=candidate_texts,
        shingle_words=shingle_words,
        forest=forest,
    )

    components = connected_components(verify(cells)).toDF("doc_id", "component")
    if oversized_nodes is None:
        return components
    remaining_cells = assign_remaining_cells(
        oversized_nodes, components, candidate_texts, shingle_words, forest
    )
    return _merge_components(components, verify(remaining_cells))


def _find_candidate_cells(leaves: DataFrame, forest: Forest) -> DataFrame:
    """Return the distinct clusters of candidate duplicates in leaf nodes as (cell, doc_id)."""
    nodes = (
        leaves.select(
            "node", F.struct("doc_id", "n_shingles", "sketch").alias("member")
        )
        .repartition("node")
        .groupBy("node")
        .agg(F.collect_list("member").alias("members"))
        .filter(F.size("members") > 1)
    )
    threshold = forest.exact_threshold
    least_agreement = forest.least_agreement
    screen = partial(
        _screen_candidates, threshold=threshold, least_agreement=least_agreement
    )
    clusters = map_batches(nodes, "ids array<bigint>", screen).distinct()
    return clusters.select(
        F.xxhash64("ids").alias("cell"), F.explode("ids").alias("doc_id")
    )


def _confirmed_links(
    cells: DataFrame, texts: DataFrame, shingle_words: int, forest: Forest
) -> DataFrame:
    cells_with_texts = (
        cells.join(texts, "doc_id")
        .groupBy("cell")
        .agg(F.sort_array(F.collect_set(F.struct("doc_id", "text"))).alias("members"))
    )
    verify = partial(
        _verify_candidates,
        shingle_words=shingle_words,
        threshold=forest.exact_threshold,
    )
    return map_batches(cells_with_texts, "one bigint, other bigint", verify)


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components connected by new edges. Most edges are within a component and are no-ops."""
    for endpoint in edges.columns:
        edges = lookup_join(edges, components.toDF(endpoint, "component"), [endpoint])
        edges = edges.withColumn(endpoint, F.coalesce("component", endpoint)).drop(
            "component"
        )
    merged = connected_components(edges).toDF("component", "merged")
    remapped = lookup_join(components, merged, ["component"])
    remapped = remapped.select(
        "doc_id", F.coalesce("merged", "component").alias("component")
    )
    return stage(remapped.union(merged).distinct()).rows


def _compute_sketches(texts: list[bytes], shingle_words: int) -> Columns:
    sets = shingle_sets(texts, shingle_words)
    tokens = minhash_signatures(sets)
    # Sketches keep four bits per token. Collisions can only add candidate pairs, never drop them.
    sketches = (tokens[:, ::2] & 15 | tokens[:, 1::2] << 4).astype(np.uint8)
    return (
        [len(shingles) for shingles in sets],
        [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        list(tokens.view(np.int32)),
        [sketch.tobytes() for sketch in sketches],
    )


def _flatten_members(batch: pa.RecordBatch) -> tuple[list[slice], list[pa.Array]]:
    """Flatten the ``members`` of nodes or cells into a slice per row and an array per field."""
    offsets = batch["members"].offsets.to_numpy()
    row_slices = [
        slice(*bounds) for bounds in pairwise((offsets - offsets[0]).tolist())
    ]
    return row_slices, batch["members"].flatten().flatten()


def _screen_candidates(
    nodes: Iterator[pa.RecordBatch], threshold: Fraction, least_agreement: int
) -> Iterator[Columns]:
    for batch in nodes:
        node_slices, (ids, sizes, sketches) = _flatten_members(batch)
        ids, sizes = ids.to_numpy(), sizes.to_numpy()
        packed = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
            -1, TOKENS // 2
        )
        sketches = np.hstack([packed & 15, packed >> 4])
        clusters = []
        for node in node_slices:
            match_counts = (sketches[node, None] == sketches[node]).sum(
                axis=2, dtype=np.uint8
            )
            size_ratio_ok = (
                sizes[node, None] * threshold.denominator
                >= sizes[node] * threshold.numerator
            )
            is_candidate = (
                (match_counts >= least_agreement) & size_ratio_ok & size_ratio_ok.T
            )
            if np.count_nonzero(is_candidate) > len(is_candidate):
                labels = component_labels(is_candidate)
                cluster_labels = np.flatnonzero(np.bincount(labels) > 1)
                clusters += [
                    np.sort(ids[node][labels == label]) for label in cluster_labels
                ]
        yield [clusters]


def _verify_candidates(
    cells: Iterator[pa.RecordBatch], shingle_words: int, threshold: Fraction
) -> Iterator[Columns]:
    for batch in cells:
        cell_slices, (ids, texts) = _flatten_members(batch)
        ids = ids.to_numpy()
        root_ids = ids.copy()
        for cell in cell_slices:
            adjacency = jaccard_adjacency(
                shingle_sets(texts[cell].to_pylist(), shingle_words), threshold
            )
            root_ids[cell] = ids[cell][component_labels(adjacency)]
        yield ids[ids != root_ids], root_ids[ids != root_ids]
