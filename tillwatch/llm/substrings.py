"""Exact substring deduplication across documents, using difference-cover anchors.

A difference cover modulo ``v`` is a set of residues such that any two positions can be shifted into
it by a common offset below ``v`` (Burkhardt and Kärkkäinen, CPM 2003). Two identical windows
therefore share an aligned anchor: a shorter word n-gram starting at a cover position in both texts.

1. Exact duplicate documents are handled separately, because all of their windows are duplicates.
2. Anchors are hashed only at cover positions, about a fifth of all words by default.
3. Each anchor shared by two documents is expanded to all candidate windows that contain it.
4. A window is a duplicate if it also occurs in a document with a lower ``doc_id``.

No document pairs are generated, and the texts are shuffled only once.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, astuple, dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.batches import (
    Columns,
    annotate,
    chunk_slices,
    map_batches,
    iter_rows,
    unique_column_name,
)
from tillwatch.llm.words import (
    TokenizedTexts,
    distinct,
    merge_spans,
    is_run_start,
    concat_ranges,
    splitmix64_mix,
    rolling_hashes,
)
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.staging import stage

# Perfect difference sets keyed by period. These are the smallest possible covers.
_PERFECT_COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
_COMBINER_BUFFER_ROWS = 250_000
_OCCURRENCE_SCHEMA = (
    "hash bigint, check int, id bigint, variant int, position int, repeated boolean"
)


def difference_cover(period: int) -> tuple[int, ...]:
    """Return residues whose pairwise differences cover every value modulo ``period``."""
    if period in _PERFECT_COVERS:
        return _PERFECT_COVERS[period]
    step = isqrt(period - 1) + 1
    return tuple(sorted({*range(step), *(step * k % period for k in range(step + 1))}))


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, period: int = 31
) -> DataFrame:
    """Remove every ``window``-word span of ``text`` that also occurs under a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, using a 96-bit hash per
    window. Windows are matched against the original input. Adds ``n_words`` and ``n_removed``,
    replacing columns with those names. All rows and other columns are preserved. ``period`` only
    affects performance: a longer period gives fewer but shorter anchors.

    Null, empty and short texts are returned unchanged, and long texts are never truncated.
    Duplicates within a document, or among rows with the same ``doc_id``, are kept. Rows with a null
    ``doc_id`` have no ordering, so they are left unchanged and cause no removals elsewhere.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must be at least 1 and at most the window")
    temp_cols = _TempColumns(
        *(
            unique_column_name(docs, name)
            for name in ("id", "variant", "copy", "positions")
        )
    )
    keyed_df = docs.withColumns(
        {
            temp_cols.id: F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
            temp_cols.variant: F.hash("doc_id", "text"),
        }
    )
    # All joins below use the same join keys and left side, so they reuse one shuffle.
    flagged_df = keyed_df.join(
        _find_exact_duplicates(keyed_df, temp_cols), temp_cols.key, "left"
    )
    originals_df = flagged_df.filter(F.col(temp_cols.copy).isNull())

    anchor_selector = partial(_select_anchors, window=window, period=period)
    anchors_df = _find_repeated_positions(
        originals_df, temp_cols, anchor_selector, mark_first=True
    )
    window_selector = partial(_extend_anchors, window=window, period=period)
    windows_df = _find_repeated_positions(
        originals_df.join(anchors_df, temp_cols.key),
        temp_cols,
        window_selector,
        mark_first=False,
    )

    deduped_df = annotate(
        flagged_df.join(windows_df, temp_cols.key, "left"),
        "text binary, n_words bigint, n_removed bigint",
        partial(_remove_repeats, window=window),
        temp_cols.positions,
        F.col(temp_cols.copy).isNotNull(),
        F.col("text").isNull(),
    )
    return deduped_df.withColumn("text", F.col("text").cast("string")).drop(
        *astuple(temp_cols)
    )


@dataclass(frozen=True)
class _TempColumns:
    """Temporary column names. ``variant`` distinguishes different texts with the same ID."""

    id: str
    variant: str
    copy: str
    positions: str

    @property
    def key(self) -> list[str]:
        return [self.id, self.variant]


_Selection = tuple[np.ndarray, np.ndarray, np.ndarray]
_Selector = Callable[[TokenizedTexts, pa.RecordBatch], _Selection]


def _find_exact_duplicates(keyed_df: DataFrame, temp_cols: _TempColumns) -> DataFrame:
    valid_df = keyed_df.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    digests = stage(
        valid_df.select(*temp_cols.key, F.unhex(F.sha2("text", 256)).alias("digest"))
    )
    duplicate_groups = (
        digests.rows.groupBy("digest")
        .agg(F.min(temp_cols.id).alias("first"), F.max(temp_cols.id).alias("last"))
        .filter(F.col("first") < F.col("last"))
    )
    matched_df = lookup_join(digests.rows, duplicate_groups, ["digest"], "inner")
    duplicate_keys = matched_df.filter(F.col(temp_cols.id) > F.col("first")).select(
        *temp_cols.key
    )
    return duplicate_keys.distinct().withColumn(temp_cols.copy, F.lit(True))


def _select_anchors(
    words: TokenizedTexts, _: pa.RecordBatch, window: int, period: int
) -> _Selection:
    """Return the start indices and hashes of the anchors at difference-cover positions."""
    width = window - period + 1
    in_cover = np.isin(np.arange(period), difference_cover(period))
    positions = np.arange(len(words)) - np.repeat(words.first[:-1], words.counts)
    in_long_text = np.repeat(words.counts >= window, words.counts)
    starts = np.flatnonzero(
        in_cover[positions % period] & in_long_text & words.opens_window(width)
    )
    # Anchors only generate candidates, so collisions are harmless and no check bits are needed.
    return (
        starts,
        rolling_hashes(words.hashes(), width)[starts],
        np.zeros(len(starts), np.int32),
    )


def _extend_anchors(
    words: TokenizedTexts, rows: pa.RecordBatch, window: int, period: int
) -> _Selection:
    """Return the start indices and hashes of all windows that contain a shared anchor."""
    shared_positions = rows["positions"]
    text_starts = np.repeat(
        words.first[:-1], pc.list_value_length(shared_positions).to_numpy()
    )
    anchor_starts, anchor_hashes, _ = _select_anchors(words, rows, window, period)
    matched_indices = np.searchsorted(
        anchor_starts, text_starts + shared_positions.flatten().to_numpy()
    )
    anchors = anchor_starts[_include_matching_hashes(anchor_hashes, matched_indices)]
    min_starts = np.maximum(anchors - period + 1, words.first[words.owners()[anchors]])
    starts = concat_ranges(*merge_spans(min_starts, anchors + 1))
    starts = starts[words.opens_window(window)[starts]]
    hashes = words.hashes()
    check_hashes = rolling_hashes(hashes, window, seed=1)[starts].astype(np.int32)
    return starts, rolling_hashes(hashes, window)[starts], check_hashes


def _find_repeated_positions(
    docs: DataFrame, temp_cols: _TempColumns, choose: _Selector, mark_first: bool
) -> DataFrame:
    """Return each document's selected positions whose n-grams occur in an earlier document.

    If ``mark_first`` is set, matches in later documents count as well.
    """
    # Rename unused columns instead of dropping them, since pruning would prevent shuffle reuse.
    rename_map = {name: alias for alias, name in asdict(temp_cols).items()} | {
        n: n for n in ("doc_id", "text")
    }
    renamed_cols = (
        rename_map.get(name.lower(), f"other_{index}")
        for index, name in enumerate(docs.columns)
    )
    emit_occurrences = partial(_emit_occurrences, choose=choose, mark_first=mark_first)
    hash_window = Window.partitionBy("hash", "check")
    comparison_id = F.max("id").over(hash_window) if mark_first else F.col("id")
    return (
        map_batches(docs.toDF(*renamed_cols), _OCCURRENCE_SCHEMA, emit_occurrences)
        .withColumn(
            "repeated",
            F.col("repeated") | (F.min("id").over(hash_window) < comparison_id),
        )
        .filter("repeated")
        .groupBy("id", "variant")
        .agg(F.collect_set("position"))
        .toDF(*temp_cols.key, temp_cols.positions)
    )


def _emit_occurrences(
    batches: Iterator[pa.RecordBatch], choose: _Selector, mark_first: bool
) -> Iterator[Columns]:
    buffer, seen = [], set()
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(_texts(batch))
    ):
        rows = _deduplicate_batch(chunk, seen)
        words = TokenizedTexts(_texts(rows).to_pylist())
        starts, hashes, check_hashes = choose(words, rows)
        row_indices = words.owners()[starts]
        ids, variants = (
            rows[name].to_numpy()[row_indices] for name in ("id", "variant")
        )
        positions = (starts - words.first[row_indices]).astype(np.int32)
        buffer.append((hashes, check_hashes, ids, variants, positions))
        if len(seen) + sum(len(part[0]) for part in buffer) >= _COMBINER_BUFFER_ROWS:
            yield _combine_occurrences(buffer, mark_first)
            buffer, seen = [], set()
    if buffer:
        yield _combine_occurrences(buffer, mark_first)


def _texts(rows: pa.RecordBatch) -> pa.Array:
    return rows["text"].cast(pa.binary()).fill_null(b"")


def _deduplicate_batch(batch: pa.RecordBatch, seen: set) -> pa.RecordBatch:
    """Drop rows with a null ``doc_id`` or a key already in ``seen``, updating ``seen`` in place."""
    keep_mask = []
    for doc_id, variant in iter_rows([batch.select(["doc_id", "variant"])]):
        keep_mask.append(doc_id is not None and (doc_id, variant) not in seen)
        seen.add((doc_id, variant))
    return batch if all(keep_mask) else batch.filter(keep_mask)


def _combine_occurrences(buffer: list[tuple], mark_first: bool) -> Columns:
    """Resolve duplicates among buffered occurrences before the shuffle (a map-side combine).

    Only the earliest document still needs a global comparison, and one occurrence represents all
    of its matches. Occurrences in later documents get salted hashes. This prevents partition skew
    even when a passage appears many times in every document.
    """
    hashes, check_hashes, ids, variants, positions = map(
        np.concatenate, zip(*buffer, strict=True)
    )
    order = np.argsort(hashes)
    is_first = is_run_start(hashes[order]) | is_run_start(check_hashes[order])
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(is_first) - 1
    is_later = ids > np.minimum.reduceat(ids[order], np.flatnonzero(is_first))[groups]
    repeated = np.bincount(groups, is_later)[groups] > 0 if mark_first else is_later

    indices = np.arange(len(order))
    representatives = np.zeros(len(order), np.int64)
    representatives[groups[~is_later]] = indices[~is_later]
    emit_mask = (
        is_later
        | (indices == representatives[groups])
        | (variants != variants[representatives[groups]])
    )
    hashes[is_later] = splitmix64_mix(
        hashes[is_later] + (ids + (indices << 40))[is_later].view(np.uint64)
    )
    columns = hashes.view(np.int64), check_hashes, ids, variants, positions, repeated
    return [column[emit_mask] for column in columns]


def _include_matching_hashes(hashes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Expand ``indices`` to include every index with a matching hash."""
    targets = distinct(hashes[indices])
    return np.flatnonzero(
        targets.take(np.searchsorted(targets, hashes), mode="clip") == hashes
    )


def _remove_repeats(
    texts: list[bytes],
    repeats: pa.Array,
    is_copy: pa.Array,
    is_null: pa.Array,
    window: int,
) -> Columns:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    deduped = [
        None if null else text
        for text, null in zip(texts, is_null.to_pylist(), strict=True)
    ]
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(
        is_copy.to_numpy(zero_copy_only=False) & (words.counts >= window)
    ):
        deduped[row], n_removed[row] = b"", words.counts[row]
    for row in np.flatnonzero(repeats.is_valid()):
        window_hashes = rolling_hashes(
            hashes[words.first[row] : words.first[row + 1]], window
        )
        positions = _include_matching_hashes(
            window_hashes, repeats[row].values.to_numpy()
        )
        starts, ends = merge_spans(positions, positions + window)
        deduped[row], n_removed[row] = (
            words.without(row, starts, ends),
            (ends - starts).sum(),
        )
    return deduped, words.counts, n_removed
