"""Detect benchmark contamination in training documents using one FM-index per shard.

A shard is a few megabytes of whole documents within one task. Its words are indexed, each benchmark
phrase is looked up by backward search, and the matches are merged into spans for removal. Phrases
are broadcast in size-bounded blocks, so the documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import BATCH_BYTES, Columns, annotate, to_utf8_bytes
from tillwatch.llm.fm_index import FmIndex
from tillwatch.llm.words import (
    LOWERCASE_ALPHANUMERIC_TABLE,
    TokenizedTexts,
    distinct,
    merge_spans,
    concat_ranges,
)
from tillwatch.operators.staging import stage

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids array<string>"
)
_SEPARATOR_SYMBOL = 1
_FIRST_WORD_SYMBOL = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 16 << 20,
    shard_bytes: int = 2 * BATCH_BYTES,
) -> DataFrame:
    """Flag the words of each ``text`` that match a phrase from ``benchmark`` (item_id, text).

    A phrase is ``window`` consecutive words of an item, or the whole item if it is shorter. ASCII
    letters are lowercased, and every non-alphanumeric ASCII character is a word delimiter. Adds
    ``n_words``, ``n_hit``, ``spans`` (merged, half-open word ranges), ``item_ids`` (sorted strings)
    and ``contaminated``, which is true if at least one word and at least ``min_percent`` percent of
    all words match. Existing columns with these names are overwritten. A benchmark larger than
    ``block_bytes`` takes one pass per block. A shard ends after ``shard_bytes`` or at the end of
    its Arrow batch.

    Each row is evaluated independently on its full text, so duplicate rows and null ids need no
    special handling. A null or empty text in either input has no words. Each ``item_id`` is listed
    at most once per row; an item with a null id still matches but is not listed. An empty benchmark
    matches nothing.
    """
    annotated = docs.withColumns(
        {
            "spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for block_index, block in enumerate(_partition_benchmark(benchmark, block_bytes)):
        phrases = docs.sparkSession.sparkContext.broadcast(
            _extract_phrases(block, window)
        )
        annotated = annotate(
            stage(annotated).rows if block_index else annotated,
            _CONTAMINATION_SCHEMA,
            partial(_search_shard, phrases=phrases),
            "spans",
            "item_ids",
            chunk_bytes=shard_bytes,
        )
    n_hit = F.col("n_hit")
    return annotated.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    )


def remove_contaminated_spans(annotated: DataFrame) -> DataFrame:
    """Remove the ``spans`` found by ``find_contamination`` from ``text``, preserving nulls."""

    def remove_spans(texts: list[bytes], spans: pa.Array, is_null: pa.Array) -> Columns:
        words = TokenizedTexts(texts, LOWERCASE_ALPHANUMERIC_TABLE)
        cleaned_texts = [
            (
                None
                if text_is_null
                else words.without(row, *_span_bounds(spans[row].values))
            )
            for row, text_is_null in enumerate(is_null.to_pylist())
        ]
        return [cleaned_texts]

    cleaned = annotate(
        annotated, "text binary", remove_spans, "spans", F.col("text").isNull()
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into blocks of up to about ``block_bytes``."""
    normalized = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text")
    ).toDF("item_id", "text")
    items = stage(normalized.distinct())
    n_blocks = 1 + items.size_bytes // block_bytes
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return (items.rows.filter(block_id == i).toArrow() for i in range(n_blocks))


def _extract_phrases(items: pa.Table, window: int) -> dict:
    """Return the items' word hashes and ids, with each phrase's word range and source item."""
    words = TokenizedTexts(items["text"].to_pylist(), LOWERCASE_ALPHANUMERIC_TABLE)
    phrase_counts = np.maximum(words.counts - window + 1, words.counts > 0)
    starts = concat_ranges(words.first[:-1], words.first[:-1] + phrase_counts)
    item_indices = words.owners()[starts]
    return {
        "words": words.hashes(),
        "starts": starts,
        "ends": np.minimum(starts + window, words.first[item_indices + 1]),
        "owners": item_indices,
        "item_ids": items["item_id"].to_pylist(),
    }


def _search_shard(
    texts: list[bytes],
    earlier_spans: pa.Array,
    earlier_items: pa.Array,
    phrases: Broadcast,
) -> Columns:
    queries = phrases.value
    words = TokenizedTexts(texts, LOWERCASE_ALPHANUMERIC_TABLE)
    encoded = pa.array(words.hashes()).dictionary_encode()
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD_SYMBOL,
            words.first[1:],
            _SEPARATOR_SYMBOL,
        )
    )
    query_codes = pc.index_in(pa.array(queries["words"]), encoded.dictionary).fill_null(
        -_FIRST_WORD_SYMBOL
    )
    low, high = index.search(
        query_codes.to_numpy() + _FIRST_WORD_SYMBOL, queries["starts"], queries["ends"]
    )

    # Identical phrases share a suffix range, so locate each once for all items that contain it.
    items_by_match = defaultdict(set)
    for phrase in np.flatnonzero(low < high):
        length = queries["ends"][phrase] - queries["starts"][phrase]
        item_id = queries["item_ids"][queries["owners"][phrase]]
        items_by_match[low[phrase], high[phrase], length].add(item_id)
    low, high, lengths = np.array(list(items_by_match), np.int64).reshape(-1, 3).T
    matches = np.repeat(np.arange(len(low)), high - low)
    positions = index.locate(concat_ranges(low, high))

    text_starts = words.first + np.arange(len(words.first))
    text_indices = np.searchsorted(text_starts, positions, side="right") - 1
    text_items = list(map(set, earlier_items.to_pylist()))
    match_items = list(items_by_match.values())
    for match, text_index in zip(
        *divmod(distinct(matches * len(texts) + text_indices), len(texts))
    ):
        text_items[text_index] |= match_items[match]
    n_hit, spans = _merge_spans(
        text_starts, positions, positions + lengths[matches], earlier_spans
    )
    return (
        words.counts,
        n_hit,
        spans,
        [sorted(item_ids - {None}) for item_ids in text_items],
    )


def _merge_spans(
    text_starts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    earlier_spans: pa.Array,
) -> tuple[np.ndarray, pa.Array]:
    """Merge shard-level ranges with earlier spans; return each text's hit count and spans."""
    text_offsets = np.repeat(
        text_starts[:-1], pc.list_value_length(earlier_spans).to_numpy()
    )
    earlier_starts, earlier_ends = (
        text_offsets + bound for bound in _span_bounds(earlier_spans.flatten())
    )
    starts, ends = merge_spans(
        np.append(starts, earlier_starts), np.append(ends, earlier_ends)
    )
    list_offsets = np.searchsorted(starts, text_starts)
    text_offsets = np.repeat(text_starts[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    n_hit = np.diff(np.append(0, np.cumsum(ends - starts))[list_offsets])
    return n_hit, pa.ListArray.from_arrays(list_offsets, spans)


def _span_bounds(spans: pa.StructArray) -> list[np.ndarray]:
    return [bound.to_numpy() for bound in spans.flatten()]
