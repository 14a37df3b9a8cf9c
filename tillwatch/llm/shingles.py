"""Word shingling, MinHash signatures and exact all-pairs comparison for small groups of sets."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tillwatch.llm.words import (
    LOWERCASE_TABLE,
    TokenizedTexts,
    distinct,
    is_run_start,
    splitmix64_mix,
    rolling_hashes,
)

TOKENS = 128
_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct hashes of lowercased ``width``-word shingles.

    A shorter text yields a single shingle of all its words. A text without words yields none.
    """
    words = TokenizedTexts(texts, LOWERCASE_TABLE)
    word_hashes = words.hashes()
    shingle_hashes = rolling_hashes(word_hashes, width)
    return [
        (
            distinct(shingle_hashes[start : end - width + 1])
            if end - start >= width
            else rolling_hashes(word_hashes[start:end], end - start)
        )
        for start, end in pairwise(words.first.tolist())
    ]


def minhash_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute each set's MinHash signature using ``TOKENS`` permutations. Empty sets get zeros."""
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    shingles = np.concatenate(sets).astype(np.uint32)
    permutations = (
        splitmix64_mix(np.arange(1, TOKENS + 1, dtype="<u8"))
        .view("<u4")
        .reshape(TOKENS, 2)
    )
    signatures = np.zeros((len(sets), TOKENS), np.uint32)
    for i, (multiplier, offset) in enumerate(permutations):
        signatures[non_empty, i] = np.minimum.reduceat(
            shingles * (multiplier | 1) + offset, starts
        )
    return signatures


def jaccard_adjacency(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return the adjacency matrix of sets with exact Jaccard similarity >= ``threshold``."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, n_columns, chunk_size):
        entries = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[entries], columns[entries] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )


def component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label connected components by lowest index. ``adjacency`` must be symmetric and reflexive."""
    labels = adjacency.argmax(axis=1)
    while True:
        new_labels = np.where(adjacency, labels[labels], len(labels)).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
