"""Vectorized word tokenization and hashing over batches of UTF-8 encoded texts."""

import string
from collections.abc import Sequence

import numpy as np
import xxhash

_WHITESPACE_BYTES = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Byte translation tables for text normalization. Each maps its separators to a space.
NORMALIZE_WHITESPACE_TABLE = bytes.maketrans(
    _WHITESPACE_BYTES, b" " * len(_WHITESPACE_BYTES)
)
LOWERCASE_TABLE = NORMALIZE_WHITESPACE_TABLE.lower()
LOWERCASE_ALPHANUMERIC_TABLE = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
).lower()

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch.

    Text ``t`` covers word indices ``first[t]`` (inclusive) to ``first[t + 1]`` (exclusive).
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        translation_table: bytes = NORMALIZE_WHITESPACE_TABLE,
    ):
        self.texts = texts
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        is_word_byte = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def opens_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full ``width``-word window within their text."""
        return np.arange(width, len(self) + width) <= np.repeat(
            self.first[1:], self.counts
        )

    def total_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.first])

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lengths = self.ends - self.starts
        if prefix_bytes is not None:
            lengths = np.minimum(lengths, prefix_bytes)
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        hashes = lengths.astype(np.uint64) * _GOLDEN_RATIO
        remaining = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
            block = blocks[self.starts[remaining] + offset] & mask
            hashes[remaining] = splitmix64_mix(hashes[remaining] ^ block)
            remaining = np.flatnonzero(lengths > offset + 8)
        for word_index in remaining:
            start = self.starts[word_index]
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._data[start : start + lengths[word_index]]
            )
        return hashes

    def without(self, text_index: int, starts: np.ndarray, ends: np.ndarray) -> bytes:
        """Return the text at ``text_index`` with the given sorted, disjoint word spans removed.

        Each span's trailing separators are removed too. All other bytes are preserved.
        """
        text = self.texts[text_index]
        word_starts = self.starts[self.first[text_index] : self.first[text_index + 1]]
        offsets = np.append(word_starts - self._text_starts[text_index], len(text))
        retained_ranges = zip(
            [0, *offsets[ends]], [*offsets[starts], len(text)], strict=True
        )
        return b"".join(text[start:end] for start, end in retained_ranges)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``width`` values by repeatedly doubling the span covered."""
    windows = hashes + np.uint64(width + (seed << 32))
    span = 1
    while span < width:
        step = min(span, width - span)
        windows = splitmix64_mix(windows[:-step] * _GOLDEN_RATIO + windows[step:])
        span += step
    return windows


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first is always true."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integers of the given half-open ranges into one array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    after_gap = np.ones(len(starts), bool)
    after_gap[1:] = starts[1:] > ends[:-1]
    return starts[after_gap], ends[np.roll(after_gap, -1)]
