"""An FM-index over one shard's integer symbols, with vectorised phrase search.

See Ferragina and Manzini, "Opportunistic data structures with applications" (FOCS 2000).
"""

import numpy as np

from tillwatch.llm.words import is_run_start


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array. ``symbols`` must end with a zero sentinel and contain no other zero.

    Uses prefix doubling, re-sorting only the suffixes that are still tied on each pass.
    """
    last_index = len(symbols) - 1
    suffixes = np.arange(len(symbols))
    ranks = symbols.astype(np.int64)
    tied_indices = np.arange(len(symbols))
    prefix_length = 1
    while len(tied_indices):
        tied = suffixes[tied_indices]
        keys = ranks[tied] << 32 | ranks[np.minimum(tied + prefix_length, last_index)]
        sort_order = np.argsort(keys)
        tied = tied[sort_order]
        is_group_start = is_run_start(keys[sort_order])
        suffixes[tied_indices] = tied
        ranks[tied] = np.maximum.accumulate(tied_indices * is_group_start)
        tied_indices = tied_indices[~(is_group_start & np.roll(is_group_start, -1))]
        prefix_length *= 2
    return suffixes


class RankedBits:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & self._bit(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word = positions >> 6
        return self._before[word] + np.bitwise_count(
            self._words[word] & (self._bit(positions) - 1)
        )

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A wavelet tree for rank queries, stored as a wavelet matrix with one bit vector per level.

    Levels partition on the least significant bit first, so the leaves are in symbol order.
    Traversing the levels therefore maps a position to its rank plus the count of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(RankedBits(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF-mapping).

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            go_right = bits[positions] if symbols is None else symbols & (1 << level)
            ones_before = bits.rank(positions)
            positions = np.where(
                go_right, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """A Burrows-Wheeler index of positive symbols that samples every ``sample_rate`` positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(symbols)
        self._largest = symbols.max()
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range that matches each phrase ``symbols[start:end]``.

        Uses backward search, stopping early for any phrase whose range becomes empty.
        """
        unknown_before = np.append(
            0, np.cumsum((symbols < 1) | (symbols > self._largest))
        )
        bounds = np.zeros((2, len(starts)), np.int64)
        active = np.flatnonzero(
            (unknown_before[starts] == unknown_before[ends]) & (starts < ends)
        )
        bounds[1, active] = self._size
        n_matched = 0
        while len(active):
            n_matched += 1
            positions = ends[active] - n_matched
            bounds[:, active] = self._transform.sorted_rank(
                bounds[:, active], symbols[positions]
            )
            active = active[
                (bounds[0, active] < bounds[1, active]) & (positions > starts[active])
            ]
        return bounds[0], bounds[1]

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Resolve suffix array indices to text positions by LF-mapping back to a sampled suffix."""
        positions = np.zeros(len(suffixes), np.int64)
        active, steps = np.arange(len(suffixes)), 0
        while len(active):
            is_sampled = self._sampled[suffixes]
            samples = self._samples[self._sampled.rank(suffixes[is_sampled])]
            positions[active[is_sampled]] = samples + steps
            active = active[~is_sampled]
            suffixes = self._transform.sorted_rank(suffixes[~is_sampled])
            steps += 1
        return positions
