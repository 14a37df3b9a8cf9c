"""Property tests for the array helpers and FM-index against pure Python implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwatch.llm.fm_index import FmIndex, suffix_array
from tillwatch.llm.words import (
    TokenizedTexts,
    merge_spans,
    concat_ranges,
    rolling_hashes,
)

FAST_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
TEXTS = st.lists(
    st.sampled_from([b"a", b"\0", b"a" * 7, b"a" * 31, b"\xc3\xa9", b" ", b"\n"])
)
SYMBOLS = st.lists(st.integers(1, 3) | st.just(300), max_size=150)


def assert_hashes_match_equality(values, hashes):
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@FAST_SETTINGS
@given(st.lists(TEXTS.map(b"".join), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = TokenizedTexts(texts)
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert_hashes_match_equality(b" ".join(texts).split(), words.hashes())


@FAST_SETTINGS
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=80))
def test_rolling_hashes_match_iff_windows_are_equal(words):
    hashes = TokenizedTexts([b" ".join(words)]).hashes()
    widths = (1, 2, 3, 4, 5, 13, 50)
    windows = [
        tuple(words[i : i + n]) for n in widths for i in range(len(words) - n + 1)
    ]
    assert_hashes_match_equality(
        windows, np.concatenate([rolling_hashes(hashes, n) for n in widths])
    )


@FAST_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(1, 12))))
def test_merged_spans_preserve_coverage_without_overlap(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged = merge_spans(starts, starts + lengths)
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    assert concat_ranges(*merged).tolist() == sorted(covered)
    assert (merged[0][1:] > merged[1][:-1]).all()


@FAST_SETTINGS
@given(SYMBOLS)
def test_suffix_array_is_in_lexicographic_order(symbols):
    terminated = [*symbols, 0]
    expected = sorted(range(len(terminated)), key=lambda start: terminated[start:])
    assert suffix_array(np.array(terminated)).tolist() == expected


@FAST_SETTINGS
@given(
    SYMBOLS,
    st.lists(st.integers(0, 4), min_size=8, max_size=8),
    st.sampled_from([1, 5, 64]),
)
def test_fm_index_locates_all_pattern_occurrences(symbols, query, sample_rate):
    index = FmIndex(np.array(symbols, int), sample_rate)
    starts, ends = np.triu_indices(len(query) + 1, 1)
    match_ranges = index.search(np.array(query), starts, ends)
    for start, end, low, high in zip(starts, ends, *match_ranges, strict=True):
        pattern = query[start:end]
        expected = [
            i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected
