"""Per-document text statistics used by both rule-based and classifier-based quality scoring."""

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import Columns, annotate
from tillwatch.llm.words import (
    TokenizedTexts,
    merge_spans,
    is_run_start,
    splitmix64_mix,
    rolling_hashes,
)

STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of five that the text has more than once",
    "n_lines": "lines with a word",
    "n_sentence_lines": "lines that end in a full stop, a question or exclamation mark or a quote",
    "n_echo_words": "words that equal the word before",
    "n_top_word": "occurrences of the text's commonest word",
    "n_lettered_words": "words with a letter",
    "n_letters": "ASCII letters, and all code points beyond ASCII",
    "n_capitals": "ASCII capitals",
    "n_exclamations": "exclamation marks",
}

_REPEAT_WINDOW = 5
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”»。！？')
# Byte classes. Unlisted bytes are digits, other punctuation or control characters.
_BYTE_CLASSES = {
    "blank": string.whitespace.encode(),
    "symbol": b"#*$%&|<>",
    "exclamation": b"!",
    "capital": string.ascii_uppercase.encode(),
    "other_letter": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
}
_NO_LETTERS = bytes(range(128)).translate(
    None, (string.ascii_letters + string.whitespace).encode()
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace the ``STATISTICS`` columns, computed from ``text``. Null text gives zeros."""
    return annotate(
        docs, ", ".join(f"{name} bigint" for name in STATISTICS), _compute_statistics
    )


def statistic_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two statistics, treating a zero denominator as 1."""
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _compute_statistics(texts: list[bytes]) -> Columns:
    words = TokenizedTexts(texts)
    # Salt the hashes with the text index so that words do not match across texts.
    hashes = words.hashes() ^ splitmix64_mix(words.owners().view(np.uint64))
    histograms = np.stack(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    class_counts = {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    stats = {
        "n_words": words.counts,
        "word_chars": histograms.sum(axis=1)
        - class_counts["blank"]
        - class_counts["continuation"],
        "n_symbols": class_counts["symbol"],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words, hashes),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_sentence_lines": [
            sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines)
            for lines in lines_per_text
        ],
        "n_echo_words": words.total_per_text(~is_run_start(hashes)),
        "n_top_word": _top_word_count(words, hashes),
        "n_lettered_words": TokenizedTexts(
            [text.translate(None, _NO_LETTERS) for text in texts]
        ).counts,
        "n_letters": class_counts["capital"] + class_counts["other_letter"],
        "n_capitals": class_counts["capital"],
        "n_exclamations": class_counts["exclamation"],
    }
    return [stats[name] for name in STATISTICS]


def _count_repeated_words(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words.opens_window(_REPEAT_WINDOW))
    window_hashes = rolling_hashes(hashes, _REPEAT_WINDOW)[starts]
    order = np.argsort(window_hashes)
    is_first = is_run_start(window_hashes[order])
    repeated_starts = starts[order[~(is_first & np.roll(is_first, -1))]]
    starts, ends = merge_spans(repeated_starts, repeated_starts + _REPEAT_WINDOW)
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    coverage_deltas[starts], coverage_deltas[ends] = 1, -1
    return words.total_per_text(np.cumsum(coverage_deltas[:-1]))


def _top_word_count(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    starts = np.flatnonzero(is_run_start(hashes[order]))
    max_counts = np.zeros(len(words.texts), np.int64)
    np.maximum.at(
        max_counts, words.owners()[order[starts]], np.diff(starts, append=len(words))
    )
    return max_counts
