"""Fast tokenization of large corpora using a ``tokenizers`` vocabulary file."""

import json
import os
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tillwatch.llm.words import concat_ranges

ID_TYPE = np.dtype("<u4")

_DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
# The byte-level BPE pre-tokenization pattern, and the bytes that vocabulary files store unescaped.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_ASCII = bytes(range(128))
# UTF-8 lead bytes that never start whitespace. The pre-tokenizer always splits before a space
# followed by one of them, so a segment between two such splits has the same ids in any context.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_LONG_SEGMENT_BYTES = 4096


def read_vocabulary(path: str | None = None) -> str:
    """Read a vocabulary file, defaulting to the byte-level BPE file in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY_FILE)
    ).read_text("utf-8")


class Encoder:
    """Batch encoder that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    For plain byte-level BPE, texts are split at word boundaries, each distinct segment is encoded
    once, and ``tiktoken`` applies the merges. Together these give a speedup of more than 10x.
    Inputs on which the two libraries could disagree fall back to ``tokenizers``: added tokens,
    letters from recent Unicode versions, and very long segments without a space.
    """

    def __init__(self, vocabulary: str):
        self._vocabulary = vocabulary
        spec = json.loads(vocabulary)
        self._added = [token["content"].encode() for token in spec["added_tokens"]]
        self._is_recent = cache(_is_unicode_version_dependent)
        self._fast = None
        if _is_plain_byte_level(spec):
            ranks = _byte_ranks(spec)
            self._fast = tiktoken.Encoding(
                "vocabulary",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.bincount(
                list(ranks.values()), list(map(len, ranks))
            ).astype(int)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text, without truncation."""
        if self._fast is None:
            return [self._encode_exactly(text) for text in texts]
        segments, text_offsets = _split_segments(
            [text.decode(errors="replace").encode() for text in texts]
        )
        dict_encoded = segments.dictionary_encode()
        ids, starts, ends = self._encode_segments(dict_encoded.dictionary)
        indices_per_text = np.split(dict_encoded.indices.to_numpy(), text_offsets[1:])[
            :-1
        ]
        return [
            ids[concat_ranges(starts[indices], ends[indices])]
            for indices in indices_per_text
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_exactly(self, text: bytes) -> np.ndarray:
        encoded = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoded.ids, ID_TYPE)

    def _encode_segments(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat token ids and each segment's start and end. Plain words are batched in one call."""
        sizes = pc.binary_length(segments).to_numpy()
        is_word = pc.match_substring_regex(segments, r"\A [!-~\xC3-\xDF][\x00-\xDF]*\z")
        for token in self._added:
            is_word = pc.and_not(is_word, pc.match_substring(segments, token))
        is_word = is_word.to_numpy(zero_copy_only=False) & (
            sizes <= _LONG_SEGMENT_BYTES
        )

        word_ids = self._encode_quickly(
            b"".join(segments.filter(is_word).to_numpy(False))
        )
        word_ends = np.searchsorted(
            np.cumsum(self._token_bytes[word_ids]), np.cumsum(sizes[is_word])
        )
        other_ids = [
            self._encode_alone(segment)
            for segment in segments.filter(~is_word).to_pylist()
        ]
        other_ends = len(word_ids) + np.cumsum(list(map(len, other_ids)), dtype=int)
        offsets = np.concatenate([[0], word_ends + 1, other_ends])
        positions = np.where(
            is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word)
        )
        return (
            np.concatenate([word_ids, *other_ids]),
            offsets[positions - 1],
            offsets[positions],
        )

    def _encode_alone(self, text: bytes) -> np.ndarray:
        needs_fallback = (
            len(text) > _LONG_SEGMENT_BYTES
            or any(token in text for token in self._added)
            or any(map(self._is_recent, set(text.translate(None, _ASCII).decode())))
        )
        return (
            self._encode_exactly(text) if needs_fallback else self._encode_quickly(text)
        )

    def _encode_quickly(self, text: bytes) -> np.ndarray:
        return self._fast.encode_to_numpy(text.decode(), disallowed_special=())


def _split_segments(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries; return the segments and each text's first segment index."""
    joined = b"".join(texts)
    text_starts = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(joined, np.uint8)
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[text_starts] = True
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[
        spaces[_IS_WORD_START_BYTE[data[spaces + 1]] & ~is_boundary[spaces + 1]]
    ] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return segments, np.searchsorted(offsets, text_starts)


def _is_unicode_version_dependent(character: str) -> bool:
    """Return whether the character's regex class may depend on the engine's Unicode version."""
    was_unassigned = unicodedata.ucd_3_2_0.category(character) == "Cn"
    return was_unassigned and unicodedata.category(character).startswith(
        ("L", "N", "Cn")
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in spec["added_tokens"]
        )
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _byte_ranks(spec: dict) -> dict[bytes, int]:
    escaped_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    unescape_table = dict(enumerate(escaped_bytes, start=256))
    added_tokens = {token["content"] for token in spec["added_tokens"]}
    return {
        token.translate(unescape_table).encode("latin-1"): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in added_tokens
    }
