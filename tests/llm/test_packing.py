"""Round-trip tests for sequence packing against the tokenizer. All chat turns are synthetic."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import make_dataframe, collect_sorted_tuples
from tests.llm.corpus import generate_prose
from tillwatch.llm import __main__ as command_line
from tillwatch.llm.packing import (
    SequenceLimits,
    Piece,
    pack_sequences,
    pack_conversations,
    pack_documents,
)
from tillwatch.llm.tables import CONVERSATIONS, DOCUMENTS
from tillwatch.llm.tokens import Encoder, read_vocabulary

FRAGMENTS = [
    "'s",
    "'S",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "<|endoftext|>",
    "a",
    "12",
    "!",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary())


def validate_and_group_sequences(pieces, limits):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            p["length"] for p in sequences[piece["sequence_id"]]
        )
        assert (
            piece["length"]
            == len(piece["token_ids"]) // 4
            == len(piece["loss_mask"])
            > 0
        )
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        assert sum(piece["length"] for piece in sequence) <= limits.tokens
        assert sum(sum(piece["loss_mask"]) for piece in sequence) <= limits.loss_tokens
        assert len(sequence) <= limits.segments
    return list(sequences.values())


def count_packed_tokens(pieces):
    return Counter(
        (
            piece["example_id"],
            piece["example_tokens"],
            piece["start"] + i,
            token,
            has_loss,
        )
        for piece in pieces
        for i, (token, has_loss) in enumerate(
            zip(
                np.frombuffer(piece["token_ids"], "<u4").tolist(),
                piece["loss_mask"],
                strict=True,
            )
        )
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text() | st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
@example(["word \n  " * 4_000, "", "next  ", "one \u2003 two \u3000three \xa0four 旅"])
@example([" " * 40_000 + "a" * 40_000, "a <|endoftext|> b  <|endoftext|>"])
def test_encoder_matches_tokenizer_ids(encoder, ids_of, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


def test_encoder_falls_back_to_tokenizer_for_other_vocabulary_types():
    vocabulary = read_vocabulary(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    expected = (
        Tokenizer.from_str(vocabulary)
        .encode("Some  TEXT", add_special_tokens=False)
        .ids
    )
    assert Encoder(vocabulary).encode([b"Some  TEXT"])[0].tolist() == expected


@pytest.mark.parametrize("tables", ["data_dir", "odd_corpus"])
def test_every_token_is_packed_exactly_once(spark, request, ids_of, tables):
    docs = DOCUMENTS.read(spark, request.getfixturevalue(tables))
    pieces = pack_documents(docs).toArrow().to_pylist()
    encoded = [
        (doc_id, [*ids_of(text), 1])
        for doc_id, text in collect_sorted_tuples(docs, "doc_id", "text")
    ]
    expected = Counter(
        (n, len(ids), *token, 1) for n, ids in encoded for token in enumerate(ids)
    )
    assert count_packed_tokens(pieces) == expected
    assert len(pieces) == sum(-(-len(ids) // 2048) for _, ids in encoded)
    assert (
        len(validate_and_group_sequences(pieces, SequenceLimits()))
        <= 3 + 1.01 * expected.total() / 2048
    )


def test_conversation_packing_respects_limits_and_preserves_loss_masks(spark, ids_of):
    roles = ("user", "assistant")
    turns = [
        (n, t, roles[t % 2], generate_prose((n, t), n * t % 23))
        for n in range(60)
        for t in range(4)
    ]
    edge_cases = [
        (60, None, None, None),
        (60, 0, "assistant", ""),
        (None, 1, "assistant", "alone"),
    ]
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=100)
    turns_df = make_dataframe(
        spark, CONVERSATIONS, reversed(turns + edge_cases + turns[:9])
    )
    pieces = pack_conversations(turns_df, limits).toArrow().to_pylist()

    expected = defaultdict(list)
    for conv_id, _, role, text in turns + edge_cases:
        expected[conv_id] += [
            (token, role == "assistant") for token in [*ids_of(text), 1]
        ]
    assert count_packed_tokens(pieces) == Counter(
        (n, len(tokens), i, *token)
        for n, tokens in expected.items()
        for i, token in enumerate(tokens)
    )
    assert len(validate_and_group_sequences(pieces, limits)) < len(pieces)


@pytest.mark.usefixtures("as_if_huge")
def test_long_conversation_is_split_into_sections_without_losing_tokens(spark, ids_of):
    turns = [(1, turn, "user", generate_prose(turn, 5)) for turn in range(600)]
    pieces = pack_conversations(
        make_dataframe(spark, CONVERSATIONS, turns), section_bytes=5_000
    )
    sorted_pieces = collect_sorted_tuples(pieces, "section", "start", "token_ids")
    ids = np.frombuffer(b"".join(piece[-1] for piece in sorted_pieces), "<u4").tolist()
    assert sorted_pieces[-1][0] > 9
    assert ids == [token for *_, text in turns for token in (*ids_of(text), 1)]


def test_cli_packs_at_least_as_tightly_as_first_fit(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda cores: spark)
    command_line.main(
        ["packed_conversations", "--data", data_dir, "--output", f"{tmp_path}/out"]
    )
    pieces = spark.read.parquet(f"{tmp_path}/out").toArrow().to_pylist()
    first_fit_bins = []
    capacity = np.array([2048, 16, 1536])
    for demand in sorted(
        ((p["length"], 1, p["loss_tokens"]) for p in pieces), reverse=True
    ):
        if not any((remaining >= demand).all() for remaining in first_fit_bins):
            first_fit_bins.append(capacity.copy())
        remaining = next(
            remaining for remaining in first_fit_bins if (remaining >= demand).all()
        )
        remaining -= demand
    assert (
        0
        < len(validate_and_group_sequences(pieces, SequenceLimits(*capacity)))
        <= len(first_fit_bins)
    )


def test_pairs_pieces_with_complementary_loss_token_counts():
    answers = [Piece((n, 0), 50, 0, 50, 45, b"", b"") for n in range(30)]
    prompts = [Piece((n, 0), 50, 0, 50, 5, b"", b"") for n in range(30, 60)]
    sequences = pack_sequences(
        prompts + answers, SequenceLimits(tokens=100, segments=9, loss_tokens=50)
    )
    assert [[piece.loss_tokens for piece in sequence] for sequence in sequences] == [
        [45, 5]
    ] * 30


def test_packing_is_independent_of_row_order_within_partitions(spark, data_dir):
    docs = DOCUMENTS.read(spark, data_dir)
    assert collect_sorted_tuples(pack_documents(docs)) == collect_sorted_tuples(
        pack_documents(docs.sortWithinPartitions("text"))
    )
