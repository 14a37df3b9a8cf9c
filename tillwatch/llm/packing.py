"""Pack examples into training sequences using vector bin packing.

Each sequence is a bin with limits on tokens, segments and loss tokens (those included in the loss).
It is filled by the dot-product heuristic (Panigrahy et al., "Heuristics for vector bin packing",
2011): of the pending pieces that fit, pick the one whose demand best matches the free capacity.
Each task packs its own partition from a bounded pool, so tokens are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import (
    Columns,
    batch_rows,
    map_batches,
    iter_rows,
    to_utf8_bytes,
)
from tillwatch.llm.tokens import ID_TYPE, Encoder, read_vocabulary
from tillwatch.operators.running import running, running_sum
from tillwatch.operators.staging import stage

_PIECE_SCHEMA = (
    "example_id bigint, section bigint, start bigint, length bigint, example_tokens bigint, "
    "sequence_id bigint, offset bigint, loss_tokens bigint, token_ids binary, loss_mask binary"
)
_BYTES_PER_TURN = 64
_POOL_PIECES = 1024


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of an example's tokens, packed as one segment of a sequence."""

    example: tuple[int | None, int]
    example_tokens: int
    start: int
    length: int
    loss_tokens: int
    token_ids: bytes
    loss_mask: bytes


def pack_documents(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    vocabulary_file: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Pack each ``text``, followed by ``end_id``, as an example with loss on every token.

    Returns one row per piece: ``example_id`` (the ``doc_id``), ``start`` and ``length`` within the
    ``example_tokens``, ``sequence_id``, ``offset`` within that sequence (pieces are contiguous),
    ``loss_tokens``, ``token_ids`` (32-bit little-endian) and ``loss_mask`` (one byte per token).

    An example is split only if it exceeds a limit on its own, and no tokens are dropped. A null or
    empty text yields only ``end_id``. Every row is a separate example, including duplicates and
    rows with a null id. Empty input produces no pieces, and other columns are ignored.
    """
    document_part = F.struct(
        to_utf8_bytes("text").alias("text"), F.lit(True).alias("has_loss")
    )
    examples = docs.select("doc_id", F.lit(0), F.array(document_part))
    return _pack_examples(examples, limits, vocabulary_file, end_id).drop("section")


def pack_conversations(
    turns: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    vocabulary_file: str | None = None,
    end_id: int = 1,
    loss_role: str = "assistant",
    section_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack instruction data (conv_id, turn, role, text) in the same way as ``pack_documents``.

    Each conversation is an example: its turns in order, each followed by ``end_id``. Only
    ``loss_role`` turns contribute to the loss. Rows in a conversation are deduplicated and ordered
    by turn (nulls first), with ties broken by role and text. A turn with a null ``conv_id`` is a
    separate example. To fit in a task, a conversation is split every ``section_bytes`` into
    examples with increasing ``section`` numbers.
    """
    turn_struct = F.struct("turn", "role", to_utf8_bytes("text").alias("text")).alias(
        "turn"
    )
    rows = turns.select("conv_id", turn_struct)
    is_standalone = F.col("conv_id").isNull()
    running_totals = {"bytes": running_sum(F.length("turn.text") + _BYTES_PER_TURN)}
    with_totals = running(
        stage(rows.filter(~is_standalone).distinct()),
        ["conv_id"],
        ["turn"],
        running_totals,
    )
    section = F.floor(F.col("bytes") / section_bytes).alias("section")
    grouped_turns = with_totals.groupBy("conv_id", section).agg(
        F.collect_list("turn").alias("turns")
    )
    examples = grouped_turns.union(
        rows.filter(is_standalone).select("conv_id", F.lit(0), F.array("turn"))
    )
    parts = F.transform(
        F.sort_array("turns"),
        lambda turn: F.struct(
            turn["text"].alias("text"),
            turn["role"].eqNullSafe(loss_role).alias("has_loss"),
        ),
    )
    return _pack_examples(
        examples.select("conv_id", "section", parts), limits, vocabulary_file, end_id
    )


def pack_sequences(
    pieces: Iterable[Piece], limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Greedily pack pieces, yielding one sequence at a time. Each piece must fit ``limits``."""
    pieces = iter(pieces)
    capacity = np.array(astuple(limits), float)
    pool = list(islice(pieces, _POOL_PIECES))
    demands = np.array([_required_capacity(piece) for piece in pool], float).T.copy()
    n_pending = len(pool)
    while n_pending:
        free_capacity, sequence = capacity.copy(), []
        while (fits := (demands <= free_capacity[:, None]).all(axis=0)).any():
            best = np.argmax((free_capacity / capacity**2) @ demands * fits)
            sequence.append(pool[best])
            free_capacity -= demands[:, best]
            pool[best] = next(pieces, None)
            demands[:, best] = (
                _required_capacity(pool[best]) if pool[best] else capacity + 1
            )
            n_pending -= pool[best] is None
        yield sequence


def _required_capacity(piece: Piece) -> tuple[int, int, int]:
    return piece.length, 1, piece.loss_tokens


def _pack_examples(
    examples: DataFrame,
    limits: SequenceLimits,
    vocabulary_file: str | None,
    end_id: int,
) -> DataFrame:
    vocabulary = examples.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_file)
    )
    # Sort deterministically so that a retried task builds identical sequences.
    sorted_examples = examples.toDF("id", "section", "parts").sortWithinPartitions(
        "id", "section", "parts"
    )
    pack = partial(_pack_partition, vocabulary=vocabulary, limits=limits, end_id=end_id)
    return map_batches(sorted_examples, _PIECE_SCHEMA, pack)


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    limits: SequenceLimits,
    end_id: int,
) -> Iterator[Columns]:
    sequences = pack_sequences(
        _tokenize_into_pieces(batches, vocabulary, limits, end_id), limits
    )
    return batch_rows(
        _sequences_to_rows(sequences, first_id=TaskContext.get().partitionId() << 32)
    )


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    limits: SequenceLimits,
    end_id: int,
) -> Iterator[Piece]:
    encoder = None
    end_token = np.array([end_id], ID_TYPE)
    for batch in batches:
        encoder = encoder or Encoder(vocabulary.value)
        texts, loss_flags = (
            field.to_pylist() for field in batch["parts"].flatten().flatten()
        )
        parts = zip(encoder.encode(texts), loss_flags, strict=True)
        part_counts = batch["parts"].value_lengths().to_pylist()
        example_keys = iter_rows([batch.select(["id", "section"])])
        for example_key, n_parts in zip(example_keys, part_counts, strict=True):
            example_parts = list(islice(parts, n_parts))
            token_ids = np.concatenate(
                [ids for part, _ in example_parts for ids in (part, end_token)]
            )
            loss_mask = np.concatenate(
                [np.full(len(part) + 1, has_loss) for part, has_loss in example_parts]
            )
            yield from _split_example(example_key, token_ids, loss_mask, limits)


def _split_example(
    example_key: tuple,
    token_ids: np.ndarray,
    loss_mask: np.ndarray,
    limits: SequenceLimits,
) -> Iterator[Piece]:
    start = 0
    while start < len(token_ids):
        piece_mask = loss_mask[start : start + limits.tokens]
        if np.count_nonzero(piece_mask) > limits.loss_tokens:
            piece_mask = piece_mask[: np.flatnonzero(piece_mask)[limits.loss_tokens]]
        token_bytes = token_ids[start : start + len(piece_mask)].tobytes()
        loss_tokens = np.count_nonzero(piece_mask)
        yield Piece(
            example_key,
            len(token_ids),
            start,
            len(piece_mask),
            loss_tokens,
            token_bytes,
            piece_mask.tobytes(),
        )
        start += len(piece_mask)


def _sequences_to_rows(
    sequences: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for piece in sequence:
            source_fields = (
                *piece.example,
                piece.start,
                piece.length,
                piece.example_tokens,
            )
            yield *source_fields, sequence_id, offset, piece.loss_tokens, piece.token_ids, piece.loss_mask
            offset += piece.length
