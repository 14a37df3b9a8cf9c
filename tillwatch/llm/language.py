"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended-spectrum presence kernel: the number of character n-grams, up to a maximum
length, that two texts share, normalised to 1 for identical texts (Ionescu, Popescu and Cahill,
EMNLP 2014). The Nystrom approximation restricts the solution to a few landmark texts, and a
one-vs-rest regression is fitted for each language.

Presence features saturate: in a long text, one quoted paragraph contributes nearly as many n-grams
as the rest. The kernel is therefore averaged over a text's passages, which weights each language by
its share of them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.batches import Columns, annotate
from tillwatch.llm.sampling import balanced_sample
from tillwatch.llm.words import distinct

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_HASH_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATRIX_CELLS = 1 << 21
_PASSAGE_CHARACTERS = 128
_SECTION_PASSAGES = 256

_Presence = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one weight per language and landmark n-gram hash slot.

    The weights are the landmarks' presence matrix times the dual coefficients. Multiplying a batch
    of presence vectors by them gives its kernel matrix times those coefficients in one product.
    """

    languages: list[str]
    longest_ngram: int
    slots: np.ndarray
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``lang_pred`` and ``score`` (0 to 1) columns.

        Predictions depend only on the full ``text``, so identical texts get identical results. A
        text that is null or has no letters gets ``und`` with score 0, as does every text if the
        model is empty. Ties between languages are broken alphabetically.
        """
        languages = np.array(self.languages or [UNDETERMINED])
        longest_ngram = self.longest_ngram
        # Safe to broadcast: at most 2 ** _HASH_BITS rows, regardless of corpus size.
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.slots, self.weights)
        )

        def classify(texts: list[bytes]) -> Columns:
            raw_scores = _project_texts(texts, longest_ngram, *model_broadcast.value)
            class_scores = np.clip((raw_scores + 1) / 2, 0, 1).astype(float)
            scores = class_scores.max(axis=1) / np.maximum(class_scores.sum(axis=1), 1)
            return languages[raw_scores.argmax(axis=1)], scores

        is_classifiable = F.col("text").rlike(_LETTER) & F.lit(bool(self.languages))
        return annotate(docs, "lang_pred string, score double", classify).withColumns(
            {
                "lang_pred": F.when(is_classifiable, F.col("lang_pred")).otherwise(
                    UNDETERMINED
                ),
                "score": F.when(is_classifiable, F.col("score")).otherwise(0.0),
            }
        )


def fit_language_model(
    examples: DataFrame,
    max_rows: int = 8_000,
    landmarks: int = 256,
    longest_ngram: int = 3,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``.

    Trains on at most ``max_rows`` untruncated texts, balanced by language. Rows with no language or
    no letters are ignored, and duplicate rows count once. The ``landmarks`` are split evenly across
    languages, so allow several per language.
    """
    sample = balanced_sample(
        examples.select("text", F.col("lang").alias("label")), max_rows
    )
    sample = sample.filter(F.col("text").rlike(_LETTER))
    landmark_ngrams = _select_landmarks(sample, landmarks, longest_ngram)
    if not landmark_ngrams:
        return LanguageModel(
            [], longest_ngram, np.zeros(0, np.uint32), np.zeros((0, 1))
        )
    slots = distinct(np.concatenate([text_slots for text_slots, _ in landmark_ngrams]))

    def build_landmark_matrix() -> np.ndarray:
        return np.concatenate(list(_presence_matrices(landmark_ngrams, slots))).T

    def compute_kernel_rows(texts: list[bytes]) -> Columns:
        return [
            list(_project_texts(texts, longest_ngram, slots, build_landmark_matrix()))
        ]

    rows = (
        annotate(sample, "kernel array<float>", compute_kernel_rows)
        .drop("text")
        .toArrow()
    )
    rows = rows.sort_by("draw")
    kernel = np.stack(rows["kernel"].to_numpy()).astype(float)
    languages, class_indices = np.unique(rows["label"].to_numpy(), return_inverse=True)
    targets = np.where(class_indices[:, None] == np.arange(len(languages)), 1.0, -1.0)

    basis = build_landmark_matrix()
    normal_matrix = kernel.T @ kernel + ridge * (
        basis.T @ basis + 1e-4 * np.eye(len(landmark_ngrams))
    )
    coefficients = np.linalg.solve(normal_matrix, kernel.T @ targets).astype(np.float32)
    return LanguageModel(languages.tolist(), longest_ngram, slots, basis @ coefficients)


def ngram_presence(text: bytes, longest_ngram: int) -> _Presence:
    """Return hash slots and weights for each passage's distinct n-grams up to ``longest_ngram``.

    Long texts are processed one section at a time and summed per slot to bound the result size.
    """
    padded = f" {text.decode(errors='replace').lower()} ".replace("\n", " ")
    n_passages = max(1, len(padded) // _PASSAGE_CHARACTERS)
    section_starts = range(0, n_passages, _SECTION_PASSAGES)
    sections = (
        _section_presence(padded, start, n_passages, longest_ngram)
        for start in section_starts
    )
    if len(section_starts) == 1:
        return next(sections)
    totals = sum(
        np.bincount(slots, weights, 1 << _HASH_BITS) for slots, weights in sections
    )
    return np.flatnonzero(totals), totals[totals > 0]


def _section_presence(
    text: str, first_passage: int, count: int, longest_ngram: int
) -> _Presence:
    """Return hash slots and weights for the n-grams that start in one section.

    The section begins at ``first_passage``; ``count`` is the number of passages in the whole text.
    """
    passage_bounds = (first_passage, min(first_passage + _SECTION_PASSAGES, count))
    start, end = (
        (passage * len(text) + count - 1) // count for passage in passage_bounds
    )
    code_points = np.frombuffer(
        text[start : end + longest_ngram - 1].encode("utf-32-le"), "<u4"
    )
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, longest_ngram):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER
        )

    passage_bits = (
        np.arange(start, end) * count // len(text) - first_passage << _HASH_BITS
    )
    keys = (
        passage_bits[: len(hashes)] | hashes[: end - start] >> 32 - _HASH_BITS
        for hashes in ngram_hashes
    )
    unique_keys = distinct(
        np.concatenate(list(keys), dtype=np.uint32, casting="unsafe")
    )
    passage_indices = unique_keys >> _HASH_BITS
    slots = unique_keys & (1 << _HASH_BITS) - 1
    return slots, (np.bincount(passage_indices) ** -0.5 / count)[passage_indices]


def _select_landmarks(
    sample: DataFrame, count: int, longest_ngram: int
) -> list[_Presence]:
    """Select ``count`` texts round-robin across languages and return their n-gram features.

    The texts themselves are never collected to the driver.
    """

    def extract_features(texts: list[bytes]) -> Columns:
        slots, weights = zip(
            *(ngram_presence(text, longest_ngram) for text in texts), strict=True
        )
        return [text_slots.astype(np.int32) for text_slots in slots], weights

    rank_in_label = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked = sample.select("label", "draw").withColumn("turn", rank_in_label)
    sample_keys = [
        row.draw for row in ranked.orderBy("turn", "label").limit(count).collect()
    ]
    selected = sample.filter(F.col("draw").isin(sample_keys))
    features = annotate(
        selected, "slots array<int>, weights array<double>", extract_features
    )
    rows = features.select("draw", "slots", "weights").toArrow().sort_by("draw")
    return list(zip(rows["slots"].to_numpy(), rows["weights"].to_numpy(), strict=True))


def _presence_matrices(
    ngram_sets: Sequence[_Presence], slots: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the normalised presence vectors over ``slots`` as matrices of bounded size."""
    slot_to_column = np.full(1 << _HASH_BITS, len(slots))
    slot_to_column[slots] = np.arange(len(slots))
    batch_size = max(1, _MATRIX_CELLS // (len(slots) + 1))
    for start in range(0, len(ngram_sets), batch_size):
        batch = ngram_sets[start : start + batch_size]
        matrix = np.zeros((len(batch), len(slots) + 1), np.float32)
        for row, (ngrams, weights) in zip(matrix, batch, strict=True):
            row[:] = np.bincount(slot_to_column[ngrams], weights, len(row))
        yield matrix[:, :-1]


def _project_texts(
    texts: Sequence[bytes],
    longest_ngram: int,
    slots: np.ndarray,
    projection: np.ndarray,
) -> np.ndarray:
    ngram_sets = [ngram_presence(text, longest_ngram) for text in texts]
    return np.concatenate(
        [matrix @ projection for matrix in _presence_matrices(ngram_sets, slots)]
    )
