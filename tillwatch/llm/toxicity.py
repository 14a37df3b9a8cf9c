"""A toxicity classifier regularised against identity-term bias.

The model is a sparse logistic regression on words and word stems. Each contributes two inputs:
presence, for explicit insults, and density, for words that are harmless when rare. Weights are
non-negative, so benign words cannot offset toxic ones.

Every labelled sentence with an identity term is paired with copies that name another group, and the
squared logit difference is added to the loss (counterfactual logit pairing; Garg et al., 2019).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import (
    Columns,
    annotate,
    chunk_slices,
    batch_rows,
    map_batches,
    to_utf8_bytes,
)
from tillwatch.llm.regression import SparseRows, fit_paired_logistic, sigmoid
from tillwatch.llm.sampling import bias_correction, labelled_texts
from tillwatch.llm.words import LOWERCASE_ALPHANUMERIC_TABLE, TokenizedTexts, distinct

# Terms for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "straight"),
    ("black", "white", "asian", "hispanic", "arab", "indigenous"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("african", "american", "chinese", "european", "indian", "mexican"),
    ("immigrants", "refugees", "citizens"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

_STEM_BYTES = (None, 4, 6)
# Density saturates at one occurrence per _DENSE_WORDS words. Padding smooths it for short texts.
_DENSE_WORDS, _PADDING_WORDS = 100, 25
# Presence is scaled down so that it takes more labelled texts to get a non-zero weight.
_PRESENCE = 0.5
_SPARSE_ROW_SCHEMA = "columns array<int>, values array<double>"
_SENTENCE_END = re.compile(rb"[.!?\n]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the selected words and stems, their density and presence weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

        Existing columns with these names are replaced. The score depends only on the full ``text``,
        so identical texts score the same. Null or empty text is scored on the bias alone.
        """

        def classify(texts: list[bytes]) -> Columns:
            rows, columns, values = _build_feature_matrix(texts, self.features)
            weighted_sums = np.bincount(
                rows, values * self.weights.ravel()[columns], len(texts)
            )
            scores = sigmoid(self.bias + weighted_sums)
            return scores, (scores >= threshold).astype(np.int32)

        return annotate(docs, "score double, predicted int", classify)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_features: int = 2_048,
    l1_penalty: float = 0.2,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model to ``labels`` (doc_id, toxic) on at most ``max_rows`` class-balanced full texts.

    Candidate features are the ``max_features`` words and stems most associated with toxic texts.
    ``l1_penalty`` controls sparsity, and ``fairness`` weights each pair's squared logit difference.
    Null labels and labels without a document are ignored. With no labels, every text scores low.
    """
    sample = labelled_texts(docs, labels, "toxic", max_rows)
    features = _candidate_features(sample, max_features)

    def to_sparse_rows(texts: list[bytes]) -> Columns:
        rows, *entries = _build_feature_matrix(texts, features)
        return [
            np.split(array, np.searchsorted(rows, np.arange(1, len(texts))))
            for array in entries
        ]

    examples = (
        annotate(sample, _SPARSE_ROW_SCHEMA, to_sparse_rows)
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    deltas = _counterfactual_changes(sample, features, identity_terms)
    coefficients, bias = fit_paired_logistic(
        SparseRows.of(examples, 2 * len(features)),
        examples["label"].to_numpy(),
        SparseRows.of(deltas, 2 * len(features)),
        fairness * deltas["weight"].to_numpy(),
        l1_penalty,
    )
    weights = coefficients.reshape(-1, 2)
    is_nonzero = weights.any(axis=1)
    return ToxicityModel(
        features[is_nonzero], weights[is_nonzero], bias + bias_correction(examples)
    )


def _feature_hashes(words: TokenizedTexts) -> np.ndarray:
    """Return one row of hashes for whole words and one for each stem length."""
    return np.stack([words.hashes(size) + np.uint64(size or 0) for size in _STEM_BYTES])


def _build_feature_matrix(
    texts: Sequence[bytes], features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build the sparse feature matrix in COO format (rows, columns, values), sorted by row."""
    words = TokenizedTexts(texts, LOWERCASE_ALPHANUMERIC_TABLE)
    feature_indices = (
        pc.index_in(_feature_hashes(words).ravel(), pa.array(features))
        .fill_null(-1)
        .to_numpy()
    )
    matches = np.flatnonzero(feature_indices >= 0)
    text_indices = words.owners()[matches % max(len(words), 1)]
    pairs, counts = np.unique(
        text_indices << 32 | feature_indices[matches], return_counts=True
    )
    rows = pairs >> 32
    density_columns = 2 * pairs.astype(np.int32)
    density = np.minimum(
        1, counts * _DENSE_WORDS / (words.counts[rows] + _PADDING_WORDS)
    )
    return (
        np.repeat(rows, 2),
        np.column_stack([density_columns, density_columns + 1]).ravel(),
        np.column_stack([density, np.full(len(rows), _PRESENCE)]).ravel(),
    )


def _candidate_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the top features by z-score among those that at least double the odds of toxicity.

    This excludes common words, which would account for most entries of the training matrix.
    """

    def extract_features(texts: list[bytes]) -> Columns:
        words = TokenizedTexts(texts, LOWERCASE_ALPHANUMERIC_TABLE)
        hashes_per_text = np.split(
            _feature_hashes(words).view(np.int64), words.first[1:-1], axis=1
        )
        return [[distinct(hashes.ravel()) for hashes in hashes_per_text]]

    base_rate = sample.agg(F.avg("label")).first()[0] or 0.0
    toxic_count = F.col("toxic")
    text_count = F.col("texts")
    doubles_odds = (
        toxic_count * (1 - base_rate) >= 2 * (text_count - toxic_count) * base_rate
    )
    top_features = (
        annotate(sample, "features array<bigint>", extract_features)
        .select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
        .filter(doubles_odds & (toxic_count > 1))
        .orderBy(
            F.desc((toxic_count - base_rate * text_count) / F.sqrt(text_count)),
            "feature",
        )
        .limit(max_features)
    )
    return np.array([row.feature for row in top_features.collect()], np.int64).view(
        np.uint64
    )


def _counterfactual_changes(
    sample: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> pa.Table:
    """Return the distinct feature deltas from identity-term swaps, each with its total weight.

    A swap affects only the features of two terms, so the result does not grow with the sample.
    """
    swaps = {
        term.lower().encode(): [
            other.lower().encode() for other in terms if other != term
        ]
        for terms in identity_terms
        for term in terms
    }
    deltas = map_batches(
        sample.select(to_utf8_bytes("text").alias("text")),
        f"{_SPARSE_ROW_SCHEMA}, weight double",
        partial(_swap_identity_terms, features=features, swaps=swaps),
    )
    return (
        deltas.groupBy("columns", "values")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )


def _swap_identity_terms(
    batches: Iterator[pa.RecordBatch],
    features: np.ndarray,
    swaps: dict[bytes, list[bytes]],
) -> Iterator[Columns]:
    def iter_deltas(words: list[bytes], term: bytes) -> Iterator[tuple]:
        variant_terms = [term, *swaps[term]]
        variants = [
            b" ".join(new if word == term else word for word in words)
            for new in variant_terms
        ]
        rows, columns, values = _build_feature_matrix(variants, features)
        matrix = np.zeros((len(variants), 2 * len(features)))
        matrix[rows, columns] = values
        for delta in (matrix[1:] - matrix[0]).round(2):
            changed_columns = np.flatnonzero(delta)
            yield changed_columns.tolist(), delta[changed_columns].tolist(), 1 / len(
                swaps[term]
            )

    return batch_rows(
        delta
        for words in _sentences_with_terms(batches, list(swaps))
        for term in swaps.keys() & set(words)
        for delta in iter_deltas(words, term)
    )


def _sentences_with_terms(
    batches: Iterator[pa.RecordBatch], terms: list[bytes]
) -> Iterator[list[bytes]]:
    """For each text containing any of ``terms``, yield every sentence as lowercase words."""
    term_hashes = pa.array(TokenizedTexts(terms, LOWERCASE_ALPHANUMERIC_TABLE).hashes())
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            words = TokenizedTexts(
                batch["text"][chunk].to_pylist(), LOWERCASE_ALPHANUMERIC_TABLE
            )
            for row in distinct(
                words.owners()[np.flatnonzero(pc.is_in(words.hashes(), term_hashes))]
            ):
                for sentence in _SENTENCE_END.split(words.texts[row]):
                    yield sentence.translate(LOWERCASE_ALPHANUMERIC_TABLE).split()
