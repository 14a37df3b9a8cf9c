"""Hierarchical empirical Bayes quality scoring that combines text scores with site-level priors.

A classifier scores each text. The rate of high-quality texts then gets a beta prior per host,
centered on the corpus mean, and one per path, centered on its host. The prior strength at each level
is estimated from the between-group variance using the method of moments. Sites with few texts
shrink toward the corpus mean, while estimates for large sites are dominated by their own data.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.regression import fit_logistic
from tillwatch.llm.sampling import bias_correction, labelled_texts
from tillwatch.llm.text_stats import statistic_ratio, with_statistics
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.staging import stage

# Bounds on the prior strength, as an effective sample size in texts.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e9
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression on the text statistics."""

    weights: list[float]
    bias: float

    def logit(self) -> Column:
        """Return the log-odds that a text is high quality, computed from its statistics columns."""
        terms = (
            weight * value
            for weight, value in zip(self.weights, _feature_columns(), strict=True)
        )
        return sum(terms, F.lit(self.bias))


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000
) -> QualityClassifier:
    """Fit to ``labels`` (doc_id, quality) on a balanced sample of up to ``max_rows`` full texts.

    Null labels and labels whose document is missing or blank are ignored. If no training examples
    remain, the classifier predicts 0.5 for every text.
    """
    sample_df = with_statistics(labelled_texts(docs, labels, "quality", max_rows))
    columns = (
        "draw",
        "label",
        "weight",
        F.array(*_feature_columns()).alias("features"),
    )
    examples = (
        sample_df.filter(F.col("n_words") > 0)
        .select(*columns)
        .toArrow()
        .sort_by("draw")
    )
    if not len(examples):
        return QualityClassifier([0.0] * len(_feature_columns()), 0.0)

    features = np.stack(examples["features"].to_numpy())
    is_positive = examples["label"].to_numpy() == 1
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    *scaled_weights, bias = fit_logistic(
        np.c_[(features - mean) / std, np.ones(len(examples))], is_positive
    )
    weights = np.array(scaled_weights) / std
    bias += bias_correction(examples) - weights @ mean
    return QualityClassifier(weights.tolist(), float(bias))


def score_by_site(
    docs: DataFrame,
    classifier: QualityClassifier,
    host_col: Column | str,
    path_col: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path``, three probabilities, ``quality`` and ``kept`` per row.

    ``text_score`` is the classifier's probability. ``host_prior`` and ``path_prior`` are
    leave-one-out posterior rates of high-quality texts, so a text cannot inflate its own prior.
    ``quality`` combines the text score with the path prior, and ``kept`` is true when it is at
    least ``threshold``.

    Each text is read once, in full, and all rows count toward the statistics, including duplicates.
    A null host or path forms its own group. Null or blank texts get a score and quality of 0. Null
    IDs pass through, empty input returns no rows, and other columns are ignored.
    """
    input_df = docs.select("doc_id", host_col, path_col, "text").toDF(
        "doc_id", "host", "path", "text"
    )
    logit = F.when(F.col("n_words") > 0, classifier.logit()).otherwise(-math.inf)
    scored_df = with_statistics(input_df).select(
        "doc_id", "host", "path", logit.alias("logit")
    )
    scored_df = stage(scored_df).rows.withColumn("text_score", _sigmoid(F.col("logit")))

    text_score = F.col("text_score")
    path_stats = stage(
        scored_df.groupBy("host", "path").agg(
            F.count("*").alias("path_texts"), F.sum(text_score).alias("path_good")
        )
    ).rows
    host_stats = stage(
        path_stats.groupBy("host").agg(
            F.sum("path_texts").alias("host_texts"),
            F.sum("path_good").alias("host_good"),
        )
    )
    n_texts, score_sum = host_stats.rows.agg(
        F.sum("host_texts"), F.sum("host_good")
    ).first()
    corpus_mean = F.lit(((score_sum or 0) + 0.5) / ((n_texts or 0) + 1))
    host_strength = _prior_strength(host_stats.rows, "host", corpus_mean)
    site_stats = stage(lookup_join(path_stats, host_stats, ["host"]))
    path_strength = _prior_strength(
        site_stats.rows, "path", _posterior_mean("host", corpus_mean, host_strength)
    )

    quality = _sigmoid(
        F.col("logit") - _logit(corpus_mean) + _logit(F.col("path_prior"))
    )
    return (
        lookup_join(scored_df, site_stats, ["host", "path"])
        .withColumn(
            "host_prior",
            _posterior_mean("host", corpus_mean, host_strength, text_score),
        )
        .withColumn(
            "path_prior",
            _posterior_mean("path", F.col("host_prior"), path_strength, text_score),
        )
        .select(
            "doc_id",
            "host",
            "path",
            text_score,
            "host_prior",
            "path_prior",
            quality.alias("quality"),
        )
        .withColumn("kept", F.col("quality") >= threshold)
    )


def _feature_columns() -> list[Column]:
    ratios = [
        *(statistic_ratio(name, "n_words") for name in ("n_symbols", "n_exclamations")),
        *(
            statistic_ratio(name, "n_words")
            for name in ("n_repeat_words", "n_echo_words")
        ),
        *(
            statistic_ratio(name, "n_lines")
            for name in ("n_dup_lines", "n_sentence_lines")
        ),
        statistic_ratio("n_capitals", "n_letters"),
        statistic_ratio("n_letters", "word_chars"),
    ]
    log_lengths = [
        F.log1p("n_words"),
        F.log1p(statistic_ratio("word_chars", "n_words")),
    ]
    clipped_ratios = [F.least(ratio, F.lit(1.0)) for ratio in ratios]
    return [*log_lengths, *clipped_ratios, *map(F.sqrt, clipped_ratios)]


def _prior_strength(group_stats: DataFrame, level: str, prior_mean: Column) -> float:
    """Estimate a level's prior strength from the variance of its groups around ``prior_mean``.

    With intraclass correlation ``rho``, a group of ``n`` texts has an expected squared standardized
    deviation of ``1 + (n - 1) * rho``. The matching beta prior has strength ``1/rho - 1``.
    """
    n_texts = F.col(f"{level}_texts")
    score_sum = F.col(f"{level}_good")
    squared_deviation = (score_sum - n_texts * prior_mean) ** 2 / (
        n_texts * (prior_mean * (1 - prior_mean) + _EPSILON)
    )
    overdispersion, within_dof = group_stats.agg(
        F.sum(squared_deviation - 1), F.sum(n_texts - 1)
    ).first()
    if not within_dof or overdispersion <= 0:
        return _STRONGEST_PRIOR
    return min(max(within_dof / overdispersion - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _posterior_mean(
    level: str,
    prior_mean: Column,
    strength: float,
    excluded_score: Column | None = None,
) -> Column:
    """Return a group's posterior rate of high-quality texts, optionally leaving one score out."""
    n_texts = F.col(f"{level}_texts")
    score_sum = F.col(f"{level}_good")
    if excluded_score is not None:
        n_texts = n_texts - 1
        score_sum = score_sum - excluded_score
    return (score_sum + strength * prior_mean) / (n_texts + strength)


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _logit(probability: Column) -> Column:
    return F.log((probability + _EPSILON) / (1 - probability + _EPSILON))
