"""Quality filtering by weak supervision, with rule accuracies learned from unlabelled data.

Each rule is a labelling function that votes good, votes bad or abstains. Expectation-maximisation
on the vote pattern counts estimates each rule's accuracy on good and on bad texts (Dawid and Skene,
1979). Texts are scored by their posterior, so one weak negative vote does not filter a text out.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.regression import sigmoid
from tillwatch.llm.text_stats import statistic_ratio, with_statistics
from tillwatch.operators.staging import stage

GOOD, ABSTAIN, BAD = 1, 0, -1

# Caps the vote pattern table, which is collected to the driver for fitting, at 3 ** 12 rows.
_MAX_RULES = 12
# Pseudo-counts that smooth each rule towards a prior accuracy of 70%.
_PRIOR_VOTES, _PRIOR_ACCURACY = 2.0, 0.7
_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each rule's accuracy on good and on bad texts."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    @property
    def prior(self) -> float:
        """The log-odds that a text is good when every rule abstains."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def evidence(self) -> tuple[np.ndarray, np.ndarray]:
        """Each rule's log-likelihood ratios for a good vote and for a bad vote.

        A rule estimated to be worse than chance is ignored, never inverted.
        """
        good_weights = np.log(self.right_on_good / (1 - self.right_on_bad))
        bad_weights = np.log((1 - self.right_on_good) / self.right_on_bad)
        return np.maximum(good_weights, 0), np.minimum(bad_weights, 0)

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good, given its array of votes."""
        logit = F.lit(self.prior)
        for rule_index, (good_weight, bad_weight) in enumerate(
            zip(*self.evidence, strict=True)
        ):
            weight_by_vote = F.lit([float(bad_weight), 0.0, float(good_weight)])
            logit += weight_by_vote[votes[rule_index] + 1]
        return 1 / (1 + F.exp(-logit))


def vote(is_good: Column, is_bad: Column) -> Column:
    """Build a rule that votes ``BAD`` if ``is_bad``, else ``GOOD`` if ``is_good``, or abstains."""
    return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def standard_rules() -> dict[str, Column]:
    """Return the default rules over text statistics, for prose in any space-delimited language.

    Accuracies can only be learned from agreement between rules, so several rules cover each kind of
    low-quality text.
    """

    def threshold_vote(metric: Column, good_max: float, bad_above: float) -> Column:
        return vote(metric <= good_max, metric > bad_above)

    mean_word_length = statistic_ratio("word_chars", "n_words")
    return {
        "length": vote(F.col("n_words") >= 50, F.col("n_words") < 10),
        "word_length": vote(
            mean_word_length.between(4, 7), ~mean_word_length.between(3, 10)
        ),
        "letters": threshold_vote(
            1 - statistic_ratio("n_letters", "word_chars"), 0.1, 0.2
        ),
        "lettered_words": threshold_vote(
            1 - statistic_ratio("n_lettered_words", "n_words"), 0.1, 0.2
        ),
        "symbols": threshold_vote(statistic_ratio("n_symbols", "n_words"), 0.02, 0.1),
        "capitals": threshold_vote(
            statistic_ratio("n_capitals", "n_letters"), 0.15, 0.4
        ),
        "exclamations": threshold_vote(
            statistic_ratio("n_exclamations", "n_words"), 0.05, 0.25
        ),
        "duplicate_lines": threshold_vote(
            statistic_ratio("n_dup_lines", "n_lines"), 0.1, 0.35
        ),
        "repeated_phrases": threshold_vote(
            statistic_ratio("n_repeat_words", "n_words"), 0.1, 0.2
        ),
        "echoes": threshold_vote(statistic_ratio("n_echo_words", "n_words"), 0.05, 0.2),
        "commonest_word": threshold_vote(
            statistic_ratio("n_top_word", "n_words"), 0.15, 0.3
        ),
        "sentences": threshold_vote(
            1 - statistic_ratio("n_sentence_lines", "n_lines"), 0.1, 0.5
        ),
    }


def score_by_rules(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the text statistics, ``votes``, ``quality`` and ``kept`` for each row.

    ``quality`` is the posterior under a model fitted to the votes on all rows, and ``kept`` is true
    when it is at least ``threshold``. Each text is read once, in full. Null or blank texts get
    quality 0 and are excluded from the fit. Duplicate rows each count and get the same result, null
    ids are preserved, empty input produces no rows, and other columns are ignored.
    """
    rules = standard_rules() if rules is None else rules
    if not 1 <= len(rules) <= _MAX_RULES:
        raise ValueError(f"there must be between 1 and {_MAX_RULES} rules")
    doc_stats = stage(with_statistics(docs.select("doc_id", "text")).drop("text")).rows
    with_votes = doc_stats.withColumn("votes", F.array(*rules.values()))
    has_words = F.col("n_words") > 0

    pattern_counts = sorted(
        with_votes.filter(has_words).groupBy("votes").count().collect()
    )
    votes = np.array([row.votes for row in pattern_counts]).reshape(-1, len(rules))
    model = fit_label_model(votes, np.array([row["count"] for row in pattern_counts]))
    quality = F.when(has_words, model.posterior(F.col("votes"))).otherwise(0.0)
    return with_votes.withColumn("quality", quality).withColumn(
        "kept", F.col("quality") >= threshold
    )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model by EM to ``votes`` (one pattern per row), weighted by ``counts``."""
    is_good_vote = votes == GOOD
    is_bad_vote = votes == BAD

    def estimate_accuracy(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        total_votes = weights @ (is_good_vote | is_bad_vote) + _PRIOR_VOTES
        return (weights @ is_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / total_votes

    # Initialise with hard labels: a text is good unless any rule votes bad.
    p_good = np.where(is_bad_vote.any(axis=1), 0.0, 1.0)
    for _ in range(_MAX_STEPS):
        model = LabelModel(
            (counts @ p_good + 1) / (counts.sum() + 2),
            estimate_accuracy(counts * p_good, is_good_vote),
            estimate_accuracy(counts * (1 - p_good), is_bad_vote),
        )
        good_weights, bad_weights = model.evidence
        prev_p_good = p_good
        p_good = sigmoid(
            model.prior + is_good_vote @ good_weights + is_bad_vote @ bad_weights
        )
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model
