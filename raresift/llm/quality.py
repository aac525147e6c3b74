"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule is a labelling function that votes good or bad on a document, or abstains.
Expectation-maximisation estimates each rule's accuracy on good and bad documents from the votes
alone. Documents are filtered on their posterior probability of being good, so a single unreliable
rule cannot veto a document.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.llm.logistic import sigmoid
from raresift.llm.text_stats import text_stats
from raresift.workspace import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

Rule = Callable[[Column], Column]

# Priors and their weight, as a pseudo-count of documents. Each rule detects one kind of
# low-quality text and misses the others, so its prior accuracy is lower on bad documents.
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_ACCURACY_GOOD = 0.99
_PRIOR_ACCURACY_BAD = 0.35
_PRIOR_WEIGHT = 10.0
_TOLERANCE = 1e-9
_MAX_STEPS = 1000


def ratio_rule(
    numerator: str,
    denominator: str,
    good_range: tuple[float, float],
    allowed_range: tuple[float, float],
) -> Rule:
    """Build a rule that votes on a ratio: good in ``good_range``, bad outside ``allowed_range``."""

    def vote(stats: Column) -> Column:
        ratio = F.try_divide(stats[numerator], stats[denominator])
        return F.when(ratio.between(*good_range), GOOD).when(
            ~ratio.between(*allowed_range), BAD
        )

    return vote


RULES: Mapping[str, Rule] = {
    "word_length": ratio_rule("word_chars", "n_words", (3, 7), (2, 10)),
    "symbols": ratio_rule("n_symbols", "n_words", (0, 0.03), (0, 0.1)),
    "letters": ratio_rule("n_letters", "word_chars", (0.9, 1), (0.8, 1)),
    "plain_words": ratio_rule("n_plain_words", "n_words", (0.9, 1), (0.75, 1)),
    "capitals": ratio_rule("n_capitals", "n_letters", (0, 0.15), (0, 0.4)),
    "exclamations": ratio_rule("n_exclamations", "n_words", (0, 0.05), (0, 0.25)),
    "function_words": ratio_rule("n_short_words", "n_words", (0.2, 0.5), (0.08, 0.8)),
    "echoes": ratio_rule("n_echoes", "n_words", (0, 0.05), (0, 0.2)),
    "repeated_lines": ratio_rule("n_dup_lines", "n_words", (0, 0.005), (0, 0.05)),
    "repeated_passages": ratio_rule("n_repeat_words", "n_words", (0, 0.1), (0, 0.3)),
}


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds and each rule's log-likelihood ratios for good and bad votes."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        prior, *weights = self.evidence()
        log_odds = F.lit(prior)
        for rule_index, (pos_weight, neg_weight) in enumerate(
            np.transpose(weights).tolist()
        ):
            vote = votes[rule_index]
            log_odds += (
                F.when(vote == GOOD, pos_weight)
                .when(vote == BAD, neg_weight)
                .otherwise(0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` column, without ground-truth labels.

    Spark counts the distinct vote patterns, at most ``3 ** n_rules`` regardless of corpus size.
    The EM iterations need only these counts, so they never rescan the documents.
    """
    patterns = votes_df.groupBy("votes").count().orderBy("votes").collect()
    votes = np.array([pattern["votes"] for pattern in patterns]).reshape(-1, n_rules)
    counts = np.array([pattern["count"] for pattern in patterns], float)
    is_pos, is_neg = votes == GOOD, votes == BAD

    def smoothed_rate(
        successes: np.ndarray, total: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_WEIGHT * prior) / (total + _PRIOR_WEIGHT)

    # Initialise by treating a document as good only if no rule votes against it.
    n_good = counts * ~is_neg.any(axis=1)
    for _ in range(_MAX_STEPS):
        n_bad = counts - n_good
        model = LabelModel(
            float(
                smoothed_rate(
                    n_good.sum(), n_good.sum() + n_bad.sum(), _PRIOR_GOOD_FRACTION
                )
            ),
            smoothed_rate(
                n_good @ is_pos, n_good @ (is_pos | is_neg), _PRIOR_ACCURACY_GOOD
            ),
            smoothed_rate(
                n_bad @ is_neg, n_bad @ (is_pos | is_neg), _PRIOR_ACCURACY_BAD
            ),
        )
        prior, pos_weights, neg_weights = model.evidence()
        prev_n_good = n_good
        n_good = counts * sigmoid(prior + is_pos @ pos_weights + is_neg @ neg_weights)
        if np.abs(n_good - prev_n_good).sum() <= _TOLERANCE * counts.sum():
            break
    return model


def assess_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``stats``, ``votes``, ``p_good``, ``base_failed`` and ``kept`` per row.

    A rule maps the :func:`text_stats` struct to a vote, or to null to abstain. A document fails
    outright if it has fewer than 20 words or more than 30% of them are in repeated windows, so
    null or empty text is never kept. Otherwise it is kept if ``p_good`` is at least ``threshold``.

    Each text is read once, in full. Null ids and duplicate rows are preserved and their votes
    count. Empty input gives empty output, and other columns are ignored.
    """
    stats = F.col("stats")
    votes = F.array(
        *(F.coalesce(rule(stats), F.lit(ABSTAIN)) for rule in rules.values())
    )
    stats_df = materialize(
        docs.select("doc_id", text_stats("text").alias("stats")), "text-stats"
    )
    votes_df = stats_df.withColumn("votes", votes)
    p_good = fit_label_model(votes_df, len(rules)).posterior(F.col("votes"))
    base_failed = (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )
    return votes_df.withColumns(
        {"p_good": p_good, "base_failed": base_failed}
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold))
