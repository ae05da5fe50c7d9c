"""Estimate the accuracy of labelling rules from their agreement, without ground truth (Dawid and Skene, 1979)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1
# With three possible votes per rule, this limits the vote pattern table to about half a million rows.
MAX_RULES = 12

# Priors, and their weight as a pseudo-count of documents. Each rule detects one kind of defect, so it is expected
# to pass nearly all good documents but flag only some of the bad ones.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.995
_PRIOR_ACCURACY_ON_BAD = 0.35
_PRIOR_WEIGHT = 50
# Cap accuracy so that a rule with no observed errors cannot override all the others.
_MAX_ACCURACY = 0.999
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's per-class accuracy. Abstentions are treated as uninformative."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(_logit(self.good_share))
        for rule, weights in enumerate(self.evidence()):
            log_odds += (
                when(votes[rule] == GOOD, weights[GOOD])
                .when(votes[rule] == BAD, weights[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio (good versus bad) of each vote, per rule."""
        return [
            {
                GOOD: math.log(good_acc / (1 - bad_acc)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good_acc) / bad_acc),
            }
            for good_acc, bad_acc in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the model by expectation-maximisation (EM) on the ``votes`` column, which has one entry per rule.

    Rows with the same votes are equivalent, so Spark counts the vote patterns once and EM iterates on those counts.
    """
    if n_rules > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    pattern_counts = sorted(
        (tuple(votes), count)
        for votes, count in votes_df.groupBy("votes").count().collect()
    )
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        (_PRIOR_ACCURACY_ON_GOOD,) * n_rules,
        (_PRIOR_ACCURACY_ON_BAD,) * n_rules,
    )
    while True:
        prev_model = model
        model = _run_em_step(model, pattern_counts)
        if (
            math.dist(_flatten_parameters(prev_model), _flatten_parameters(model))
            < _TOLERANCE
        ):
            return model


def _run_em_step(
    model: LabelModel, pattern_counts: Sequence[tuple[tuple[int, ...], int]]
) -> LabelModel:
    """Run one EM iteration and return the updated model.

    Two constraints prevent label switching and keep an all-good corpus from being split into two classes: at least
    half of the documents are assumed to be good, and no vote may count as evidence for the opposite class.
    """
    evidence = model.evidence()
    good_counts, bad_counts = (
        [dict.fromkeys(weights, 0.0) for weights in evidence] for _ in range(2)
    )
    n_good = n_bad = 0.0
    for votes, count in pattern_counts:
        log_odds = _logit(model.good_share) + sum(
            weights[vote] for weights, vote in zip(evidence, votes)
        )
        expected_good = count / (1 + math.exp(-log_odds))
        n_good = n_good + expected_good
        n_bad = n_bad + count - expected_good
        for rule, vote in enumerate(votes):
            good_counts[rule][vote] += expected_good
            bad_counts[rule][vote] += count - expected_good
    good_accs = [
        min(_smoothed_rate(c[GOOD], c[BAD], _PRIOR_ACCURACY_ON_GOOD), _MAX_ACCURACY)
        for c in good_counts
    ]
    bad_accs = [
        _smoothed_rate(c[BAD], c[GOOD], _PRIOR_ACCURACY_ON_BAD) for c in bad_counts
    ]
    bad_accs = [
        max(bad_acc, 1 - good_acc) for bad_acc, good_acc in zip(bad_accs, good_accs)
    ]
    return LabelModel(
        max(0.5, _smoothed_rate(n_good, n_bad, _PRIOR_GOOD_SHARE)),
        tuple(good_accs),
        tuple(bad_accs),
    )


def _smoothed_rate(successes: float, failures: float, prior: float) -> float:
    return (successes + _PRIOR_WEIGHT * prior) / (successes + failures + _PRIOR_WEIGHT)


def _flatten_parameters(model: LabelModel) -> tuple[float, ...]:
    return model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
