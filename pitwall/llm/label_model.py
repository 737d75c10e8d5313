"""Estimate the accuracy of noisy labelers from their agreement alone (Dawid and Skene, 1979).

A labeler is a column that votes 1 or -1 on a row, or abstains with 0. The row counts per vote
pattern are sufficient statistics for expectation-maximisation. Spark computes them in one pass, the
iterations run on that small table on the driver, and the fitted model is a column expression.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit

# Limits the table collected to the driver to 3**12 vote patterns.
MAX_LABELERS = 12
# Prior probabilities of voting -1, 0 and 1 on a positive row.
_PRIOR_VOTE_PROBABILITIES = np.array([0.1, 0.4, 0.5])
# Prior strength as a pseudo-count: a fixed number of rows plus a fraction of all rows.
_ASSUMED_ROWS, _ASSUMED_SHARE = 2.0, 0.002


def vote(
    negative_condition: str = "false", positive_condition: str = "false"
) -> Column:
    """Build a labeler column from two SQL conditions. It abstains where neither holds."""
    return expr(
        f"CASE WHEN {negative_condition} THEN -1 WHEN {positive_condition} THEN 1 ELSE 0 END"
    )


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior, and each labeler's probabilities of voting -1, 0 and 1.

    In a labeler's ``chances`` matrix, row 0 is for the negative class and row 1 for the positive.
    """

    positive_share: float
    chances: Mapping[str, np.ndarray]

    @classmethod
    def fit(
        cls, df: DataFrame, labelers: Sequence[str], max_iterations: int = 500
    ) -> "LabelModel":
        """Fit the model on all rows. With empty input, each labeler keeps its prior."""
        if len(labelers) > MAX_LABELERS:
            raise ValueError(f"At most {MAX_LABELERS} labelers are supported")
        patterns = np.array(sorted(df.groupBy(*labelers).count().collect()), np.int64)
        patterns = patterns.reshape(-1, len(labelers) + 1)
        one_hot_votes = np.eye(3)[patterns[:, :-1] + 1]
        counts = patterns[:, -1]
        prior_weight = _ASSUMED_ROWS + _ASSUMED_SHARE * counts.sum()
        pseudo_counts = prior_weight * np.array(
            [_PRIOR_VOTE_PROBABILITIES[::-1], _PRIOR_VOTE_PROBABILITIES]
        )
        # Restrict each row to classes that received a vote, unless all labelers abstained. Without
        # this, on single-class data the unused class would fit unrelated variation between rows.
        has_negative, _, has_positive = one_hot_votes.any(axis=1).T
        class_mask = np.stack(
            [has_negative | ~has_positive, has_positive | ~has_negative], axis=1
        )

        posteriors = _weighted_majority_vote(one_hot_votes, counts)
        for _ in range(max_iterations):
            expected_counts = posteriors * counts[:, None]
            class_priors = _normalize(expected_counts.sum(axis=0) + prior_weight)
            vote_probs = _normalize(
                np.einsum("pc,plv->lcv", expected_counts, one_hot_votes) + pseudo_counts
            )
            likelihood = np.exp(
                np.einsum("plv,lcv->pc", one_hot_votes, np.log(vote_probs))
            )
            prev_posteriors = posteriors
            posteriors = _normalize(likelihood * class_priors * class_mask)
            if np.allclose(prev_posteriors, posteriors, rtol=0, atol=1e-9):
                break
        return cls(float(class_priors[1]), dict(zip(labelers, vote_probs)))

    def accuracy(self, labeler: str) -> float:
        """Return a labeler's estimated accuracy, excluding abstentions."""
        joint_probs = self.chances[labeler] * [
            [1 - self.positive_share],
            [self.positive_share],
        ]
        return float(
            (joint_probs[0, 0] + joint_probs[1, 2]) / joint_probs[:, [0, 2]].sum()
        )

    def posterior(self) -> Column:
        """Return the probability that a row is positive, given the votes in the labeler columns."""
        log_odds = lit(math.log(self.positive_share / (1 - self.positive_share)))
        for labeler, (negative_probs, positive_probs) in self.chances.items():
            log_odds += lit(np.log(positive_probs / negative_probs).tolist())[
                col(labeler) + 1
            ]
        return 1 / (1 + exp(-log_odds))


def _weighted_majority_vote(
    one_hot_votes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute a majority vote weighted by inverse frequency, as rare votes are more informative."""
    vote_counts = one_hot_votes.sum(axis=1)[:, [0, 2]] + 1e-9
    return _normalize(vote_counts / (counts @ vote_counts + 1))


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
