"""Estimate the accuracy of noisy labelers from their agreement, without ground-truth labels.

Each labeler votes 1 (positive), -1 (negative) or 0 (abstain). Spark counts the occurrences of each vote pattern. The
number of patterns depends on the labelers, not the data size, and fitting on the counts equals fitting on every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

FOR, ABSTAIN, AGAINST = 1, 0, -1

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 1000


def vote(is_positive: Column, is_negative: Column) -> Column:
    """Build a vote column from two conditions. Vote `AGAINST` if both are true and `ABSTAIN` if neither is."""
    return when(is_negative, AGAINST).when(is_positive, FOR).otherwise(ABSTAIN)


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class LabelModel:
    """Label model that assumes conditionally independent labelers given the true class (Dawid and Skene, 1979).

    `sensitivity` and `specificity` are each labeler's accuracy on positive and negative rows respectively, excluding
    abstentions. `prevalence` is the fraction of positive rows.
    """

    prevalence: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    def fitted(
        self, votes: np.ndarray, counts: np.ndarray, anchor: float
    ) -> LabelModel:
        """Fit a new model to distinct vote patterns and their counts using expectation-maximisation.

        The current model is both the starting point and a prior with weight `anchor` relative to the data. Without the
        prior, a single-class corpus would be split on incidental differences. Labelers are constrained to be no worse
        than chance.
        """
        frequencies = counts / max(counts.sum(), 1)
        voted_for = votes == FOR
        voted_against = votes == AGAINST
        voted = votes != ABSTAIN
        model, posterior = self, self.posterior(votes)
        for _ in range(_MAX_ITERATIONS):
            positive = frequencies * posterior
            negative = frequencies * (1 - posterior)
            sensitivity = (positive @ voted_for + anchor * self.sensitivity) / (
                positive @ voted + anchor
            )
            specificity = (negative @ voted_against + anchor * self.specificity) / (
                negative @ voted + anchor
            )
            prevalence = (positive.sum() + anchor * self.prevalence) / (
                frequencies.sum() + anchor
            )
            model = LabelModel(
                float(prevalence), sensitivity, np.maximum(specificity, 1 - sensitivity)
            )
            previous = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        prior, weights_for, weights_against = self._weights()
        return _sigmoid(
            prior + (votes == FOR) @ weights_for + (votes == AGAINST) @ weights_against
        )

    def log_odds(self, votes: Sequence[Column]) -> Column:
        """Build the posterior log-odds expression from the labelers' vote columns."""
        prior, weights_for, weights_against = self._weights()
        terms = (
            when(vote_col == FOR, w_for)
            .when(vote_col == AGAINST, w_against)
            .otherwise(0.0)
            for vote_col, w_for, w_against in zip(
                votes, weights_for.tolist(), weights_against.tolist(), strict=True
            )
        )
        return sum(terms, lit(prior))

    def _weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        return (
            float(np.log(self.prevalence / (1 - self.prevalence))),
            np.log(self.sensitivity / (1 - self.specificity)),
            np.log((1 - self.sensitivity) / self.specificity),
        )


def fit_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    ridge: float = 0.1,
) -> np.ndarray:
    """Fit a logistic regression on soft labels with `counts` as sample weights, and return its coefficients."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            counts @ (np.logaddexp(0, margins) - soft_labels * margins)
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + ridge * weights
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE**0.5:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
