"""Weak supervision: train a classifier from labeler votes, without ground truth (Dawid and Skene 1979).

Fitting the label model and the classifier requires only a count for each combination of votes and features.
The counts cover the whole corpus, but the number of combinations depends only on the labelers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

# Priors: a labeler's firing rate on the class it votes for and on the other class, and the fraction of
# candidates that are personal data. PRIOR_CANDIDATES is the prior strength, as a pseudo-count.
PRIOR_HIT_RATE = 0.5
PRIOR_ERROR_RATE = 0.02
PRIOR_SHARE = 0.2
PRIOR_CANDIDATES = 50

_MAX_ITERATIONS, _TOLERANCE = 2000, 1e-7
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class LabelModel:
    """The fraction of positive spans (``share``), and each labeler's firing rate on positive and negative spans."""

    share: float
    on_true: np.ndarray
    on_false: np.ndarray

    @classmethod
    def prior(
        cls,
        votes_negative: Sequence[bool],
        error_rates: Sequence[float] | float = PRIOR_ERROR_RATE,
    ) -> LabelModel:
        hit_rate = PRIOR_HIT_RATE
        return cls(
            PRIOR_SHARE,
            np.where(votes_negative, error_rates, hit_rate),
            np.where(votes_negative, hit_rate, error_rates),
        )

    def joint(self, votes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the joint probability of each row of votes with the positive class and with the negative class."""
        pos_likelihood, neg_likelihood = (
            np.where(votes, rates, 1 - rates).prod(axis=1)
            for rates in (self.on_true, self.on_false)
        )
        return self.share * pos_likelihood, (1 - self.share) * neg_likelihood

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        pos_joint, neg_joint = self.joint(votes)
        return pos_joint / (pos_joint + neg_joint)


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    prior: LabelModel,
    trusted: Sequence[bool] | bool = False,
) -> LabelModel:
    """Fit a label model by expectation-maximisation from ``prior``, assuming conditionally independent labelers.

    The prior identifies the two classes. It also fixes each labeler's polarity: none may fire more often on the
    class it votes against. A ``trusted`` labeler's precision cannot drop below its prior value. When negatives
    vastly outnumber positives, its rare uncorroborated votes would otherwise be treated as noise.
    """
    model = prior
    votes_negative = prior.on_true < prior.on_false
    prior_odds = prior.share * prior.on_true / ((1 - prior.share) * prior.on_false)

    def estimate_rates(weights: np.ndarray, prior_rates: np.ndarray) -> np.ndarray:
        # Small prior rates need a larger pseudo-count: a rate of 1/1000 implies 1000 observed candidates.
        pseudo_counts = np.maximum(PRIOR_CANDIDATES, 1 / prior_rates)
        return (weights @ votes + pseudo_counts * prior_rates) / (
            weights.sum() + pseudo_counts
        )

    for _ in range(_MAX_ITERATIONS):
        posterior = model.posterior(votes)
        pos_counts = counts * posterior
        neg_counts = counts * (1 - posterior)
        pos_rates = estimate_rates(pos_counts, prior.on_true)
        neg_rates = estimate_rates(neg_counts, prior.on_false)
        prevalence = (pos_counts.sum() + PRIOR_CANDIDATES * prior.share) / (
            counts.sum() + PRIOR_CANDIDATES
        )
        neg_rates = np.where(
            trusted,
            np.minimum(
                neg_rates, prevalence * pos_rates / ((1 - prevalence) * prior_odds)
            ),
            neg_rates,
        )
        is_inverted = (pos_rates < neg_rates) != votes_negative
        pooled_rates = prevalence * pos_rates + (1 - prevalence) * neg_rates
        model = LabelModel(
            prevalence,
            np.where(is_inverted, pooled_rates, pos_rates),
            np.where(is_inverted, pooled_rates, neg_rates),
        )
        if np.abs(model.posterior(votes) - posterior).max(initial=0) < _TOLERANCE:
            break
    return model


def train_classifier(
    model: LabelModel, features: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to the label model's probabilities and return its weights, intercept last.

    ``features`` holds the votes followed by any extra features. Every combination of votes also gets a small
    pseudo-count, so that the classifier agrees with the label model on combinations absent from the corpus.
    """
    n_labelers = len(model.on_true)
    all_combinations = np.array(list(product((0, 1), repeat=features.shape[1])))
    features = np.vstack([features, all_combinations])
    counts = np.append(
        counts, np.full(len(all_combinations), PRIOR_CANDIDATES / len(all_combinations))
    )
    design = np.column_stack([features, np.ones(len(features))])
    targets = model.posterior(features[:, :n_labelers])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = design.T @ (
            design * (counts * probs * (1 - probs))[:, None]
        ) + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (counts * (probs - targets)) + _L2_PENALTY * weights
        )
        while loss(weights - step) > loss(weights) and np.abs(step).max() > _TOLERANCE:
            step /= 2
        weights -= step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights
