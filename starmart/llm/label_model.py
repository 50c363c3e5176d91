"""Weak supervision: learn from conflicting labelers without ground-truth labels.

All fitting uses counts of distinct vote patterns, which stay few regardless of corpus size. A vote is 1 or -1, or
0 if the labeler abstains.
"""

from dataclasses import dataclass

import numpy as np

# Prior estimates used before any spans are observed, and their weight as a pseudo-count of spans.
DEFAULT_RELIABILITY = 0.85
DEFAULT_PRIOR = 0.5
SMOOTHING_WEIGHT = 20.0
# Clipping bounds: labelers are assumed better than chance, and no span kind's prior may overwhelm the votes.
RELIABILITY_RANGE = (0.55, 0.99)
PRIOR_RANGE = (0.3, 0.5)


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain, and each span kind's prior probability of being PII."""

    reliabilities: np.ndarray
    priors: np.ndarray

    @property
    def log_odds(self) -> np.ndarray:
        """The model as linear log-odds weights: one per span kind, followed by one per labeler."""
        probabilities = np.concatenate([self.priors, self.reliabilities])
        return np.log(probabilities / (1 - probabilities))

    def posterior(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        return sigmoid(np.hstack([kinds, votes]) @ self.log_odds)


def estimate_reliabilities(
    kinds: np.ndarray,
    votes: np.ndarray,
    is_certain: np.ndarray,
    counts: np.ndarray,
    max_iter: int = 500,
) -> LabelModel:
    """Fit a label model by expectation-maximisation, assuming independent labeler errors (Dawid and Skene, 1979).

    Each row is a vote pattern: its one-hot encoded kind, its votes, whether it is known to be PII, and its count.
    """

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + SMOOTHING_WEIGHT * prior) / (trials + SMOOTHING_WEIGHT)

    model = LabelModel(
        np.full(votes.shape[1], DEFAULT_RELIABILITY),
        np.full(kinds.shape[1], DEFAULT_PRIOR),
    )
    for _ in range(max_iter):
        expected_positives = counts * np.where(
            is_certain, 1, model.posterior(kinds, votes)
        )
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        previous_model = model
        model = LabelModel(
            smooth_rate(
                expected_correct, counts @ (votes != 0), DEFAULT_RELIABILITY
            ).clip(*RELIABILITY_RANGE),
            smooth_rate(expected_positives @ kinds, counts @ kinds, DEFAULT_PRIOR).clip(
                *PRIOR_RANGE
            ),
        )
        if np.allclose(model.log_odds, previous_model.log_odds, rtol=0, atol=1e-7):
            break
    return model


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    initial_weights: np.ndarray,
    penalty: float,
    max_iter: int = 100,
) -> np.ndarray:
    """Fit logistic regression to soft labels by damped Newton steps, L2-regularized towards ``initial_weights``."""
    weights = initial_weights
    for _ in range(max_iter):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + penalty * (
            weights - initial_weights
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
