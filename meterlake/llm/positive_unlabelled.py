"""Positive-unlabelled (PU) learning: fit a linear classifier without labelled negatives.

See Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterlake.llm.arrays import RaggedArray

TRAINING_STEPS = 400
LEARNING_RATE = 0.1

# Adam's beta1 and beta2: decay rates for the first and second moment estimates.
MOMENTUM, SMOOTHING = 0.9, 0.99

# Variance of the Gaussian prior on each weight (L2 regularisation).
WEIGHT_VARIANCE = 100.0


@dataclass(frozen=True)
class Examples:
    """Examples stored as the indices of their active sparse features plus a dense feature row."""

    present: RaggedArray
    dense: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute each example's weighted feature sum. Dense weights come last in ``weights``."""
        prefix_sums = np.concatenate([[0.0], np.cumsum(weights[self.present.values])])
        return (
            np.diff(prefix_sums[self.present.offsets])
            + self.dense @ weights[-self.dense.shape[1] :]
        )

    def gradient(self, margin_grads: np.ndarray, n_weights: int) -> np.ndarray:
        """Backpropagate the loss gradient from the margins to the weights."""
        repeated_grads = np.repeat(margin_grads, self.present.sizes)
        sparse_grads = np.bincount(
            self.present.values, repeated_grads, n_weights - self.dense.shape[1]
        )
        return np.concatenate([sparse_grads, margin_grads @ self.dense])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_weights(
    examples: Examples,
    is_positive: np.ndarray,
    prior: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative PU risk with sigmoid loss, using Adam with learning rate decay.

    ``prior`` is the fraction of positives among the unlabelled examples. The negative-class risk is
    therefore estimated as the risk on the unlabelled examples minus ``prior`` times the risk on the
    positives. An estimate below zero indicates overfitting, so that step performs gradient ascent
    on the estimate instead.
    """
    positive_coeffs = prior * is_positive / is_positive.sum()
    negative_coeffs = ~is_positive / (~is_positive).sum() - positive_coeffs
    weights = initial_weights.copy()
    first_moment, second_moment = np.zeros((2, len(weights)))
    for step in range(1, TRAINING_STEPS + 1):
        scores = sigmoid(examples.margins(weights))
        score_grads = (
            negative_coeffs - positive_coeffs
            if negative_coeffs @ scores >= 0
            else -negative_coeffs
        )
        gradient = examples.gradient(score_grads * scores * (1 - scores), len(weights))
        gradient += weights / (WEIGHT_VARIANCE * len(scores))
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SMOOTHING) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - SMOOTHING**step)) + 1e-12)
        )
        weights -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
    return weights
