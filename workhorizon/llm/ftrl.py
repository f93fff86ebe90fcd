"""Online logistic regression with FTRL-Proximal.

See McMahan et al., "Ad click prediction: a view from the trenches", 2013. Learning rates are
per-coordinate, so rare features still learn quickly after common ones have converged. A weight
stays exactly zero until its accumulated gradients exceed the L1 penalty.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Hyperparameters(NamedTuple):
    """The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.5
    beta: float = 0.1
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 4


class Example(NamedTuple):
    """A sparse training example: distinct feature indices (``slots``) and their ``values``."""

    slots: np.ndarray
    values: np.ndarray
    label: bool


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def fit(
    examples: Sequence[Example], lower_bounds: np.ndarray, hyperparams: Hyperparameters
) -> np.ndarray:
    """Train on the examples in order each epoch and return weights clipped to ``lower_bounds``."""
    alpha, beta, l1, l2, epochs = hyperparams
    adjusted_sums = np.zeros(len(lower_bounds))
    grad_norms = np.zeros(len(lower_bounds))

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        sums = adjusted_sums[indices]
        unbounded = (sums.clip(-l1, l1) - sums) / (
            (beta + grad_norms[indices]) / alpha + l2
        )
        return np.maximum(unbounded, lower_bounds[indices])

    for _ in range(epochs):
        for indices, values, label in examples:
            weights = compute_weights(indices)
            old_norms = grad_norms[indices]
            gradients = (sigmoid((weights * values).sum()) - label) * values
            grad_norms[indices] = new_norms = np.sqrt(
                old_norms * old_norms + gradients * gradients
            )
            adjusted_sums[indices] += (
                gradients - (new_norms - old_norms) / alpha * weights
            )
    return compute_weights(slice(None))
