"""Sparse multinomial logistic regression with temperature scaling for calibration.

Training uses FTRL-Proximal: McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

TEMPERATURES = np.geomspace(0.02, 20, 300)


class Example(NamedTuple):
    """A sparse feature vector and its class index. The indices in ``features`` must be unique."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum(g**2)))``. ``l1`` and ``l2`` are the elastic net
    penalties.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, examples: Sequence[Example], features: int, classes: int
    ) -> np.ndarray:
        """Fit a ``(features, classes)`` weight matrix. Weights suppressed by the L1 penalty are exactly zero."""
        z, n = np.zeros((2, features, classes), np.float32)
        for _ in range(self.epochs):
            for indices, values, label in examples:
                active_z, active_n = z[indices], n[indices]
                weights = self._leader(active_z, active_n)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                updated_n = active_n + gradient**2
                z[indices] = (
                    active_z
                    + gradient
                    - (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha * weights
                )
                n[indices] = updated_n
        return self._leader(z, n)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out examples, or 1 if there are none.

    Targets are Laplace-smoothed so that a sample with no errors does not make the model overconfident.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_examples + 1) / (
        num_examples + num_classes
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(TEMPERATURES, key=loss))
