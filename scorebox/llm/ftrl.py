"""Sparse multinomial logistic regression by follow-the-regularised-leader, with temperature scaling.

The update is FTRL-Proximal with an elastic-net penalty, from McMahan et al., "Ad Click Prediction:
a View from the Trenches" (2013). The L1 term leaves most weights at exactly zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse example: its distinct feature indices and their values.
Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2
    seed: int = 0

    def fit(
        self,
        examples: Sequence[Example],
        labels: np.ndarray,
        n_features: int,
        n_classes: int,
    ) -> np.ndarray:
        """Fit `(n_features, n_classes)` weights over `epochs` passes in a seeded random order."""
        z, sq_grad_sums = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                active, values = examples[i]
                z_active = z.take(active, axis=0)
                sq_sum = sq_grad_sums.take(active, axis=0)
                weights = self._weights(z_active, sq_sum)
                errors = softmax(values @ weights)
                errors[labels[i]] -= 1
                gradient = np.outer(values, errors)
                new_sq_sum = sq_sum + gradient**2
                sigma = (np.sqrt(new_sq_sum) - np.sqrt(sq_sum)) / self.alpha
                z[active], sq_grad_sums[active] = (
                    z_active + gradient - sigma * weights,
                    new_sq_sum,
                )
        return self._weights(z, sq_grad_sums)

    def _weights(self, z: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert `logits` to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature with the lowest cross-entropy on held-out `logits`, or 1 if empty.

    The labels are Laplace-smoothed to avoid overconfidence on a perfectly classified sample.
    """
    n_samples, n_classes = logits.shape
    if not n_samples:
        return 1.0
    targets = (n_samples * np.eye(n_classes)[labels] + 1) / (n_samples + n_classes)

    def loss(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.05, 20, 241), key=loss))
