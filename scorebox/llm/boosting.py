"""Gradient-boosted decision trees for binary classification, with Platt scaling for calibration.

The trees are oblivious: all nodes on a level share the same split, so a row's comparison results
form the bits of its leaf index. They are fitted using histogram-based Newton steps.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble with a split `feature` and `threshold` per tree level, and `leaves` per tree."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.4,
        l2: float = 1.0,
    ) -> "BoostedTrees":
        """Fit each tree to the residuals of the previous trees, minimizing logistic loss."""
        quantiles = np.linspace(0, 1, _BINS - 1)
        bin_edges = [
            np.quantile(np.unique(column), quantiles, method="lower")
            for column in features.T
        ]
        bins = np.stack(
            [edges.searchsorted(column) for edges, column in zip(bin_edges, features.T)]
        )
        model = cls(
            np.zeros((trees, depth), int),
            np.zeros((trees, depth)),
            np.zeros((trees, 2**depth)),
        )
        margins = np.zeros(len(features))
        for tree in range(trees):
            probs = sigmoid(margins)
            derivatives = (labels - probs, probs * (1 - probs))
            leaf_ids = np.zeros(len(features), int)
            for level in range(depth):
                gains = np.stack(
                    [
                        _split_gains(leaf_ids, 2**level, feature_bins, derivatives, l2)
                        for feature_bins in bins
                    ]
                )
                feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
                model.feature[tree, level] = feature
                model.threshold[tree, level] = bin_edges[feature][split_bin]
                leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
            residual_sum, hessian_sum = (
                np.bincount(leaf_ids, derivative, 2**depth)
                for derivative in derivatives
            )
            model.leaves[tree] = learning_rate * residual_sum / (hessian_sum + l2)
            margins += model.leaves[tree, leaf_ids]
        return model

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of the positive class for each row."""
        bit_weights = 1 << np.arange(self.feature.shape[1])[::-1]
        margins = np.zeros(len(features))
        for feature, threshold, leaves in zip(
            self.feature, self.threshold, self.leaves
        ):
            margins += leaves[(features[:, feature] > threshold) @ bit_weights]
        return margins


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out `margins` to calibrated log-odds of `labels`."""
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design @ coefficients)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _split_gains(
    leaf_ids: np.ndarray,
    num_leaves: int,
    bins: np.ndarray,
    derivatives: tuple,
    l2: float,
) -> np.ndarray:
    """Compute the gain from splitting all leaves after each bin of a single feature."""
    histogram_index = leaf_ids * _BINS + bins
    residual_sum, hessian_sum = (
        np.bincount(histogram_index, derivative, num_leaves * _BINS)
        .reshape(num_leaves, _BINS)
        .cumsum(axis=1)
        for derivative in derivatives
    )
    left_gain = residual_sum**2 / (hessian_sum + l2)
    right_gain = (residual_sum[:, -1:] - residual_sum) ** 2 / (
        hessian_sum[:, -1:] - hessian_sum + l2
    )
    return (left_gain + right_gain).sum(axis=0)[:-1]
