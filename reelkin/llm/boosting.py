"""Gradient-boosted trees for binary classification, fit on a bounded sample, with vectorized inference on executors.

The trees are oblivious: all nodes on a level share one split, so a row's leaf index is a bitmask of a few comparisons.
"""

from dataclasses import dataclass, replace

import numpy as np

_SPLITS_PER_FEATURE = 24
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Per-tree split ``features``, thresholds (``cuts``) and ``leaves``, with Platt scaling ``slope`` and ``shift``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's raw margin: the sum of its leaf values over all trees."""
        leaf_indices = (rows[:, self.features] > self.cuts) @ (
            1 << np.arange(self.cuts.shape[1])
        )
        return self.leaves[np.arange(len(self.leaves)), leaf_indices].sum(axis=1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each row."""
        return _logistic(self.slope * self.margins(rows) + self.shift)

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated on held-out rows, using Newton's method on smoothed labels (Platt, 1999)."""
        targets = np.where(
            labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        inputs = np.column_stack([self.margins(rows), np.ones(len(rows))])
        weights = np.zeros(2)
        for _ in range(25):
            probs = _logistic(inputs @ weights)
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
            weights -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
        return replace(self, slope=float(weights[0]), shift=float(weights[1]))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit boosted trees with logistic loss, second-order leaf values and splits at each feature's quantiles."""
    quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE, endpoint=False)
    thresholds = np.quantile(rows, quantiles, axis=0, method="lower").T
    n_features = rows.shape[1]
    n_bins = _SPLITS_PER_FEATURE + 1
    bins = (rows[:, :, None] > thresholds).sum(axis=2) + n_bins * np.arange(n_features)
    model = BoostedTrees(
        np.zeros((n_trees, depth), int),
        np.zeros((n_trees, depth)),
        np.zeros((n_trees, 1 << depth)),
    )
    margins = np.zeros(len(rows))
    for tree in range(n_trees):
        probs, leaf_indices = _logistic(margins), np.zeros(len(rows), int)
        residuals, hessians = labels - probs, probs * (1 - probs)
        hist_weights = np.repeat([residuals, hessians], n_features, axis=1)
        for level in range(depth):
            hist_indices, shape = (
                bins + leaf_indices[:, None] * n_features * n_bins
            ).ravel(), (1 << level, n_features, n_bins)
            residual_sum, hessian_sum = (
                np.bincount(hist_indices, x, np.prod(shape))
                .reshape(shape)
                .cumsum(axis=2)
                for x in hist_weights
            )
            gains = _gain(residual_sum, hessian_sum) + _gain(
                residual_sum[..., -1:] - residual_sum,
                hessian_sum[..., -1:] - hessian_sum,
            )
            feature, split = np.unravel_index(
                gains.sum(axis=0)[:, :-1].argmax(), thresholds.shape
            )
            model.features[tree, level], model.cuts[tree, level] = (
                feature,
                thresholds[feature, split],
            )
            leaf_indices |= (rows[:, feature] > thresholds[feature, split]) << level
        residual_sum, hessian_sum = (
            np.bincount(leaf_indices, x, 1 << depth) for x in (residuals, hessians)
        )
        model.leaves[tree] = (
            learning_rate * residual_sum / (hessian_sum + _LEAF_L2_PENALTY)
        )
        margins += model.leaves[tree, leaf_indices]
    return model


def _gain(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (hessian_sum + _LEAF_L2_PENALTY)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
