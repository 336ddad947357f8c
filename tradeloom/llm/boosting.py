"""Gradient-boosted trees with isotonic calibration, trained on a bounded sample of dense feature vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_LEAF_WEIGHT = 0.5


@dataclass
class BoostedTrees:
    """Complete binary trees stored in heap order. A row goes right if its feature exceeds the threshold."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        learning_rate: float,
    ) -> BoostedTrees:
        """Fit the model by Newton boosting on logistic loss, choosing splits from quantile histograms."""
        positives = labels.sum()
        n_internal = (1 << depth) - 1
        bias = float(np.log((positives + 0.5) / (len(labels) - positives + 1)))
        model = cls(
            bias,
            np.zeros((trees, n_internal), int),
            np.full((trees, n_internal), np.inf),
            np.zeros((trees, n_internal + 1)),
        )
        edges = np.stack([_bin_edges(column) for column in rows.T])
        bins = np.stack(
            [
                np.searchsorted(feature_edges, column)
                for feature_edges, column in zip(edges, rows.T)
            ]
        )
        margins = np.full(len(rows), bias)
        row_indices = np.arange(len(rows))
        for tree in range(trees):
            probabilities = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(rows), int)
            for n_nodes in 1 << np.arange(depth):
                features, split_bins, has_gain = _best_splits(
                    bins, nodes, n_nodes, residuals, hessians
                )
                thresholds = np.where(has_gain, edges[features, split_bins], np.inf)
                model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
                model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = thresholds
                nodes = 2 * nodes + (
                    rows[row_indices, features[nodes]] > thresholds[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, values, n_internal + 1)
                for values in (residuals, hessians)
            )
            model.leaves[tree] = (
                learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)
            )
            margins += model.leaves[tree, nodes]
        return model

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class."""
        tree_indices = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_indices)), int)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                rows, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return self.bias + self.leaves[tree_indices, nodes - n_internal].sum(axis=1)


@dataclass
class IsotonicCurve:
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCurve:
        """Fit by pooling adjacent violators, interpolating between pool means and to 0 and 1 at extreme margins."""
        unique_margins, inverse = np.unique(margins, return_inverse=True)
        counts = np.bincount(inverse)
        positives = np.bincount(inverse, labels)
        pools: list[np.ndarray] = []
        for pool in np.stack([counts, positives, counts * unique_margins], axis=1):
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        counts, positives, margin_sums = np.array(pools).reshape(-1, 3).T
        margin_bound = 20 + np.abs(margins).max(initial=0)
        return cls(
            np.r_[-margin_bound, margin_sums / counts, margin_bound],
            np.r_[0, positives / counts, 1],
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def fit_calibrated(
    rows: np.ndarray, labels: np.ndarray, folds: np.ndarray, **params
) -> tuple[BoostedTrees, IsotonicCurve]:
    """Fit boosted trees on all rows and a calibration curve on the out-of-fold margins."""
    margins = np.zeros(len(rows))
    for fold in np.unique(folds):
        held_out = folds == fold
        margins[held_out] = BoostedTrees.fit(
            rows[~held_out], labels[~held_out], **params
        ).margins(rows[held_out])
    return BoostedTrees.fit(rows, labels, **params), IsotonicCurve.fit(margins, labels)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantiles of the midpoints between a feature's distinct values, padded with infinity."""
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    indices = np.unique(
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1)).astype(int)
    )
    return np.r_[midpoints[indices], np.full(_BINS - len(indices), np.inf)]


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
):
    """For each node in a level, return the best feature, the left child's last bin, and whether gain is positive."""

    def compute_child_sums(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(nodes * _BINS + bin_ids, values, n_nodes * _BINS).reshape(
                n_nodes, _BINS
            )
            for bin_ids in bins
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return np.stack([left, left[:, :, -1:] - left])

    residual_sum = compute_child_sums(residuals)
    hessian_sum = compute_child_sums(hessians)
    scores = (residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)).sum(axis=0)
    gains = np.where(
        hessian_sum.min(axis=0) >= _MIN_LEAF_WEIGHT, scores - scores[:, :, -1:], 0
    ).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), _BINS)
    return features, split_bins, gains.max(axis=1) > 1e-6
