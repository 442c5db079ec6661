"""Gradient-boosted trees with logistic loss (Friedman, 2001), small enough to serialize with every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, stored one per row. The children of node ``n`` are ``2n + 1`` and ``2n + 2``."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        rate: float,
    ) -> BoostedTrees:
        """Grow each tree level by level from gradient histograms, with Newton steps as leaf values."""
        bin_edges = np.quantile(
            features, np.arange(_NUM_BINS) / (_NUM_BINS - 1), axis=0, method="lower"
        ).T
        binned = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ],
            axis=1,
        )
        flat_bins = binned + _NUM_BINS * np.arange(len(bin_edges))
        rows = np.arange(len(labels))
        margins = np.zeros(len(labels))
        fitted_trees = []
        for _ in range(trees):
            probabilities = sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes, columns, thresholds = np.zeros(len(labels), np.int64), [], []
            for level in range(depth):
                column, split_bin = _find_best_splits(
                    flat_bins, nodes, 1 << level, residuals, hessians
                )
                columns.append(column)
                thresholds.append(bin_edges[column, split_bin])
                nodes = 2 * nodes + (binned[rows, column[nodes]] > split_bin[nodes])
            residual_sums, hessian_sums = (
                np.bincount(nodes, values, 1 << depth)
                for values in (residuals, hessians)
            )
            leaves = rate * residual_sums / (hessian_sums + _L2_REGULARIZATION)
            margins += leaves[nodes]
            fitted_trees.append(
                (np.concatenate(columns), np.concatenate(thresholds), leaves)
            )
        return cls(*map(np.stack, zip(*fitted_trees)))

    def margins(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))[:, None]
        trees = np.arange(len(self.leaves))
        num_internal_nodes = self.columns.shape[1]
        nodes = np.zeros((len(features), len(trees)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (features[rows, self.columns[trees, nodes]] > self.cuts[trees, nodes])
            )
        return self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out margins to probabilities (Platt, 1999), using damped Newton steps."""
    num_positives = labels.sum()
    num_negatives = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    weights = np.zeros(2)
    for _ in range(60):
        probabilities = sigmoid(design @ weights)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + 1e-6 * np.eye(2)
        weights += 0.5 * np.linalg.solve(hessian, design.T @ (targets - probabilities))
    return tuple(weights)


def _find_best_splits(
    flat_bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node in a level, return the best feature to split on and the last bin assigned to the left child."""
    num_features = flat_bins.shape[1]
    index = (flat_bins + (nodes * num_features * _NUM_BINS)[:, None]).ravel()
    cum_resid, cum_hess = (
        np.bincount(
            index, np.repeat(values, num_features), num_nodes * num_features * _NUM_BINS
        )
        .reshape(num_nodes, num_features, _NUM_BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gains = cum_resid**2 / (cum_hess + _L2_REGULARIZATION) + (
        cum_resid[..., -1:] - cum_resid
    ) ** 2 / (cum_hess[..., -1:] - cum_hess + _L2_REGULARIZATION)
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
