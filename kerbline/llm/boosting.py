"""Gradient-boosted decision trees for binary classification, stored as arrays for vectorized inference in tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class Tree:
    """A complete binary tree rooted at node 1. Node n routes rows above its threshold to 2n + 1 and the rest to 2n."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def values(self, X: np.ndarray) -> np.ndarray:
        X_flat = X.ravel()
        row_offsets = np.arange(len(X)) * X.shape[1]
        nodes = np.ones(len(X), np.int64)
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes = 2 * nodes + (
                X_flat[row_offsets + self.features[nodes]] > self.thresholds[nodes]
            )
        return self.leaves[nodes - len(self.leaves)]


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Tree, ...]

    def log_odds(self, X: np.ndarray) -> np.ndarray:
        return sum((tree.values(X) for tree in self.trees), np.zeros(len(X)))


def fit_trees(
    X: np.ndarray,
    y: np.ndarray,
    n_trees: int = 70,
    depth: int = 6,
    learning_rate: float = 0.3,
    rows_per_tree: int = 6_000,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees by Newton boosting with logistic loss and histogram-based split finding.

    Each tree uses half the features and rows sampled by gradient magnitude, with inverse-probability weighting.
    """
    rng = np.random.default_rng(seed)
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    bin_edges = np.array(
        [_compute_bin_edges(column, quantiles) for column in X.T], X.dtype
    )
    binned = np.column_stack(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(bin_edges, X.T)
        ]
    )
    trees, log_odds = [], np.zeros(len(X))
    for _ in range(n_trees):
        probability = 1 / (1 + np.exp(-log_odds))
        gradient = probability - y
        hessian = probability * (1 - probability)
        sample_prob = np.minimum(
            rows_per_tree * np.abs(gradient) / max(np.abs(gradient).sum(), 1e-12), 1
        )
        row_mask = rng.random(len(X)) < sample_prob
        feature_subset = rng.permutation(X.shape[1])[: (X.shape[1] + 1) // 2]
        features, bins, leaves = _grow_tree(
            binned[row_mask][:, feature_subset],
            gradient[row_mask] / sample_prob[row_mask],
            hessian[row_mask] / sample_prob[row_mask],
            depth,
        )
        trees.append(
            Tree(
                feature_subset[features],
                bin_edges[feature_subset[features], bins],
                learning_rate * leaves,
            )
        )
        log_odds += trees[-1].values(X)
    return BoostedTrees(tuple(trees))


def _compute_bin_edges(column: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Compute quantile bin edges, with a separate bin for the minimum since it often accounts for most values."""
    min_value = column.min()
    return np.append(
        min_value,
        np.quantile(np.append(column[column > min_value], min_value), quantiles[1:]),
    )


def _grow_tree(
    binned: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    l2_reg: float = 5.0,
):
    """Grow a tree level by level, returning each split's feature and bin and each leaf's Newton step."""
    n_features = binned.shape[1]
    features, bins = np.zeros((2, 1 << depth), np.int64)
    nodes, bin_offsets = np.ones(len(binned), np.int64), binned + BINS * np.arange(
        n_features
    )
    hist_weights = [np.repeat(values, n_features) for values in (gradient, hessian)]
    for n_nodes in (1 << level for level in range(depth)):
        hist_indices = (
            bin_offsets + ((nodes - n_nodes) * n_features * BINS)[:, None]
        ).ravel()
        grad_sum, hess_sum = (
            np.bincount(hist_indices, values, n_nodes * n_features * BINS)
            .reshape(n_nodes, n_features, BINS)
            .cumsum(axis=2)
            for values in hist_weights
        )
        gain = grad_sum**2 / (hess_sum + l2_reg) + (
            grad_sum[..., -1:] - grad_sum
        ) ** 2 / (hess_sum[..., -1:] - hess_sum + l2_reg)
        best_splits = gain[..., :-1].reshape(n_nodes, -1).argmax(axis=1)
        features[n_nodes : 2 * n_nodes], bins[n_nodes : 2 * n_nodes] = np.divmod(
            best_splits, BINS - 1
        )
        nodes = 2 * nodes + (
            binned[np.arange(len(binned)), features[nodes]] > bins[nodes]
        )
    grad_sum, hess_sum = (
        np.bincount(nodes - (1 << depth), values, 1 << depth)
        for values in (gradient, hessian)
    )
    return features, bins, -grad_sum / (hess_sum + l2_reg)
