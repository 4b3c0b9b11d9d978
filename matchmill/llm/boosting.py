"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2_PENALTY = 1.0
# Fraction of features sampled per tree, so that the ensemble does not over-rely on any single feature.
_FEATURE_FRACTION = 0.6


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``i`` routes values above its threshold to ``2i + 1``, else ``2i``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, X: np.ndarray) -> np.ndarray:
        n_leaves = self.leaves.shape[1]
        flat_values = X.ravel()
        row_offsets = np.arange(len(X)) * X.shape[1]
        scores = np.zeros(len(X))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(X), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    flat_values[row_offsets + features[nodes]] > thresholds[nodes]
                )
            scores += leaves[nodes - n_leaves]
        return scores


def fit_trees(
    X: np.ndarray,
    y: np.ndarray,
    n_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
    seed: int = 0,
) -> BoostedTrees:
    """Fit the ensemble by minimizing logistic loss, with one Newton step per tree."""
    bin_edges = np.stack([_compute_bin_edges(column) for column in X.T])
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, X.T)]
    ).astype(np.uint8)
    n_leaves = 1 << depth
    rng = np.random.default_rng(seed)
    model = BoostedTrees(
        *(np.zeros((n_trees, n_leaves), dtype) for dtype in (np.int64, X.dtype, float))
    )
    logits = np.zeros(len(X))
    for tree in range(n_trees):
        probabilities = 1 / (1 + np.exp(-logits))
        grad_hess = y - probabilities, probabilities * (1 - probabilities)
        feature_subset = np.sort(
            rng.permutation(len(bin_edges))[
                : max(1, round(_FEATURE_FRACTION * len(bin_edges)))
            ]
        )
        nodes = np.zeros(len(X), np.int64)
        for n_nodes in (1 << level for level in range(depth)):
            subset_indices, bins = _find_best_splits(
                binned[feature_subset], nodes, n_nodes, grad_hess
            )
            features = feature_subset[subset_indices]
            model.features[tree, n_nodes : 2 * n_nodes] = features
            model.thresholds[tree, n_nodes : 2 * n_nodes] = bin_edges[features, bins]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(X))] > bins[nodes]
            )
        gradients, hessians = (
            np.bincount(nodes, weights, n_leaves) for weights in grad_hess
        )
        model.leaves[tree] = learning_rate * gradients / (hessians + _L2_PENALTY)
        logits += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges midway between quantiles. The last edge is infinite and represents no split."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, _BINS), method="nearest")
    )
    edges = np.full(_BINS, np.inf, values.dtype)
    edges[: len(quantiles) - 1] = (quantiles[1:] + quantiles[:-1]) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad_hess: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature and the bin to split after."""
    offsets = nodes * _BINS
    histograms = np.array(
        [
            [np.bincount(offsets + bins, w, n_nodes * _BINS) for w in grad_hess]
            for bins in binned
        ]
    )
    left = histograms.reshape(len(binned), 2, n_nodes, _BINS).cumsum(axis=3)
    gains = sum(
        child[:, 0] ** 2 / (child[:, 1] + _L2_PENALTY)
        for child in (left, left[..., -1:] - left)
    )
    gains[..., -1] += 1e-9
    return np.divmod(
        gains.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1), _BINS
    )
