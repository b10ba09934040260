"""Gradient-boosted decision trees for the logistic loss, with monotonic constraints."""

from dataclasses import dataclass

import numpy as np

N_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, flattened: row t is tree t, and node n has children 2n+1 and 2n+2.

    A sample goes right if its feature exceeds the threshold. A node that does not split has an
    infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, vectorized over samples and trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = samples[rows, self.features[trees, nodes]]
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _logistic(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class Boosting:
    """Training hyperparameters. Features are discretized into ``N_BINS`` quantile bins."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_child_weight: float = 1.0
    min_gain: float = 2.0

    def fit(
        self, samples: np.ndarray, labels: np.ndarray, constraints: np.ndarray
    ) -> BoostedTrees:
        """Fit to 0/1 labels with per-feature constraints: 1 non-decreasing, -1 non-increasing.

        An empty training set produces a model that always predicts 0.5.
        """
        n_internal = 2**self.depth - 1
        n_trees = self.n_trees if len(labels) else 0
        model = BoostedTrees(
            bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            features=np.zeros((n_trees, n_internal), np.int64),
            thresholds=np.full((n_trees, n_internal), np.inf),
            leaves=np.zeros((n_trees, n_internal + 1)),
        )
        if not n_trees:
            return model
        bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
        bins = np.column_stack(list(map(np.searchsorted, bin_edges, samples.T)))
        margins = np.full(len(labels), model.bias)
        for tree in range(n_trees):
            probs = _logistic(margins)
            gradients = probs - labels
            hessians = probs * (1 - probs)
            features, split_bins, values, leaf_ids = self._grow(
                bins, gradients, hessians, constraints
            )
            model.features[tree], model.thresholds[tree] = (
                features,
                bin_edges[features, split_bins],
            )
            model.leaves[tree] = self.learning_rate * values
            margins += model.leaves[tree, leaf_ids]
        return model

    def _grow(self, bins, gradients, hessians, constraints) -> tuple[np.ndarray, ...]:
        """Grow one tree level by level and return its splits, leaf values and each sample's leaf.

        A split on a constrained feature bounds all descendant values by the midpoint of its two
        child values, which keeps the whole tree monotonic.
        """
        nodes = np.zeros(len(bins), np.int64)
        values = np.array([-gradients.sum() / (hessians.sum() + self.ridge)])
        lower = np.array([-np.inf])
        upper = np.array([np.inf])
        splits = []
        for _ in range(self.depth):
            sums = [
                _compute_split_sums(nodes, len(values), bins, stats)
                for stats in (gradients, hessians)
            ]
            features, split_bins, child_values = self._best_splits(
                *sums, values, lower, upper, constraints
            )
            splits.append([features, split_bins])
            nodes = 2 * nodes + (
                bins[np.arange(len(bins)), features[nodes]] > split_bins[nodes]
            )

            split_constraints = np.where(
                split_bins < N_BINS - 1, constraints[features], 0
            )
            bound_signs = np.outer(split_constraints, [-1, 1]).ravel()
            midpoints, values = (
                child_values.mean(axis=1).repeat(2),
                child_values.ravel(),
            )
            lower = np.where(bound_signs > 0, midpoints, lower.repeat(2))
            upper = np.where(bound_signs < 0, midpoints, upper.repeat(2))
        return *np.hstack(splits), values, nodes

    def _best_splits(
        self, gradients, hessians, values, lower, upper, constraints
    ) -> tuple:
        """Return each node's best split: the feature, the last left bin and both child values."""
        weights = hessians + self.ridge
        child_values = np.clip(
            -gradients / weights, lower[:, None, None], upper[:, None, None]
        )
        scores = -(2 * gradients * child_values + weights * child_values**2).sum(axis=0)
        is_allowed = (hessians >= self.min_child_weight).all(axis=0)
        is_allowed &= constraints[:, None] * (child_values[1] - child_values[0]) >= 0
        gains = np.where(is_allowed, scores - scores[..., -1:], -np.inf).reshape(
            len(values), -1
        )

        features, split_bins = np.divmod(gains.argmax(axis=1), N_BINS)
        is_split = gains.max(axis=1) > self.min_gain
        best_values = np.where(
            is_split,
            child_values[:, np.arange(len(values)), features, split_bins],
            values,
        )
        return features, np.where(is_split, split_bins, N_BINS - 1), best_values.T


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, halfway between a quantile and the next distinct value."""
    quantiles = np.quantile(values, np.arange(1, N_BINS + 1) / N_BINS, method="lower")
    distinct = np.append(np.unique(values), np.inf)
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def _compute_split_sums(
    nodes: np.ndarray, n_nodes: int, bins: np.ndarray, stats: np.ndarray
) -> np.ndarray:
    """Sum gradients or Hessians by side (left or right), node, feature and last left bin."""
    n_features = bins.shape[1]
    flat_bins = (nodes[:, None] * n_features + np.arange(n_features)) * N_BINS + bins
    histogram = np.bincount(
        flat_bins.ravel(), stats.repeat(n_features), n_nodes * n_features * N_BINS
    )
    left = histogram.reshape(n_nodes, n_features, N_BINS).cumsum(axis=2)
    return np.stack([left, left[..., -1:] - left])
