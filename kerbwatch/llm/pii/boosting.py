"""Histogram-based gradient-boosted decision trees for binary classification."""

from dataclasses import dataclass

import numpy as np

from kerbwatch.llm.training import sigmoid

_MAX_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class DecisionTree:
    """A complete binary tree. Node i of a level routes to 2i + 1 above its threshold, otherwise to 2i."""

    features: list[np.ndarray]
    cuts: list[np.ndarray]
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        node = np.zeros(len(samples), np.intp)
        row_indices = np.arange(len(samples))
        for features, thresholds in zip(self.features, self.cuts):
            node = 2 * node + (samples[row_indices, features[node]] > thresholds[node])
        return self.leaves[node]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose predictions sum to the log-odds of the positive class."""

    trees: tuple[DecisionTree, ...]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int,
        depth: int,
        learning_rate: float,
    ) -> "BoostedTrees":
        """Fit each tree as a Newton step on the logistic loss, scaled by ``learning_rate``."""
        if not len(labels):
            return cls(())
        edges = np.array([_bin_edges(values) for values in samples.T])
        bins = np.array(
            [
                np.searchsorted(col_edges, values)
                for col_edges, values in zip(edges, samples.T)
            ]
        )
        margins, trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            probs = sigmoid(margins)
            trees.append(
                _fit_tree(
                    bins,
                    edges,
                    labels - probs,
                    probs * (1 - probs),
                    depth,
                    learning_rate,
                )
            )
            margins += trees[-1].predict(samples)
        return cls(tuple(trees))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        return sum(
            (tree.predict(samples) for tree in self.trees), np.zeros(len(samples))
        )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: distinct values at low cardinality, else quantiles. The last is infinite."""
    edges = np.unique(values)
    if len(edges) >= _MAX_BINS:
        edges = np.unique(
            np.quantile(values, np.arange(1, _MAX_BINS) / _MAX_BINS, method="lower")
        )
    return np.append(edges, np.full(_MAX_BINS - len(edges), np.inf))


def _fit_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> DecisionTree:
    """Fit a tree using the highest-gain split at each node. A split at the last bin is a no-op."""
    node, row_indices = np.zeros(len(residuals), np.intp), np.arange(len(residuals))
    features, thresholds = [], []
    for level in range(depth):
        num_nodes = 1 << level
        histogram_indices = node * _MAX_BINS + bins
        grad_sum, hess_sum = (
            np.array(
                [
                    np.bincount(indices, weights, num_nodes * _MAX_BINS)
                    for indices in histogram_indices
                ]
            )
            .reshape(-1, num_nodes, _MAX_BINS)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        right_grad_sum = grad_sum[..., -1:] - grad_sum
        right_hess_sum = hess_sum[..., -1:] - hess_sum
        gains = grad_sum**2 / (hess_sum + _L2_PENALTY) + right_grad_sum**2 / (
            right_hess_sum + _L2_PENALTY
        )
        feature, split_bin = np.divmod(
            gains.swapaxes(0, 1).reshape(num_nodes, -1).argmax(axis=1), _MAX_BINS
        )
        features.append(feature)
        thresholds.append(edges[feature, split_bin])
        node = 2 * node + (bins[feature[node], row_indices] > split_bin[node])
    grad_sum, hess_sum = (
        np.bincount(node, weights, 1 << depth) for weights in (residuals, hessians)
    )
    return DecisionTree(
        features, thresholds, learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
    )
