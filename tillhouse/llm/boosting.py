"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays.

Every tree is complete and stored in level order, so the children of node i are 2i + 1 and 2i + 2
and prediction is vectorised over all rows and trees, one level per step. A node with no split
gain has an infinite threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Each tree samples a ``feature_share`` fraction of the features."""

    trees: int = 80
    depth: int = 4
    bins: int = 256
    learning_rate: float = 0.2
    feature_share: float = 0.5
    ridge: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with one row of split features, thresholds and leaf values per tree."""

    baseline: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``samples``."""
        tree_idx = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_idx)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_idx, nodes])
        return sigmoid(
            self.baseline
            + self.leaves[tree_idx, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by minimising log loss with Newton steps. With no samples, it predicts 0.5."""
    num_samples, num_features = samples.shape
    edges = np.array([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            column_edges.searchsorted(column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    num_internal_nodes = 2**params.depth - 1
    forest = Forest(
        baseline=float(np.log((labels.sum() + 1) / (num_samples - labels.sum() + 1))),
        features=np.zeros((params.trees, num_internal_nodes), np.int64),
        thresholds=np.zeros((params.trees, num_internal_nodes)),
        leaves=np.zeros((params.trees, num_internal_nodes + 1)),
    )
    rng = np.random.default_rng(params.seed)
    margins = np.full(num_samples, forest.baseline)
    for tree in range(params.trees):
        probabilities = sigmoid(margins)
        derivatives = probabilities - labels, probabilities * (1 - probabilities)
        sampled_features = rng.permutation(num_features)[
            : max(1, round(num_features * params.feature_share))
        ]
        nodes = np.zeros(num_samples, np.int64)
        for level in range(params.depth):
            feature_idx, split_bins = _find_best_splits(
                binned[sampled_features], nodes, 2**level, derivatives, params
            )
            split_features = sampled_features[feature_idx]
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_slice], forest.thresholds[tree, level_slice] = (
                split_features,
                edges[split_features, split_bins],
            )
            nodes = 2 * nodes + (
                binned[split_features[nodes], np.arange(num_samples)]
                > split_bins[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, derivative, num_internal_nodes + 1)
            for derivative in derivatives
        )
        forest.leaves[tree] = (
            -params.learning_rate * gradient / (hessian + params.ridge)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper quantile bin edges, midway between adjacent values and padded with infinity."""
    sorted_values = np.sort(values)
    edges = np.full(num_bins, np.inf)
    quantiles = np.unique(
        sorted_values[np.arange(1, num_bins) * len(sorted_values) // num_bins]
        if len(sorted_values)
        else []
    )
    upper_idx = sorted_values.searchsorted(quantiles, side="right")
    upper_idx = upper_idx[upper_idx < len(sorted_values)]
    edges[: len(upper_idx)] = (
        sorted_values[upper_idx - 1] + sorted_values[upper_idx]
    ) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature (row of ``binned``) and last left bin for each node of a level."""
    histogram_idx = nodes * params.bins + binned
    gradient, hessian = (
        np.array(
            [
                np.bincount(indices, derivative, num_nodes * params.bins)
                for indices in histogram_idx
            ]
        )
        .reshape(len(binned), num_nodes, params.bins)
        .cumsum(axis=2)
        for derivative in derivatives
    )
    right_scores = (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + params.ridge
    )
    split_scores = gradient**2 / (hessian + params.ridge) + right_scores
    gains = (
        (split_scores - split_scores[..., -1:])
        .transpose(1, 0, 2)
        .reshape(num_nodes, -1)
    )
    feature_idx, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return feature_idx, np.where(gains.max(axis=1) > 1e-9, split_bins, params.bins - 1)
