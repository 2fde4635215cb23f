"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete, so node i has children 2i + 1 and 2i + 2. Prediction is vectorized across all rows and
trees, with one step per tree level.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `penalty` is the L2 regularization, which shrinks low-weight leaves towards zero."""

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.25
    penalty: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree ensemble with a feature and threshold per split and a value per leaf. Rows above a threshold go right."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of features."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit the ensemble by minimizing logistic loss with Newton steps. With no samples, it always predicts 0.5."""
    edges = np.array(
        [_compute_bin_edges(feature, params.n_bins) for feature in samples.T]
    )
    bins = np.array(
        [
            np.searchsorted(feature_edges, feature)
            for feature_edges, feature in zip(edges, samples.T)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), prior)
    features, thresholds, leaves = [], [], []
    for _ in range(params.n_trees):
        predicted = _sigmoid(logits)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.intp)
        for level in range(params.depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, 2**level, residuals, hessians, params
            )
            features.extend(feature)
            thresholds.extend(edges[feature, split_bin])
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, values, 2**params.depth)
            for values in (residuals, hessians)
        )
        leaves.append(
            params.learning_rate * residual_sum / (hessian_sum + params.penalty)
        )
        logits += leaves[-1][nodes]
    shape = params.n_trees, 2**params.depth - 1
    return Forest(
        prior,
        np.reshape(features, shape),
        np.reshape(thresholds, shape),
        np.array(leaves),
    )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two distinct values. The last is infinite."""
    if not len(values):
        return np.full(n_bins, np.inf)
    distinct = np.append(np.unique(values), np.inf)
    lower_idx = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin for each node in a level. With no positive gain, all bins go left."""
    n_features, n_bins = len(bins), params.n_bins
    histogram_indexes = bins + nodes * n_bins

    def build_cumulative_histograms(values: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indexes, values, n_nodes * n_bins)
                for indexes in histogram_indexes
            ]
        )
        return (
            histograms.reshape(n_features, n_nodes, n_bins)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + params.penalty)

    left_residual, left_hessian, n_left = map(
        build_cumulative_histograms, (residuals, hessians, None)
    )
    total_residual = left_residual[..., -1:]
    total_hessian = left_hessian[..., -1:]
    n_total = n_left[..., -1:]
    gain = (
        score(left_residual, left_hessian)
        + score(total_residual - left_residual, total_hessian - left_hessian)
        - score(total_residual, total_hessian)
    )
    gain = np.where(
        np.minimum(n_left, n_total - n_left) >= params.min_leaf_rows, gain, 0
    ).reshape(n_nodes, -1)
    return np.divmod(
        np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), n_bins - 1), n_bins
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
