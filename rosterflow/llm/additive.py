"""A generalised additive model with pairwise interactions, based on Lou et al., "Accurate
Intelligible Models with Pairwise Interactions" (2013).

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature pair.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

# Added to each leaf's Hessian sum to shrink leaves with few samples.
_L2_PENALTY = 1.0


class AdditiveModel(NamedTuple):
    """A fitted model: bin `edges` per feature and a log-odds table per main effect or pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Map an (n_samples, n_features) matrix to bin indices of shape (n_features, n_samples)."""
        return np.stack(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        """Sum the intercept and each term's contribution for every sample."""
        contributions = (
            table[tuple(bins[list(term)])] for term, table in self.tables.items()
        )
        return sum(contributions, np.full(bins.shape[1], self.intercept))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return sigmoid(self.log_odds(self.bins(features)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    max_bins: int = 64,
    pairs: int = 6,
    cycles: int = 40,
    rate: float = 0.1,
) -> AdditiveModel:
    """Fit main effects by cyclic boosting, then the feature pairs that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    prior = (labels.sum() + 1) / (len(labels) + 2)
    edges = [_compute_bin_edges(column, max_bins) for column in features.T]
    model = AdditiveModel(float(np.log(prior / (1 - prior))), edges, {})
    bins = model.bins(features)
    log_odds = model.log_odds(bins)

    def build_histograms(
        term: tuple[int, ...],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's flat cell index and the residual and Hessian sums per cell."""
        shape = [len(edges[feature]) + 1 for feature in term]
        cell_indices = np.ravel_multi_index(bins[list(term)], shape)
        predicted = sigmoid(log_odds)
        residuals = np.bincount(cell_indices, labels - predicted, np.prod(shape))
        hessians = np.bincount(
            cell_indices, predicted * (1 - predicted), np.prod(shape)
        )
        return cell_indices, residuals.reshape(shape), hessians.reshape(shape)

    def boost(terms: list[tuple[int, ...]]) -> None:
        for term in terms * cycles:
            cell_indices, *sums = build_histograms(term)
            tree = rate * (
                _fit_interval_tree(*sums)
                if len(term) == 1
                else _fit_quadrant_tree(*sums)[1]
            )
            model.tables[term] = model.tables.get(term, 0) + tree
            log_odds[:] += tree.ravel()[cell_indices]

    non_constant = [
        feature for feature, bin_edges in enumerate(edges) if len(bin_edges)
    ]
    boost([(feature,) for feature in non_constant])
    gains = {
        pair: _fit_quadrant_tree(*build_histograms(pair)[1:])[0]
        for pair in combinations(non_constant, 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs])
    return model


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute bin edges as the midpoints between each quantile and the next distinct value."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.zeros(0)
    quantiles = np.quantile(values, np.linspace(0, 1, max_bins - 1), method="lower")
    lower_indices = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _gain(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return residual**2 / (hessian + _L2_PENALTY)


def _fit_interval_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree on one feature and return each bin's leaf value (a Newton step)."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    if depth and len(residuals) > 1:
        left = np.cumsum(residuals)[:-1], np.cumsum(hessians)[:-1]
        gains = _gain(*left) + _gain(residual_sum - left[0], hessian_sum - left[1])
        if gains.max() > _gain(residual_sum, hessian_sum):
            split = [gains.argmax() + 1]
            children = zip(np.split(residuals, split), np.split(hessians, split))
            return np.concatenate(
                [_fit_interval_tree(*child, depth - 1) for child in children]
            )
    return np.full(len(residuals), residual_sum / (hessian_sum + _L2_PENALTY))


def _fit_quadrant_tree(
    residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features; return its gain and cell values."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        sums = histogram.cumsum(0).cumsum(1)
        top_left = sums[:-1, :-1]
        top = sums[:-1, -1:]
        left = sums[-1:, :-1]
        return np.array(
            [
                [top_left, top - top_left],
                [left - top_left, sums[-1, -1] - top - left + top_left],
            ]
        )

    residual_sums = sum_quadrants(residuals)
    hessian_sums = sum_quadrants(hessians)
    gains = _gain(residual_sums, hessian_sums).sum((0, 1))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = residual_sums[:, :, row, column] / (
        hessian_sums[:, :, row, column] + _L2_PENALTY
    )
    rows, columns = np.indices(residuals.shape)
    return (
        gains.max(),
        leaf_values[(rows > row).astype(int), (columns > column).astype(int)],
    )
