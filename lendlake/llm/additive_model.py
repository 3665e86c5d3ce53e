"""A generalised additive model with pairwise interactions, fitted by cyclic boosting (Lou et al., 2013).

The log odds are a sum of lookup tables, one per feature and one per selected feature pair. Training updates
the tables round-robin with shallow trees scaled by the learning rate, so each table stays interpretable.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

QUANTILE_EDGES = 48
GAP_EDGES = 15
TREE_DEPTH = 2
LEARNING_RATE = 0.05
# L2 regularisation added to each leaf's Hessian sum, to shrink updates from leaves with few rows.
RIDGE = 1.0
FEATURE_ROUNDS = 50
PAIRS = 6
PAIR_ROUNDS = 20
# Prior positive rate used to smooth the intercept, weighted as a single row.
PRIOR = 0.75

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin `edges` per feature and a bin-indexed lookup table per term (feature or feature pair)."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of features."""
        bins = _bin_features(self.edges, features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit(
    features: np.ndarray, labels: np.ndarray, num_pairs: int = PAIRS
) -> AdditiveModel:
    """Fit the main effects, then the `num_pairs` interactions with the highest single-tree gain on the residuals."""
    edges = [_compute_bin_edges(values) for values in features.T]
    bins = _bin_features(edges, features)
    base_rate = (labels.sum() + PRIOR) / (len(labels) + 1)
    model = AdditiveModel(edges, float(np.log(base_rate / (1 - base_rate))), {})
    log_odds = np.full(len(labels), model.intercept)

    def fit_tree(term: Term) -> tuple[np.ndarray, float]:
        shape = [len(edges[feature]) + 1 for feature in term]
        cells = np.ravel_multi_index([bins[feature] for feature in term], shape)
        predicted = _sigmoid(log_odds)
        gradient_stats = (labels - predicted, predicted * (1 - predicted))
        histogram = np.stack(
            [
                np.bincount(cells, stat, np.prod(shape)).reshape(shape)
                for stat in gradient_stats
            ]
        )
        return _grow_tree(histogram, TREE_DEPTH)

    def boost(terms: Iterable[Term], rounds: int) -> None:
        for term in list(terms) * rounds:
            update = LEARNING_RATE * fit_tree(term)[0]
            model.tables[term] = model.tables.get(term, 0) + update
            log_odds[:] += update[tuple(bins[feature] for feature in term)]

    boost(combinations(range(len(edges)), 1), FEATURE_ROUNDS)
    boost(
        sorted(combinations(range(len(edges)), 2), key=lambda pair: -fit_tree(pair)[1])[
            :num_pairs
        ],
        PAIR_ROUNDS,
    )
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges midway between adjacent values: at quantiles, and in the widest gaps to isolate rare values."""
    sorted_values = np.sort(values)
    gaps = np.diff(sorted_values)
    if not len(candidates := np.flatnonzero(gaps)):
        return np.empty(0)
    quantiles = np.searchsorted(
        candidates, np.linspace(0, len(values), QUANTILE_EDGES + 2)[1:-1]
    )
    splits = np.union1d(
        candidates.take(quantiles, mode="clip"),
        candidates[np.argsort(gaps[candidates])[-GAP_EDGES:]],
    )
    return sorted_values[splits] + gaps[splits] / 2


def _bin_features(edges: list[np.ndarray], features: np.ndarray) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T, strict=True)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _grow_tree(histogram: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
    """Fit a regression tree to a term's gradient/Hessian histogram. Return per-cell Newton steps and the total gain.

    For a feature pair, the first split is scored by looking ahead to the best splits on the other feature,
    since an interaction may not be visible in either feature alone.
    """
    totals = histogram.reshape(2, -1).sum(axis=1)
    best_gain, best_split = _gain(totals), None
    for axis in range(1, histogram.ndim if depth else 0):
        cum_hist = (
            np.moveaxis(histogram, axis, 1)
            .reshape(2, histogram.shape[axis], -1)
            .cumsum(axis=1)
            .cumsum(axis=2)
        )
        cum_hist = cum_hist if depth > 1 else cum_hist[..., -1:]
        children = cum_hist[:, :-1], cum_hist[:, -1:] - cum_hist[:, :-1]
        gains = sum(
            (_gain(child) + _gain(child[..., -1:] - child)).max(axis=1)
            for child in children
        )
        if gains.max(initial=0) > best_gain:
            best_gain, best_split = gains.max(), ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(histogram.shape[1:], totals[0] / (totals[1] + RIDGE)), best_gain
    steps, gains = zip(
        *(_grow_tree(child, depth - 1) for child in np.split(histogram, *best_split))
    )
    return np.concatenate(steps, axis=best_split[1] - 1), sum(gains)


def _gain(leaf_stats: np.ndarray) -> np.ndarray:
    gradients, hessians = leaf_stats
    return gradients**2 / (hessians + RIDGE)
