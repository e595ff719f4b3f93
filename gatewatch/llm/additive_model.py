"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker 2013).

The log-odds are an intercept plus one lookup table entry per term. Each term bins one or two
features. The tables are trained by cyclic gradient boosting: every round fits a shallow tree to
each term's bins in turn and adds its output, scaled by the learning rate, to that term's table.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

FEATURE_BINS = 128
PAIR_BINS = 16
TREE_DEPTH = 2
LEARNING_RATE = 0.1
L2_REGULARIZATION = 1.0

# Minimum deviance reduction for a split, which stops boosting from fitting noise.
MIN_SPLIT_GAIN = 2.0


class AdditiveTerm(NamedTuple):
    """A lookup table with one axis per feature, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(e, matrix[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """A fitted model: a few kilobytes of tables that can be inspected or plotted individually."""

    intercept: float
    terms: Sequence[AdditiveTerm] = ()

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of features."""
        log_odds = np.full(len(matrix), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(matrix))
        return _sigmoid(log_odds)


def fit_additive_model(
    matrix: np.ndarray, labels: np.ndarray, rounds: int = 60, pairs: int = 8
) -> AdditiveModel:
    """Fit a main effect per feature, then the ``pairs`` strongest interactions on the residuals.

    Labels must be in [0, 1]. If they are all equal or empty, the model is a smoothed constant.
    """
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept)

    feature_edges, pair_edges = (
        [_compute_bin_edges(x, bins) for x in matrix.T]
        for bins in (FEATURE_BINS, PAIR_BINS)
    )
    main_effects = [
        _init_term((feature,), feature_edges) for feature in range(len(feature_edges))
    ]
    log_odds = _boost_terms(
        main_effects, matrix, labels, np.full(len(labels), intercept), rounds
    )

    def interaction_strength(term: AdditiveTerm) -> float:
        slopes, curvatures = _sums(term, term.cells(matrix), labels, log_odds)
        return (slopes * _fit_interaction_tree(slopes, curvatures)).sum()

    candidates = [
        _init_term(pair, pair_edges) for pair in combinations(range(len(pair_edges)), 2)
    ]
    interactions = sorted(candidates, key=interaction_strength, reverse=True)[:pairs]
    _boost_terms(interactions, matrix, labels, log_odds, rounds)
    return AdditiveModel(intercept, main_effects + interactions)


def _boost_terms(
    terms: Sequence[AdditiveTerm],
    matrix: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
) -> np.ndarray:
    """Update the terms' tables in place and return the new log-odds of the training rows."""
    cells_by_term = [term.cells(matrix) for term in terms]
    for _ in range(rounds):
        for term, cells in zip(terms, cells_by_term):
            fit_tree = (
                _fit_feature_tree if len(term.features) == 1 else _fit_interaction_tree
            )
            step = LEARNING_RATE * fit_tree(*_sums(term, cells, labels, log_odds))
            term.table[:] += step
            log_odds = log_odds + step.take(cells)
    return log_odds


def _sums(
    term: AdditiveTerm, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list:
    """Sum the log-likelihood's gradient (slope) and negated Hessian (curvature) per table cell."""
    probs = _sigmoid(log_odds)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probs, probs * (1 - probs))
    ]


def _fit_feature_tree(
    slopes: np.ndarray, curvatures: np.ndarray, depth: int = TREE_DEPTH
) -> np.ndarray:
    """Grow a tree greedily and return the Newton step of each bin's leaf."""
    grad, hess = slopes.sum(), curvatures.sum()
    left_grad = np.cumsum(slopes)
    left_hess = np.cumsum(curvatures)
    gains = (
        _leaf_gain(left_grad, left_hess)
        + _leaf_gain(grad - left_grad, hess - left_hess)
        - _leaf_gain(grad, hess)
    )
    if not depth or gains.max() < MIN_SPLIT_GAIN:
        return np.full(len(slopes), grad / (hess + L2_REGULARIZATION))
    # Empty bins cause ties between adjacent splits; the middle one gives the widest margin.
    splits = np.flatnonzero(gains == gains.max()) + 1
    children = zip(
        *(np.split(sums, [splits[len(splits) // 2]]) for sums in (slopes, curvatures))
    )
    return np.concatenate([_fit_feature_tree(*child, depth - 1) for child in children])


def _fit_interaction_tree(slopes: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    """Find the best split on both features and return the Newton step of each cell's quadrant.

    The two splits are searched jointly because, in a pure interaction, neither has any gain alone.
    """

    def quadrant_sums(sums: np.ndarray) -> np.ndarray:
        top_left = sums.cumsum(axis=0).cumsum(axis=1)
        top = top_left[:, -1:]
        left = top_left[-1:]
        total = top_left[-1, -1]
        return np.array(
            [top_left, top - top_left, left - top_left, total - top - left + top_left]
        )

    grad = quadrant_sums(slopes)
    hess = quadrant_sums(curvatures)
    gains = _leaf_gain(grad, hess).sum(axis=0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    steps = (
        grad[:, i, j]
        / (hess[:, i, j] + L2_REGULARIZATION)
        * (gains[i, j] >= 3 * MIN_SPLIT_GAIN)
    )
    rows, columns = np.indices(gains.shape)
    return steps[2 * (rows > i) + (columns > j)]


def _leaf_gain(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Return the deviance reduction from a Newton step in one leaf."""
    return grad**2 / (hess + L2_REGULARIZATION)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Combine quantile edges for dense regions with as many equal-width edges for sparse ones."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> AdditiveTerm:
    term_edges = tuple(edges[feature] for feature in features)
    return AdditiveTerm(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -40, 40)))
