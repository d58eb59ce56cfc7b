"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum over lookup tables: one per feature, and one for each selected feature pair. The tables are
learned by cyclic gradient boosting, which adds one shallow tree to each table in turn, fitted on that table's bins.
Each table can be inspected or plotted directly, which makes the predictions interpretable.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

_BINS, _PAIR_BINS = 256, 32
# Added to each leaf's Hessian sum, which shrinks leaves with few rows towards 0.
_L2_PENALTY = 4.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model, as returned by ``fit_additive_model``.

    edges: the bin edges of each feature.
    tables: per-bin contributions to the log odds, keyed by a tuple of one or two feature indices.
    """

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each table's contribution to the log odds of each row of ``features``, with shape (tables, rows)."""
        bins = _BinnedFeatures(features, self.edges)
        return np.array(
            [table.take(bins.cells(term)) for term, table in self.tables.items()]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(sum(self.contributions(features), self.intercept))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    cycles: int = 40,
    n_pairs: int = 6,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit the main effects, then select and fit the ``n_pairs`` interactions that best explain the residuals."""
    edges = [_compute_bin_edges(values) for values in features.T]
    bins = _BinnedFeatures(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)

    def compute_derivatives() -> tuple[np.ndarray, np.ndarray]:
        probabilities = _sigmoid(log_odds)
        return labels - probabilities, probabilities * (1 - probabilities)

    def boost_terms(terms: list[Term]) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros(_term_shape(term)) for term in terms}
        for term in terms * cycles:
            fit_tree = _fit_three_leaf_tree if len(term) == 1 else _fit_four_leaf_tree
            step = learning_rate * fit_tree(bins.sums(term, *compute_derivatives()))[0]
            tables[term] += step
            log_odds[:] += step.take(bins.cells(term))
        return tables

    main_effects = boost_terms([(feature,) for feature in range(len(edges))])
    derivatives = compute_derivatives()
    pairs = sorted(
        combinations(range(len(edges)), 2),
        key=lambda pair: -_fit_four_leaf_tree(bins.sums(pair, *derivatives))[1],
    )
    return AdditiveModel(intercept, edges, main_effects | boost_terms(pairs[:n_pairs]))


class _BinnedFeatures:
    """Bin indices of all feature values: fine bins for main effects and coarser bins for interactions."""

    def __init__(self, features: np.ndarray, edges: list[np.ndarray]) -> None:
        self._fine = [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(edges, features.T)
        ]
        self._coarse = [
            fine * _PAIR_BINS // (len(bin_edges) + 1)
            for bin_edges, fine in zip(edges, self._fine)
        ]

    def cells(self, term: Term) -> np.ndarray:
        return (
            self._fine[term[0]]
            if len(term) == 1
            else self._coarse[term[0]] * _PAIR_BINS + self._coarse[term[1]]
        )

    def sums(
        self, term: Term, gradients: np.ndarray, hessians: np.ndarray
    ) -> np.ndarray:
        """Return the gradient and Hessian histograms over the term's cells."""
        cells, shape = self.cells(term), _term_shape(term)
        return np.array(
            [
                np.bincount(cells, weights, np.prod(shape)).reshape(shape)
                for weights in (gradients, hessians)
            ]
        )


def _term_shape(term: Term) -> tuple[int, ...]:
    return (_BINS,) if len(term) == 1 else (_PAIR_BINS, _PAIR_BINS)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return edges midway between adjacent values: some at quantiles, and some evenly spaced to cover gaps in the data."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    fractions = np.linspace(0, 1, _BINS // 2 - 1)
    candidates = np.concatenate(
        [
            np.quantile(values, fractions),
            distinct[0] + fractions * (distinct[-1] - distinct[0]),
        ]
    )
    upper_indices = np.unique(
        np.clip(np.searchsorted(distinct, candidates, "right"), 1, len(distinct) - 1)
    )
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_three_leaf_tree(sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Greedily fit a tree with up to two splits, and return its per-bin values and its gain."""
    prefix_sums = np.pad(sums.cumsum(axis=1), ((0, 0), (1, 0)))
    splits = np.array([0, _BINS])
    bin_indices = np.arange(_BINS)
    for _ in range(2):
        leaf = np.searchsorted(splits, bin_indices, "right")
        low = prefix_sums[:, splits[leaf - 1]]
        middle = prefix_sums[:, bin_indices]
        high = prefix_sums[:, splits[leaf]]
        splits = np.union1d(
            splits,
            np.argmax(_gain(middle - low) + _gain(high - middle) - _gain(high - low)),
        )
    leaf_sums = np.diff(prefix_sums[:, splits])
    return np.repeat(_leaf_value(leaf_sums), np.diff(splits)), _gain(leaf_sums).sum()


def _fit_four_leaf_tree(sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split on each of two features, and return its per-cell values and its gain."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top_right = top_left[:, :, -1:] - top_left
    bottom_left = top_left[:, -1:, :] - top_left
    quadrants = np.stack(
        [
            top_left,
            top_right,
            bottom_left,
            top_left[:, -1:, -1:] - top_left - top_right - bottom_left,
        ],
        axis=1,
    )
    gains = _gain(quadrants).sum(axis=0)
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    bin_indices = np.arange(_PAIR_BINS)
    return (
        _leaf_value(quadrants[:, :, row, column])[
            2 * (bin_indices > row)[:, None] + (bin_indices > column)
        ],
        gains[row, column],
    )
