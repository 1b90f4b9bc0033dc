"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

A row's log-odds are a sum of lookup table entries, with one table per feature and one per
selected feature pair. Cyclic gradient boosting updates each table in turn, using a shallow tree
that splits only on that table's features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

# Added to each leaf's Hessian sum to shrink updates from leaves with few rows.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters.

    Attributes:
        sweeps: Number of boosting rounds. Each round fits one tree per term.
        depth: Tree depth for main effects. Interaction trees split once on each feature.
        pairs: Number of interaction terms to add, selected by highest gain.
    """

    sweeps: int = 60
    learning_rate: float = 0.05
    depth: int = 2
    bins: int = 128
    pairs: int = 8
    pair_bins: int = 16


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds contributions, indexed by the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        """Create a zero-initialised term. `edges` holds the bin edges of all model features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An interpretable binary classifier built from additive lookup tables."""

    intercept: float
    terms: tuple[Term, ...] = ()

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit to 0/1 labels. If either class is absent, the model predicts the smoothed base rate."""
        positives = labels.sum()
        intercept = float(np.log((positives + 1) / (len(labels) - positives + 1)))
        if positives in (0, len(labels)):
            return cls(intercept)
        log_odds = np.full(len(labels), intercept)
        features = range(rows.shape[1])

        main_edges, pair_edges = (
            _quantile_edges(rows, n_bins) for n_bins in (config.bins, config.pair_bins)
        )
        main_terms = [Term.blank((feature,), main_edges) for feature in features]
        _boost(main_terms, rows, labels, log_odds, config, config.depth)

        derivatives = _gradients_and_hessians(labels, log_odds)
        pair_terms = [
            Term.blank(pair, pair_edges) for pair in combinations(features, 2)
        ]
        pair_terms.sort(
            key=lambda term: -_find_best_splits(
                _build_histogram(term, term.cells(rows), derivatives)
            )[0]
        )
        _boost(pair_terms[: config.pairs], rows, labels, log_odds, config, depth=1)
        return cls(intercept, (*main_terms, *pair_terms[: config.pairs]))

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _logistic(log_odds)


def _boost(
    terms: Sequence[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
    depth: int,
) -> None:
    """Run cyclic boosting, updating the term tables and `log_odds` in place."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(config.sweeps):
        for term, cells in zip(terms, cells_by_term):
            histogram = _build_histogram(
                term, cells, _gradients_and_hessians(labels, log_odds)
            )
            step = config.learning_rate * _fit_tree(histogram, depth)
            term.table[...] += step
            log_odds += step.take(cells)


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree to the histogram and return the Newton step of each cell's leaf."""
    gradient, hessian = histogram
    steps = np.full(gradient.shape, gradient.sum() / (hessian.sum() + _L2_PENALTY))
    for region in _find_best_splits(histogram)[1] if depth else ():
        steps[region] = _fit_tree(histogram[:, *region], depth - 1)
    return steps


def _find_best_splits(histogram: np.ndarray) -> tuple[float, list[tuple[slice, ...]]]:
    """Find the best combination of one split per feature and return its gain and regions."""
    if min(histogram.shape[1:]) < 2:
        return 0.0, []
    sums = [histogram]
    for axis in range(1, histogram.ndim):
        cumulative_sums = [part.cumsum(axis) for part in sums]
        left_sums = [np.delete(part, -1, axis) for part in cumulative_sums]
        sums = left_sums + [
            part.take([-1], axis) - left
            for part, left in zip(cumulative_sums, left_sums)
        ]
    gains = sum(gradient**2 / (hessian + _L2_PENALTY) for gradient, hessian in sums)
    splits = np.unravel_index(gains.argmax(), gains.shape)
    return gains.max(), list(
        product(*((slice(split + 1), slice(split + 1, None)) for split in splits))
    )


def _build_histogram(
    term: Term, cells: np.ndarray, derivatives: Sequence[np.ndarray]
) -> np.ndarray:
    totals = [np.bincount(cells, weights, term.table.size) for weights in derivatives]
    return np.reshape(totals, (2, *term.table.shape))


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of the log loss for each row."""
    probabilities = _logistic(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _quantile_edges(rows: np.ndarray, n_bins: int) -> list[np.ndarray]:
    """Compute equal-frequency bin edges per feature, midway between adjacent distinct values."""
    edges = []
    for values in rows.T:
        distinct = np.unique(values)
        quantiles = np.quantile(
            values, np.arange(n_bins - 1) / (n_bins - 1), method="lower"
        )
        lower_indices = np.unique(
            np.searchsorted(distinct, quantiles[quantiles < distinct[-1]])
        )
        edges.append((distinct[lower_indices] + distinct[lower_indices + 1]) / 2)
    return edges
