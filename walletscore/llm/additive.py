"""A generalised additive model with pairwise interactions, for binary classification.

The log-odds are a sum of lookup tables: one per binned feature, and one per selected pair. Cyclic
boosting adds a shallow tree to each table in turn, with a learning rate low enough that feature
order has little effect. Pairs are selected and fitted on the residuals of the main effects.
"""

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 256
PAIR_BINS = 32

_L2_REGULARIZATION = 1.0
_TREE_DEPTH = 2

# Added as one pseudo-observation, so that a model without training data rejects nothing.
_PRIOR = 0.9

Term = tuple[int, ...]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _cell_indices(bins: list[np.ndarray], term: Term) -> np.ndarray:
    """Return each row's index into a term's lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    row_bins, column_bins = (bins[feature] // (BINS // PAIR_BINS) for feature in term)
    return row_bins * PAIR_BINS + column_bins


@dataclass(frozen=True)
class AdditiveModel:
    """A model defined by per-feature bin edges and a lookup table per feature or feature pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(*pair) for pair in zip(self.edges, features.T, strict=True)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[_cell_indices(bins, term)]
        return _sigmoid(log_odds)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges: half at quantiles, and half evenly spaced to cover gaps in the data."""
    if not len(values):
        return values
    fractions = np.linspace(0, 1, BINS // 2 + 1)[1:-1]
    return np.sort(
        np.r_[np.quantile(values, fractions), values.min() + fractions * np.ptp(values)]
    )


def _newton_step(sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's Newton step from its residual and Hessian sums."""
    return sums[0] / (sums[1] + _L2_REGULARIZATION)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _newton_step(sums)


def _min_gain(n_rows: int) -> float:
    """Return the minimum split gain. More rows give more candidate splits that could fit noise."""
    return max(1.0, np.log1p(n_rows) / 2)


def _middle_argmax(gains: np.ndarray) -> int:
    """Return the best split's index. Empty bins cause ties; the middle has the widest margin."""
    best_indices = np.flatnonzero(gains >= gains.max() - 1e-9)
    return int(best_indices[len(best_indices) // 2])


def _fit_feature_tree(
    sums: np.ndarray, min_gain: float, depth: int
) -> tuple[float, np.ndarray]:
    """Fit a shallow tree on one feature's bins; return its root split gain and per-bin values."""
    total = sums.sum(axis=1, keepdims=True)
    left_sums = sums.cumsum(axis=1)[:, :-1]
    gains = _leaf_gain(left_sums) + _leaf_gain(total - left_sums) - _leaf_gain(total)
    if not depth or gains.max(initial=0) < min_gain:
        return 0.0, np.full(sums.shape[1], _newton_step(total))
    children = np.split(sums, [_middle_argmax(gains) + 1], axis=1)
    return gains.max(), np.concatenate(
        [_fit_feature_tree(child, min_gain, depth - 1)[1] for child in children]
    )


def _fit_pair_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a tree that splits each feature of a pair once; return its gain and per-cell values."""
    top_left = sums.reshape(2, PAIR_BINS, PAIR_BINS).cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = [
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    ]
    gains = sum(map(_leaf_gain, quadrants)) - _leaf_gain(total)
    row, column = divmod(_middle_argmax(gains), PAIR_BINS)
    leaf_values = np.array(
        [_newton_step(quadrant[:, row, column]) for quadrant in quadrants]
    )
    bin_ids = np.arange(PAIR_BINS)
    return (
        gains.max(),
        leaf_values[2 * (bin_ids[:, None] > row) + (bin_ids > column)].ravel(),
    )


class _Booster:
    def __init__(self, model: AdditiveModel, features: np.ndarray, labels: np.ndarray):
        self._tables = model.tables
        self._bins = model.bins(features)
        self._labels = labels
        self._log_odds = np.zeros(len(labels))
        self._min_gain = _min_gain(len(labels))
        self._shift(model.intercept)

    def _shift(self, delta: np.ndarray | float) -> None:
        self._log_odds += delta
        probabilities = _sigmoid(self._log_odds)
        self._slopes = (
            self._labels - probabilities,
            probabilities * (1 - probabilities),
        )

    def best_tree(self, term: Term) -> tuple[float, np.ndarray]:
        is_main_effect = len(term) == 1
        cells = _cell_indices(self._bins, term)
        n_cells = BINS if is_main_effect else PAIR_BINS**2
        sums = np.array(
            [np.bincount(cells, derivative, n_cells) for derivative in self._slopes]
        )
        return (
            _fit_feature_tree(sums, self._min_gain, _TREE_DEPTH)
            if is_main_effect
            else _fit_pair_tree(sums)
        )

    def cycle(self, terms: list[Term], max_rounds: int, learning_rate: float) -> None:
        for _ in range(max_rounds):
            improved = False
            for term in terms:
                gain, tree = self.best_tree(term)
                if gain >= self._min_gain:
                    self._tables[term] = (
                        self._tables.get(term, 0) + learning_rate * tree
                    )
                    self._shift(learning_rate * tree[_cell_indices(self._bins, term)])
                    improved = True
            if not improved:
                return


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    max_pairs: int = 8,
    max_rounds: int = 200,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit a model on finite features and 0/1 labels. Empty input gives a constant model."""
    base_rate = (labels.sum() + _PRIOR) / (len(labels) + 1)
    model = AdditiveModel(
        float(np.log(base_rate / (1 - base_rate))),
        list(map(_compute_bin_edges, features.T)),
    )
    booster = _Booster(model, features, labels)
    columns = range(features.shape[1])
    booster.cycle([(column,) for column in columns], max_rounds, learning_rate)
    ranked_pairs = sorted(
        combinations(columns, 2), key=lambda pair: -booster.best_tree(pair)[0]
    )
    booster.cycle(ranked_pairs[:max_pairs], max_rounds, learning_rate)
    return model
