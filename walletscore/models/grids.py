"""Precomputed lookup grids for scoring a forest without tree traversal.

Each leaf is a box in predictor space, and both the probability and the Shapley values are sums over
leaves. For any set of leaves, these sums are constant within each cell of the grid defined by the
leaf boundaries, so they are computed once. Scoring a row then takes one lookup per grid.

Shapley values are path-dependent, as in Lundberg, Erion and Lee (2018): a split on a predictor
outside the coalition follows both children, in proportion to their training weight.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import product
from math import factorial, prod

import numpy as np

# Leaf blocks are bisected until they meet this limit, keeping grid size linear in forest size.
CELLS_PER_LEAF = 128

# Arrays with one row per leaf: its bounds (lower, upper], the share of training weight routed to
# it by the splits on each predictor, and its class-1 probability.
Leaves = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# The upper cell edges along each predictor, and a lookup table with one row per cell.
Grid = tuple[list[np.ndarray], np.ndarray]


def cell_edges(leaves: Leaves) -> list[np.ndarray]:
    """Return the sorted upper cell edges for each predictor, derived from the leaf bounds."""
    lower, upper = leaves[:2]
    return [
        np.union1d(bounds, [-np.inf, np.inf])[1:]
        for bounds in np.vstack([lower, upper]).T
    ]


def cell_count(leaves: Leaves) -> int:
    """Return the number of cells in the grid for these leaves."""
    return prod(map(len, cell_edges(leaves)))


def blocks(leaves: Leaves) -> Iterator[Leaves]:
    """Yield contiguous leaf blocks that each fit one grid. Adjacent leaves share most bounds."""
    n_leaves = len(leaves[0])
    if n_leaves == 1 or cell_count(leaves) <= CELLS_PER_LEAF * n_leaves:
        yield leaves
    else:
        yield from blocks(tuple(array[: n_leaves // 2] for array in leaves))
        yield from blocks(tuple(array[n_leaves // 2 :] for array in leaves))


def _coalition_value(
    leaves: Leaves, edges: list[np.ndarray], known: Sequence[bool]
) -> np.ndarray:
    """Sum the leaf values per grid cell, marginalising over predictors that are not ``known``."""
    lower, upper, share, value = leaves
    slices = [
        (
            map(slice, *axis.searchsorted([lower[:, i], upper[:, i]], "right").tolist())
            if known[i]
            else [0] * len(value)
        )
        for i, axis in enumerate(edges)
    ]
    weighted_values = value * share[:, np.logical_not(known)].prod(axis=1)
    total = np.zeros([len(axis) if known[i] else 1 for i, axis in enumerate(edges)])
    for cells, leaf_value in zip(
        zip(*slices, strict=True), weighted_values.tolist(), strict=True
    ):
        total[cells] += leaf_value
    return total


def build_grid(leaves: Leaves, explain: bool) -> Grid:
    """Build a grid of summed leaf values, plus per-predictor Shapley values if ``explain``."""
    edges = cell_edges(leaves)
    n_dims = len(edges)
    full_coalition = (True,) * n_dims
    coalitions = product((False, True), repeat=n_dims) if explain else [full_coalition]
    values = {known: _coalition_value(leaves, edges, known) for known in coalitions}
    columns = [values[full_coalition]]
    for i in range(n_dims if explain else 0):
        marginal_sum = np.zeros_like(values[full_coalition])
        for known in (known for known in values if not known[i]):
            weight = factorial(sum(known)) * factorial(n_dims - sum(known) - 1)
            marginal_sum += weight * (
                values[(*known[:i], True, *known[i + 1 :])] - values[known]
            )
        columns.append(marginal_sum / factorial(n_dims))
    return edges, np.stack([column.ravel() for column in columns], axis=1)


def evaluate_grids(
    grids: Iterable[Grid], edges: list[np.ndarray], rows: np.ndarray
) -> np.ndarray:
    """Sum the grid lookups for each row. Rows must be finite; ``edges`` are the whole forest's."""
    # Snap rows to the forest's edges first, so each grid only searches a few distinct values.
    snapped = [
        np.unique(axis[axis.searchsorted(values)], return_inverse=True)
        for axis, values in zip(edges, rows.T, strict=True)
    ]
    total = 0.0
    for grid_edges, table in grids:
        cell_index = 0
        for axis, (values, inverse_indices) in zip(grid_edges, snapped, strict=True):
            cell_index = cell_index * len(axis) + axis.searchsorted(values).take(
                inverse_indices
            )
        total = total + table.take(cell_index, axis=0)
    return total
