"""K-means with restarts and warm starts, neither of which Spark ML's estimator offers.

Each iteration of Lloyd's algorithm is one grouped aggregation, shared by all starts. As in
k-means||, cold starts are initialised from a weighted summary of bounded size, so they are already
close to convergence and need only a few iterations on the full data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscore.functions.constants import nested_literal

MAX_ROUNDS = 300
TOLERANCE = 1e-4

# In three dimensions, this caps the summary at 110,592 cells regardless of the input.
CELLS_PER_AXIS = 48

# Squared distances below this are floating-point error between equal points.
_SAME_POINT_TOLERANCE = 1e-24


@dataclass(frozen=True, eq=False)
class Clustering:
    """Result of assigning all points to ``centroids``. An empty cluster's mean is its centroid."""

    centroids: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost: float

    @property
    def squared_moves(self) -> np.ndarray:
        """The squared distance from each centroid to its cluster's mean."""
        return ((self.means - self.centroids) ** 2).sum(axis=1)

    @property
    def cost_about_means(self) -> float:
        """The within-cluster sum of squared distances to the cluster means."""
        return max(0.0, self.cost - float(self.sizes @ self.squared_moves))


def squared_distances(point: Sequence[str], centroids: str, count: int) -> str:
    """Build SQL for an array of squared distances from a point to up to ``count`` centroids."""
    sums = (
        " + ".join(
            f"pow({x} - get({centroids}, {i})[{dim}], 2)" for dim, x in enumerate(point)
        )
        for i in range(count)
    )
    return f"array({', '.join(sums)})"


def nearest_centroid_index(distances: str) -> str:
    """Build SQL for the zero-based index of the smallest distance. The lowest index wins ties."""
    return f"int(array_position({distances}, array_min({distances}))) - 1"


def _with_distances(points: DataFrame, starts: Sequence[np.ndarray]) -> DataFrame:
    centroids = nested_literal(
        [start.tolist() for start in starts], "array<array<array<double>>>"
    )
    distances = squared_distances(points.columns, "centroids", max(map(len, starts)))
    per_start = points.select("*", F.posexplode(centroids).alias("start", "centroids"))
    return per_start.withColumn("distances", F.expr(distances))


def run_lloyd_iteration(
    points: DataFrame, starts: Sequence[np.ndarray]
) -> list[Clustering]:
    """Assign points to their nearest centroid for each start. All columns must be coordinates."""
    clusters = (
        _with_distances(points, starts)
        .groupBy("start", F.expr(nearest_centroid_index("distances")).alias("cluster"))
        .agg(F.count("*"), F.sum(F.array_min("distances")), *map(F.avg, points.columns))
    )
    sizes = [np.zeros(len(start), dtype=np.int64) for start in starts]
    means = [start.copy() for start in starts]
    costs = [0.0] * len(starts)
    for start, cluster, size, cost, *mean in sorted(clusters.collect()):
        sizes[start][cluster], means[start][cluster] = size, mean
        costs[start] += cost
    return [
        Clustering(*fields) for fields in zip(starts, sizes, means, costs, strict=True)
    ]


def warm_start(points: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    """Run k-means from ``centroids`` and return the final centroids and the iteration count.

    Stops when the squared centroid shifts sum to at most ``TOLERANCE``, or after ``MAX_ROUNDS``.
    """
    for n_iter in range(1, MAX_ROUNDS + 1):
        (clustering,) = run_lloyd_iteration(points, [centroids])
        centroids = clustering.means
        if clustering.squared_moves.sum() <= TOLERANCE:
            return centroids, n_iter
    return centroids, MAX_ROUNDS


def _farthest_point(points: DataFrame, centroids: np.ndarray) -> np.ndarray | None:
    """Return the point farthest from its nearest centroid, or None if all lie on a centroid."""
    distance = F.array_min("distances")
    candidates = _with_distances(points, [centroids]).filter(
        distance > _SAME_POINT_TOLERANCE
    )
    farthest = (
        candidates.orderBy(distance.desc(), *points.columns)
        .select(*points.columns)
        .first()
    )
    return None if farthest is None else np.array(farthest)


def _next_centroids(points: DataFrame, clustering: Clustering) -> np.ndarray | None:
    """Return the next centroids, reseeding an empty cluster if possible, or None if converged."""
    non_empty = clustering.sizes > 0
    if not non_empty.all():
        farthest = _farthest_point(points, clustering.means[non_empty])
        if farthest is not None:
            reseeded = clustering.means.copy()
            reseeded[non_empty.argmin()] = farthest
            return reseeded
    improvement = clustering.cost - clustering.cost_about_means
    converged = (
        improvement <= TOLERANCE * clustering.cost
        or clustering.squared_moves.max() <= _SAME_POINT_TOLERANCE
    )
    return None if converged else clustering.means


def fit_best_clustering(points: DataFrame, starts: Sequence[np.ndarray]) -> Clustering:
    """Run each start until convergence or ``MAX_ROUNDS`` and return the lowest-cost clustering."""
    converged, unconverged = [], []
    for _ in range(MAX_ROUNDS):
        updates = [
            (fit, _next_centroids(points, fit))
            for fit in run_lloyd_iteration(points, starts)
        ]
        converged += [fit for fit, centroids in updates if centroids is None]
        unconverged = [fit for fit, centroids in updates if centroids is not None]
        starts = [centroids for _, centroids in updates if centroids is not None]
        if not starts:
            break
    return min(converged + unconverged, key=lambda fit: fit.cost_about_means)


@dataclass(frozen=True, eq=False)
class Summary:
    """A weighted summary of the points: the mean and count of each non-empty grid cell."""

    means: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, points: DataFrame, cells_per_axis: int = CELLS_PER_AXIS) -> "Summary":
        """Summarise standardised points on a fixed grid.

        Cells widen with distance from the origin, and the outermost cells are unbounded.
        """
        normalised = (f"(0.5D + {x} / (3 + 2 * abs({x})))" for x in points.columns)
        cell_keys = [
            f"least(floor({x} * {cells_per_axis}), {cells_per_axis - 1})"
            for x in normalised
        ]
        cells = points.groupBy(*map(F.expr, cell_keys)).agg(
            F.count("*"), *map(F.avg, points.columns)
        )
        table = cells.toArrow()
        table = table.sort_by(
            [(name, "ascending") for name in table.column_names[: len(cell_keys)]]
        )
        weights, *means = (
            column.to_numpy() for column in table.columns[len(cell_keys) :]
        )
        return cls(np.column_stack(means), weights.astype(float))

    def _distances(self, centroids: np.ndarray) -> np.ndarray:
        return np.stack(
            [((self.means - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    def _spread_out(self, count: int, rng: np.random.Generator) -> np.ndarray:
        """Choose initial centroids with greedy k-means++.

        Each step samples a few cells by weighted squared distance and adds the lowest-cost one.
        """
        centroids = self.means[
            rng.choice(len(self.means), 1, p=self.weights / self.weights.sum())
        ]
        while len(centroids) < count:
            min_distances = self._distances(centroids).min(axis=0)
            weights = (
                self.weights * min_distances if min_distances.any() else self.weights
            )
            candidates = self.means[
                rng.choice(len(weights), 3, p=weights / weights.sum())
            ]
            candidate_costs = (
                np.minimum(min_distances, self._distances(candidates)) @ self.weights
            )
            centroids = np.vstack([centroids, candidates[candidate_costs.argmin()]])
        return centroids

    def _settle(self, centroids: np.ndarray) -> np.ndarray:
        for _ in range(MAX_ROUNDS):
            assignments = self._distances(centroids).argmin(axis=0)
            member_weights = (
                assignments == np.arange(len(centroids))[:, None]
            ) * self.weights
            sizes = member_weights.sum(axis=1, keepdims=True)
            updated = np.where(
                sizes > 0, member_weights @ self.means / sizes.clip(1), centroids
            )
            if np.array_equal(updated, centroids):
                break
            centroids = updated
        return centroids

    def starts(self, n_clusters: int, n_starts: int, seed: int) -> list[np.ndarray]:
        """Generate initial centroid sets, deduplicating those that converge to the same result."""
        rng = np.random.default_rng(seed)
        candidates = [
            self._settle(self._spread_out(n_clusters, rng)) for _ in range(n_starts)
        ]
        sorted_starts = [start[np.lexsort(start.T)] for start in candidates]
        return list(
            {start.round(12).tobytes(): start for start in sorted_starts}.values()
        )
