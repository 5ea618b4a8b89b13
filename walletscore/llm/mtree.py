"""M-tree index for maximum inner product search (MIPS) over one shard of integer vectors.

The inner product is not a metric, so each vector is augmented with one dimension that makes its
norm equal to the shard's maximum norm. Queries use 0 in that dimension. Ranking by ascending
Euclidean distance is then equivalent to ranking by descending inner product.

The tree is a list of pages, root first. Each entry of an internal page holds a routing vector and
the covering radius of its subtree. Every entry stores its distance to the parent routing vector, so
the triangle inequality can prune it before its distance to the query is computed.
"""

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil
from typing import NamedTuple

import numpy as np

_QUERIES_PER_TRAVERSAL = 64
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# Tolerance relative to the vector norms, so floating-point error in the bounds never prunes a tie.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node in columnar form. ``targets`` are vector ids in a leaf, else page indices."""

    leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row as a float."""
    return np.square(vectors, dtype=float).sum(axis=1)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of integer rows, saturating on int64 overflow."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if abs(left).max(initial=0) * abs(right).max(initial=0) * left.shape[1] < 2**53:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, _LOWEST + 1, _HIGHEST).astype(np.int64)


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Build the tree top-down by sampling routing vectors and assigning each row to the nearest."""
    sq_norms = squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    rng = np.random.default_rng(0)
    pages = []
    pending = [(np.arange(len(ids)), np.zeros(len(ids)))]
    while len(pages) < len(pending):
        rows, parent_dists = pending[len(pages)]
        if len(rows) <= page_size:
            pages.append(
                Page(True, ids[rows], vectors[rows], np.zeros(len(rows)), parent_dists)
            )
            continue
        fanout = min(page_size, ceil(1.5 * len(rows) / page_size))
        pivots = rng.choice(len(rows), fanout, replace=False)
        similarity = points[rows] @ points[rows[pivots]].T
        # Add jitter to spread duplicate vectors evenly across identical pivots.
        similarity += rng.random(similarity.shape) * _TOLERANCE * (1 + sq_norms.max())
        nearest = similarity.argmax(axis=1)
        nearest[pivots] = np.arange(fanout)
        distances = np.sqrt(squared_norms(points[rows] - points[rows[pivots]][nearest]))
        groups = [nearest == pivot for pivot in range(fanout)]
        radii = np.array([distances[group].max() for group in groups])
        children = len(pending) + np.arange(fanout)
        pages.append(
            Page(False, children, vectors[rows[pivots]], radii, parent_dists[pivots])
        )
        pending += [(rows[group], distances[group]) for group in groups]
    return pages


class Walk:
    """A best-first tree traversal, vectorised over a small batch of similar queries."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, max_sq_norm: float, k: int
    ):
        self.query_ids, self._queries = query_ids, queries
        self.scores = np.full((len(queries), k), _LOWEST)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.products_computed = 0
        self._norms = squared_norms(queries) + max_sq_norm
        self._reach = np.full(len(queries), np.inf)

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._norms[query_idx, None] - 2.0 * scores, 0))

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        scores[self.query_ids[query_idx, None] == ids] = _LOWEST
        can_improve = scores.max(axis=1) >= self.scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = np.hstack([self.scores[query_idx], scores[can_improve]])
        ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(ids, (len(query_idx), len(ids)))]
        )
        top_k = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, top_k, 1)
        self.ids[query_idx] = np.take_along_axis(ids, top_k, 1)
        filled_idx = query_idx[self.scores[query_idx, -1] > _LOWEST]
        kth_distances = self._distances(filled_idx, self.scores[filled_idx, -1:])[:, 0]
        self._reach[filled_idx] = kth_distances + _TOLERANCE * np.sqrt(
            self._norms[filled_idx]
        )

    def run(self, pages: list[Page]) -> "Walk":
        """Visit pages in order of distance lower bound, pruning queries that cannot improve."""
        queue = [(0.0, 0, np.arange(len(self._queries)), np.zeros(len(self._queries)))]
        while queue:
            _, page_idx, query_idx, parent_dists = heappop(queue)
            page = pages[page_idx]
            lower_bounds = (
                abs(parent_dists[:, None] - page.parent_distances) - page.radii
            )
            is_candidate = lower_bounds <= self._reach[query_idx, None]
            query_idx = query_idx[is_candidate.any(axis=1)]
            entry_mask = is_candidate.any(axis=0)
            if not len(query_idx):
                continue
            scores = inner_products(self._queries[query_idx], page.vectors[entry_mask])
            self.products_computed += scores.size
            if page.leaf:
                self._keep_best(query_idx, page.targets[entry_mask], scores)
                continue
            subtrees = zip(
                page.targets[entry_mask].tolist(), page.radii[entry_mask], strict=True
            )
            for (child, radius), dists in zip(
                subtrees, self._distances(query_idx, scores).T
            ):
                in_range = dists - radius <= self._reach[query_idx]
                if in_range.any():
                    heappush(
                        queue,
                        (
                            dists.min() - radius,
                            child,
                            query_idx[in_range],
                            dists[in_range],
                        ),
                    )
        return self

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of all matches."""
        is_match = self.scores > _LOWEST
        return (
            np.repeat(self.query_ids, is_match.sum(axis=1)),
            self.ids[is_match],
            self.scores[is_match],
        )


def search(
    pages: list[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[Walk]:
    """Batch queries by their nearest root entry and yield a completed traversal per batch."""
    max_sq_norm = max(squared_norms(page.vectors).max() for page in pages)
    order = np.argsort(
        inner_products(queries, pages[0].vectors).argmax(axis=1), kind="stable"
    )
    for batch_idx in np.array_split(order, ceil(len(order) / _QUERIES_PER_TRAVERSAL)):
        yield Walk(query_ids[batch_idx], queries[batch_idx], max_sq_norm, k).run(pages)
