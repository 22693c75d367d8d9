"""In-memory M-tree (Ciaccia, Patella and Zezula, 1997) for per-task maximum inner product search.

Each vector is augmented with one extra coordinate so that all vectors have the same norm. Queries
use 0 for that coordinate, so Euclidean distance strictly decreases as the inner product increases.
"""

import heapq
import math
from dataclasses import dataclass
from itertools import count

import numpy as np

# Sentinel child page for leaf entries, which have no subtree.
NO_CHILD = -1

# Queries whose lower bounds for a page are within this fraction of its radius visit it as a batch.
_TOGETHER = 0.25
# Bounds are relaxed by this fraction of the norms involved so that rounding never prunes a tie.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MTree:
    """An M-tree stored as parallel arrays of entries, sorted by page. Page 0 is the root.

    Each entry holds a vector, its id, its augmented coordinate (`lift`), the distance to its
    parent routing entry, its child page, and the covering radius of that subtree.
    """

    page: np.ndarray
    id: np.ndarray
    vector: np.ndarray
    lift: np.ndarray
    parent_distance: np.ndarray
    child: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> "MTree":
        """Bulk-load the tree top-down, splitting oversized pages around farthest-first pivots."""
        squared_norms = _squared_norms(vectors)
        lifts = np.sqrt(squared_norms.max() - squared_norms)
        points = np.column_stack([vectors, lifts])
        pages, entries = [(np.arange(len(ids)), None)], []
        for page, (members, parent) in enumerate(pages):
            centers = members
            children = [NO_CHILD] * len(members)
            radii = [0.0] * len(members)
            if len(members) > page_size:
                groups = [
                    members[group]
                    for group in _split_by_pivots(points[members], page_size)
                ]
                centers = np.array(
                    [group[_nearest_to_centroid(points[group])] for group in groups]
                )
                children = range(len(pages), len(pages) + len(groups))
                subtrees = list(zip(groups, centers))
                radii = [
                    _distances(points[group], points[center]).max()
                    for group, center in subtrees
                ]
                pages += subtrees
            parent_dists = (
                _distances(points[centers], points[parent])
                if page
                else [0.0] * len(centers)
            )
            entries.append(
                ([page] * len(centers), centers, parent_dists, children, radii)
            )
        page, rows, parent_dists, children, radii = map(np.concatenate, zip(*entries))
        return cls(
            page, ids[rows], vectors[rows], lifts[rows], parent_dists, children, radii
        )

    def entries_of(self, page: int) -> np.ndarray:
        return np.arange(*np.searchsorted(self.page, [page, page + 1]))


class BestFirstSearch:
    """Best-first top-`k` search for a batch of queries, excluding vectors with the query's own id.

    The priority queue orders pages by the smallest distance lower bound of their pending queries.
    `min_scores` sets a score threshold for each query, which allows pruning from the root onward.
    `computed` counts the inner products that were evaluated after pruning.
    """

    def __init__(
        self,
        tree: MTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | None = None,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._floors = (
            np.full(len(queries), -np.inf) if min_scores is None else min_scores
        )
        max_squared_norm = _squared_norms(tree.vector).max()
        self._squares = _squared_norms(queries) + max_squared_norm
        self._rounding = _ROUNDING_TOLERANCE * np.sqrt(self._squares)
        # Floating-point products are much faster, and just as exact while all sums are below 2 ** 53.
        self._number = np.float64 if self._squares.max() < 2**53 else queries.dtype
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.zeros((len(queries), k), self._number)
        self._found = np.zeros(len(queries), np.int64)
        # Pruning radius per query: initially set by its minimum score, later by its k-th best match.
        self._reach = (
            self._distance(np.arange(len(queries)), self._floors) + self._rounding
        )
        self._queue: list[tuple] = []
        self._order = count()
        self.computed = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, vector id and score of every match."""
        all_queries = np.arange(len(self._queries))
        self._open(0, all_queries, np.zeros(len(all_queries)))
        while self._queue:
            lower_bound, _, entry, queries, distances = heapq.heappop(self._queue)
            radius = self._tree.radius[entry]
            in_range = distances - radius <= self._reach[queries]
            in_batch = in_range & (
                distances - radius <= max(lower_bound, 0) + _TOGETHER * radius
            )
            self._enqueue(
                entry, queries[in_range > in_batch], distances[in_range > in_batch]
            )
            if in_batch.any():
                self._open(
                    self._tree.child[entry], queries[in_batch], distances[in_batch]
                )
        filled = np.arange(self._ids.shape[1]) < self._found[:, None]
        scores = self._scores[filled].astype(self._queries.dtype)
        return np.repeat(self._query_ids, self._found), self._ids[filled], scores

    def _enqueue(self, entry: int, queries: np.ndarray, distances: np.ndarray) -> None:
        if len(queries):
            lower_bound = distances.min() - self._tree.radius[entry]
            heapq.heappush(
                self._queue, (lower_bound, next(self._order), entry, queries, distances)
            )

    def _open(self, page: int, queries: np.ndarray, parent_dists: np.ndarray) -> None:
        tree = self._tree
        entries = self._tree.entries_of(page)
        is_leaf = tree.child[entries[0]] == NO_CHILD
        # Triangle inequality: distances to the parent give a lower bound on query-entry distance.
        bounds = (
            np.abs(parent_dists[:, None] - tree.parent_distance[entries])
            - tree.radius[entries]
        )
        is_candidate = bounds <= self._reach[queries, None]
        queries = queries[is_candidate.any(axis=1)]
        entries = entries[is_candidate.any(axis=0)]
        scores = np.matmul(
            self._queries[queries], tree.vector[entries].T, dtype=self._number
        )
        self.computed += scores.size
        if is_leaf:
            self._offer(queries, tree.id[entries], scores)
            return
        for entry, distances in zip(entries, self._distance(queries, scores.T)):
            in_range = distances - tree.radius[entry] <= self._reach[queries]
            self._enqueue(entry, queries[in_range], distances[in_range])

    def _distance(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[queries] - 2.0 * scores, 0))

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a leaf's scores into each query's top k, breaking ties by the smaller id."""
        k = self._ids.shape[1]
        is_candidate = (scores >= self._scores[queries, -1:]) | (
            self._found[queries, None] < k
        )
        is_candidate &= scores >= self._floors[queries, None]
        rows, columns = np.nonzero(
            is_candidate & (ids != self._query_ids[queries, None])
        )
        affected = np.unique(queries[rows])
        filled = np.arange(k) < self._found[affected, None]
        query_idx = np.concatenate(
            [np.repeat(affected, self._found[affected]), queries[rows]]
        )
        ids = np.concatenate([self._ids[affected][filled], ids[columns]])
        scores = np.concatenate([self._scores[affected][filled], scores[rows, columns]])
        order = np.lexsort((ids, -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k, rank = order[rank < k], rank[rank < k]
        self._ids[query_idx[top_k], rank], self._scores[query_idx[top_k], rank] = (
            ids[top_k],
            scores[top_k],
        )
        np.maximum.at(self._found, query_idx[top_k], rank + 1)
        full = affected[self._found[affected] == k]
        self._reach[full] = (
            self._distance(full, self._scores[full, -1]) + self._rounding[full]
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - point))


def _nearest_to_centroid(points: np.ndarray) -> int:
    return _distances(points, points.mean(axis=0)).argmin()


def _split_by_pivots(points: np.ndarray, page_size: int) -> list[np.ndarray]:
    """Partition points into at most `page_size` groups using farthest-first pivot selection."""
    num_pivots = min(page_size, math.ceil(1.5 * len(points) / page_size))
    # All points have the same norm, so the nearest pivot is the one with the largest inner product.
    best_scores = points @ points[0]
    labels = np.zeros(len(points), np.int64)
    for pivot in range(1, num_pivots):
        pivot_scores = points @ points[best_scores.argmin()]
        labels[pivot_scores > best_scores] = pivot
        best_scores = np.maximum(best_scores, pivot_scores)
    if np.bincount(labels).max() > 0.9 * len(points):
        # Split evenly: pivots cannot separate duplicates, and a dense cluster would shrink too slowly.
        return np.array_split(np.lexsort((best_scores, labels)), num_pivots)
    return [np.flatnonzero(labels == pivot) for pivot in np.unique(labels)]
