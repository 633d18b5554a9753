"""Exact best-first KD-tree search over the vectors of one shard."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128
# Nearby queries traverse the tree in batches, so that each step is a matrix product.
_QUERY_BATCH_SIZE = 128


class Metric(NamedTuple):
    """Functions for query-to-point scores and their upper bounds over a bounding box."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bounds: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


METRICS = {
    "inner_product": Metric(
        lambda queries, points: queries @ points.T,
        lambda queries, low, high: queries @ low
        + np.maximum(queries, 0) @ (high - low),
    ),
    "euclidean": Metric(
        lambda queries, points: (
            2 * queries @ points.T
            - _squared_norms(queries)[:, None]
            - _squared_norms(points)
        ),
        lambda queries, low, high: -_squared_norms(
            queries - np.clip(queries, low, high)
        ),
    ),
}


class KDNode(NamedTuple):
    """A tree node with its point indices, minimum bounding box and child nodes, if any."""

    members: np.ndarray
    low: np.ndarray
    high: np.ndarray
    halves: tuple


def build_tree(
    points: np.ndarray, leaf_size: int, indices: np.ndarray | None = None
) -> KDNode:
    """Recursively split at the median of the widest dimension until nodes fit ``leaf_size``."""
    indices = np.arange(len(points)) if indices is None else indices
    node_points = points[indices]
    low = node_points.min(axis=0)
    high = node_points.max(axis=0)
    if len(indices) <= leaf_size:
        return KDNode(indices, low, high, ())
    mid = len(indices) // 2
    partitioned = indices[np.argpartition(node_points[:, np.argmax(high - low)], mid)]
    children = (
        build_tree(points, leaf_size, child_indices)
        for child_indices in np.split(partitioned, [mid])
    )
    return KDNode(indices, low, high, tuple(children))


def iter_leaves(node: KDNode) -> Iterator[KDNode]:
    """Yield the leaves of the subtree rooted at ``node``."""
    if not node.halves:
        yield node
    for child in node.halves:
        yield from iter_leaves(child)


class KDTree:
    """Index over points and their ids for exact top-k search."""

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        metric: Metric,
        leaf_size: int = LEAF_SIZE,
    ) -> None:
        self._ids = ids
        self._points = points
        self._metric = metric
        self._root = build_tree(points, leaf_size)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        exclude_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and ids of each query's top ``k`` points, breaking ties by smaller id.

        Each query skips points that score below its ``min_scores`` entry or match its
        ``exclude_ids`` entry. Unfilled result slots have a score of negative infinity.
        """
        scores = np.empty((len(queries), k), queries.dtype)
        ids = np.empty((len(queries), k), np.int64)
        for batch, *_ in iter_leaves(build_tree(queries, _QUERY_BATCH_SIZE)):
            batch_exclude_ids = None if exclude_ids is None else exclude_ids[batch]
            scores[batch], ids[batch] = self._walk(
                queries[batch], k, min_scores[batch], batch_exclude_ids
            )
        return scores, ids

    def _walk(
        self,
        queries: np.ndarray,
        k: int,
        cutoffs: np.ndarray,
        exclude_ids: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse best-first, pruning nodes whose upper bound is below a query's cutoff score."""
        best_scores = np.full((len(queries), k), -np.inf, queries.dtype)
        best_ids = np.zeros((len(queries), k), np.int64)
        # Bounds and scores round differently, so add a tolerance to avoid pruning ties.
        max_abs = max(
            np.abs(array).max() for array in (queries, self._root.low, self._root.high)
        )
        tolerance = 8 * np.finfo(queries.dtype).eps * (queries.shape[1] * max_abs) ** 2

        tiebreaker = count()
        frontier = [
            (-np.inf, next(tiebreaker), self._root, np.arange(len(queries)), np.inf)
        ]
        while frontier:
            *_, node, query_indices, bounds = heapq.heappop(frontier)
            active = query_indices[bounds >= cutoffs[query_indices]]
            if not active.size:
                continue
            for child in node.halves:
                bounds = (
                    self._metric.bounds(queries[active], child.low, child.high)
                    + tolerance
                )
                heapq.heappush(
                    frontier, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )
            if node.halves:
                continue

            ids = self._ids[node.members]
            scores = self._metric.scores(queries[active], self._points[node.members])
            is_candidate = scores >= cutoffs[active, None]
            if exclude_ids is not None:
                is_candidate &= ids != exclude_ids[active, None]
            row_mask = is_candidate.any(axis=1)
            col_mask = is_candidate.any(axis=0)
            active = active[row_mask]
            scores = np.where(is_candidate, scores, -np.inf)[row_mask][:, col_mask]
            ids = np.hstack(
                [best_ids[active], np.broadcast_to(ids[col_mask], scores.shape)]
            )
            scores = np.hstack([best_scores[active], scores])
            order = np.lexsort((ids, -scores))[:, :k]
            best_scores[active] = np.take_along_axis(scores, order, axis=1)
            best_ids[active] = np.take_along_axis(ids, order, axis=1)
            cutoffs[active] = np.maximum(cutoffs[active], best_scores[active, -1])
        return best_scores, best_ids
