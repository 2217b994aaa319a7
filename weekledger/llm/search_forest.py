"""Random-projection trees over a bounded number of vectors, searched with a shared priority queue."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np

CALIBRATION_ROWS = 64

_QUERIES_PER_PRODUCT = 32


class SearchForest:
    """A random-projection forest for approximate nearest-neighbour search over the rows of a matrix.

    Each split node has a unit normal, the median projection onto it and two children. Splits and leaves are indexed
    separately, and a child or root that refers to leaf ``n`` is encoded as ``~n``.
    """

    def __init__(self, points: np.ndarray, trees: int, leaf_size: int) -> None:
        self._n_rows = len(points)
        self._leaf_size = leaf_size
        self._random = np.random.default_rng(trees)
        self._leaves: list[np.ndarray] = []
        self._children: list[tuple[int, int]] = []
        splits = []
        self._roots = sorted(
            self._grow(points, np.arange(len(points)), splits) for _ in range(trees)
        )
        self._normals = np.reshape(
            [normal for normal, _ in splits], (-1, points.shape[1])
        )
        self._medians = np.array([median for _, median in splits])

    def _grow(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        splits: list[tuple[np.ndarray, float]],
    ) -> int:
        if len(rows) <= self._leaf_size:
            self._leaves.append(rows)
            return ~(len(self._leaves) - 1)
        normal = self._random.standard_normal(points.shape[1])
        normal /= np.linalg.norm(normal)
        projections = points[rows] @ normal
        mid = len(rows) // 2
        order = np.argpartition(projections, [mid - 1, mid])
        left, right = (
            self._grow(points, rows[part], splits)
            for part in (order[:mid], order[mid:])
        )
        self._children.append((left, right))
        splits.append((normal, projections[order[mid - 1 : mid + 1]].mean()))
        return len(splits) - 1

    @property
    def has_cuts(self) -> bool:
        return bool(self._children)

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that each point falls into in the first tree."""
        leaf_ids = np.zeros(len(points), dtype=np.int64)
        stack = [(self._roots[0], np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if node < 0:
                leaf_ids[rows] = ~node
            elif len(rows):
                below_median = points[rows] @ self._normals[node] < self._medians[node]
                stack += zip(
                    self._children[node], (rows[below_median], rows[~below_median])
                )
        return leaf_ids

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees, ordered by the query's summed squared distances to the hyperplanes crossed."""
        margins = (self._normals @ query - self._medians).tolist()
        children = self._children
        queue = [(0.0, root) for root in self._roots]
        while queue:
            cost, node = heappop(queue)
            while node >= 0:
                margin, (node, sibling) = margins[node], children[node]
                if margin >= 0:
                    node, sibling = sibling, node
                heappush(queue, (cost + margin * margin, sibling))
            yield ~node

    def candidates(
        self, query: np.ndarray, n_leaves: int, min_candidates: int
    ) -> np.ndarray:
        """Return sorted row indices from the best ``n_leaves`` leaves, visiting more to reach ``min_candidates``."""
        seen = np.zeros(self._n_rows, dtype=bool)
        leaves = (self._leaves[leaf] for leaf in self.leaves(query))
        seen[np.concatenate(list(islice(leaves, n_leaves)))] = True
        while np.count_nonzero(seen) < min(min_candidates, len(seen)):
            seen[next(leaves)] = True
        return np.flatnonzero(seen)

    def leaves_needed(self, points: np.ndarray, k: int, recall: float) -> int:
        """Estimate how many leaves to visit to reach ``recall``, using a sample of the indexed points as queries."""
        all_rows, hit_ranks = np.arange(len(points)), []
        sample_rows = self._random.permutation(all_rows)[:CALIBRATION_ROWS]
        other_rows = (np.delete(all_rows, row) for row in sample_rows)
        for row, (neighbours, _) in zip(
            sample_rows, find_top_k(points, points[sample_rows], other_rows, k)
        ):
            missing = set(neighbours.tolist())
            for rank, leaf in enumerate(self.leaves(points[row]), 1):
                hits = missing.intersection(self._leaves[leaf].tolist())
                hit_ranks += [rank] * len(hits)
                missing -= hits
                if not missing:
                    break
        return math.ceil(np.quantile(hit_ranks or [1], recall))


def find_top_k(
    points: np.ndarray, queries: np.ndarray, candidates: Iterable[np.ndarray], k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``k`` nearest candidate rows and their exact distances for each query.

    Candidate rows must be in ascending order. One matrix product estimates the distances for a batch of queries. Exact
    distances are then computed only for the candidates that could be in the top ``k`` given the rounding error.
    """
    squared_norms = np.einsum("ij,ij->i", points, points)
    candidates = iter(candidates)
    rel_tolerance = 4 * (points.shape[1] + 4) * np.finfo(np.float64).eps
    for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
        batch = queries[start : start + _QUERIES_PER_PRODUCT]
        batch_candidates = list(islice(candidates, len(batch)))
        candidate_mask = np.zeros(len(points), dtype=bool)
        for rows in batch_candidates:
            candidate_mask[rows] = True
        row_to_column = np.cumsum(candidate_mask) - 1
        for query, rows, dot_products in zip(
            batch, batch_candidates, batch @ points[candidate_mask].T
        ):
            if len(rows) > k:
                squared_norm_sums = squared_norms[rows] + query @ query
                estimates = squared_norm_sums - 2 * dot_products[row_to_column[rows]]
                tolerance = rel_tolerance * squared_norm_sums
                rows = rows[
                    ~(
                        estimates - tolerance
                        > np.partition(estimates + tolerance, k - 1)[k - 1]
                    )
                ]
            diffs = points[rows] - query
            distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            top_k = np.argsort(distances, kind="stable")[:k]
            yield rows[top_k], distances[top_k]
