"""Maximum inner product search within one shard, using a few random projections (Sun et al., 2014).

Vectors are first lifted onto the unit sphere so that a larger inner product corresponds to a smaller
distance. Gaussian projections are 2-stable: two points at distance d have a squared projected distance of
d² times a chi-square variable. A query therefore visits kd-tree leaves in order of projected distance
and verifies their candidates against the original vectors. It terminates early once the next leaf is so far
away that, under the chi-square distribution, it is unlikely to hold a point better than the current k-th best.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from loadprint.llm.kd_tree import KdTree

LEAF_SIZE = 64
# Floating-point tolerance, relative to the unit sphere.
_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile (inverse CDF) at the given probability."""

    def cdf(x: float) -> float:
        powers = (degrees / 2 + i for i in range(int(x) + 200))
        return sum(
            math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class Projection:
    """A Gaussian random projection.

    ``matrix`` has one row per input dimension plus one for the lift coordinate. ``radius`` is the largest
    norm in the index.
    """

    matrix: np.ndarray
    radius: float

    @classmethod
    def drawn(
        cls, input_dim: int, output_dim: int, radius: float, seed: int
    ) -> "Projection":
        """Sample a Gaussian projection from ``input_dim`` to ``output_dim`` dimensions."""
        matrix = np.random.default_rng(seed).standard_normal(
            (input_dim + 1, output_dim)
        )
        # Low-norm vectors differ from the queries mostly in the lift coordinate, so one bad sample for its
        # row could cause all of them to be pruned. Rescale that row to its expected norm.
        matrix[-1] *= math.sqrt(output_dim) / np.linalg.norm(matrix[-1])
        return cls(matrix, radius)

    def of_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        lift = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
        return np.column_stack([scaled, lift]) @ self.matrix

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / norms(vectors)[:, None] @ self.matrix[:-1]

    def reach(
        self, min_scores: np.ndarray, query_norms: np.ndarray, quantile: float
    ) -> np.ndarray:
        """Return the squared projected distances beyond which the chi-square test rules out beating ``min_scores``."""
        return quantile * (
            2 - 2 * (min_scores / query_norms / self.radius) + _TOLERANCE
        )


class Matches(NamedTuple):
    """Per-query ids and scores (best first, padded with ``-inf`` scores) and the number of candidates verified."""

    ids: np.ndarray
    scores: np.ndarray
    verified: np.ndarray


class ShardIndex:
    """One shard's vectors, indexed by a kd-tree over their projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: Projection
    ) -> None:
        points = projection.of_points(vectors)
        self._projection = projection
        self._tree = KdTree(points, max(0, math.ceil(math.log2(len(ids) / LEAF_SIZE))))
        self._tree.shrink_to(points)
        self._leaves = [
            (ids[indices], vectors[indices]) for indices in self._tree.leaves
        ]

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        min_scores: np.ndarray,
        k: int,
        quantile: float,
    ) -> Matches:
        """Return each query's top ``k`` points that meet its minimum score, excluding self-matches by id.

        Queries are processed together, in rounds that cover an increasing number of leaves, so that the
        queries visiting a leaf can score it in one matrix product.
        """
        num_queries = len(queries)
        query_norms = norms(queries)
        sq_distances = self._tree.squared_gaps(self._projection.of_queries(queries))
        leaf_ranks = sq_distances.argsort(axis=1, kind="stable").argsort(axis=1)
        top_k = Matches(
            np.zeros((num_queries, k), np.int64),
            np.full((num_queries, k), -np.inf),
            np.zeros(num_queries, np.int64),
        )
        start, end = 0, 1
        while start < len(self._leaves):
            min_scores = np.maximum(min_scores, top_k.scores[:, -1])
            max_sq_distances = self._projection.reach(min_scores, query_norms, quantile)
            visit_mask = (
                (start <= leaf_ranks)
                & (leaf_ranks < end)
                & (sq_distances <= max_sq_distances[:, None])
            )
            if not visit_mask.any():
                break
            thresholds = min_scores - _TOLERANCE * query_norms * self._projection.radius
            for leaf in np.flatnonzero(visit_mask.any(axis=0)):
                self._verify(
                    leaf,
                    np.flatnonzero(visit_mask[:, leaf]),
                    queries,
                    query_ids,
                    thresholds,
                    top_k,
                )
            start, end = end, 4 * end
        return top_k

    def _verify(
        self,
        leaf: int,
        query_indices: np.ndarray,
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        thresholds: np.ndarray,
        top_k: Matches,
    ) -> None:
        """Score a leaf for the selected queries and merge candidates that meet ``thresholds`` into ``top_k``."""
        ids, vectors = self._leaves[leaf]
        top_k.verified[query_indices] += len(ids)
        candidate_mask = (
            queries[query_indices] @ vectors.T >= thresholds[query_indices, None]
        )
        if query_ids is not None:
            candidate_mask &= query_ids[query_indices, None] != ids
        has_candidates = candidate_mask.any(axis=1)
        query_indices, (rows, columns) = query_indices[has_candidates], np.nonzero(
            candidate_mask[has_candidates]
        )
        if not len(query_indices):
            return
        # Rounding in a matrix product depends on position. Rescore with sequential sums so equal vectors tie exactly.
        exact_scores = (queries[query_indices[rows]] * vectors[columns]).cumsum(axis=1)[
            :, -1
        ]
        slots = np.arange(len(rows)) - np.searchsorted(rows, rows)
        new_ids = np.zeros((len(query_indices), slots.max() + 1), np.int64)
        new_scores = np.full(new_ids.shape, -np.inf)
        new_ids[rows, slots], new_scores[rows, slots] = ids[columns], exact_scores
        all_ids = np.hstack([top_k.ids[query_indices], new_ids])
        all_scores = np.hstack([top_k.scores[query_indices], new_scores])
        order = np.lexsort((all_ids, -all_scores))[:, : top_k.ids.shape[1]]
        top_k.ids[query_indices] = np.take_along_axis(all_ids, order, axis=1)
        top_k.scores[query_indices] = np.take_along_axis(all_scores, order, axis=1)


def norms(vectors: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm, computed without overflow or underflow and clamped to stay above zero."""
    max_abs = np.maximum(np.abs(vectors).max(axis=1), np.finfo(float).tiny)
    return max_abs * np.maximum(np.linalg.norm(vectors / max_abs[:, None], axis=1), 1)
