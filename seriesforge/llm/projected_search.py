"""Approximate nearest neighbour search of one shard using random projections, run within a task.

Based on Sun, Wang, Qin, Zhang and Lin, "SRS" (2014). Under m Gaussian projections, the ratio of
projected to true squared distance is chi-square distributed with m degrees of freedom. A point
whose squared projected distance exceeds ``reach`` times the k-th best squared distance therefore
beats the k-th best with a probability of only 1 - confidence, so the search can terminate early.
"""

import math
from dataclasses import dataclass

import numpy as np

from seriesforge.llm.kd_tree import KdTree

_LEAF_POINTS = 128
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Projection:
    """A Gaussian random projection and the chi-square quantile used for early termination."""

    directions: np.ndarray
    reach: float

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Project the vectors, L2-normalised so that distance reflects cosine similarity."""
        scaled, norms = rescale_with_norms(vectors)
        return scaled @ self.directions / norms[:, None]

    def radius(self, kth_cosine: np.ndarray) -> np.ndarray:
        """Return the squared projected distance beyond which the search can terminate."""
        return self.reach * (2 - 2 * kth_cosine) + _ROUNDING_TOLERANCE


class Shard:
    """A shard of vectors, indexed by a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        self._ids, self._projection = ids, projection
        self._vectors, self._lengths = rescale_with_norms(vectors)
        points = projection.of(vectors)
        self._tree = KdTree(points, _LEAF_POINTS)
        # Pad leaves to equal size with a NaN sentinel that is never within the search radius.
        self._leaves = np.full(
            (len(self._tree.members), len(self._tree.members[-1])), len(ids)
        )
        for leaf, members in zip(self._leaves, self._tree.members, strict=True):
            leaf[: len(members)] = members
        self._leaf_points = np.vstack([points, np.full(points.shape[1], np.nan)])[
            self._leaves
        ]

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, min_cosines: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k ids and cosines; missing results have a cosine of -inf.

        Each query visits the leaves nearest first. ``min_cosines`` holds a lower bound per query:
        a cosine that k rows in other shards are known to reach.
        """
        points, (vectors, norms) = self._projection.of(vectors), rescale_with_norms(
            vectors
        )
        leaf_distances = self._tree.gaps(points)
        all_queries = np.arange(len(ids))
        top_ids = np.zeros((len(ids), k), np.int64)
        top_cosines = np.full((len(ids), k), -np.inf)
        for leaves in np.argsort(leaf_distances, axis=1, kind="stable").T:
            kth_cosine = np.maximum(min_cosines, top_cosines[:, -1])
            radius = self._projection.radius(kth_cosine)
            active = np.flatnonzero(leaf_distances[all_queries, leaves] <= radius)
            if not len(active):
                break
            offsets = self._leaf_points[leaves[active]] - points[active, None]
            squared_distances = np.einsum("qpd,qpd->qp", offsets, offsets)
            active_idx, point_idx = np.nonzero(
                squared_distances <= radius[active, None]
            )
            query_idx = active[active_idx]
            row_idx = self._leaves[leaves[active[active_idx]], point_idx]
            dot_products = np.einsum(
                "pd,pd->p", vectors[query_idx], self._vectors[row_idx]
            )
            cosines = dot_products / (norms[query_idx] * self._lengths[row_idx])
            is_candidate = (cosines >= kth_cosine[query_idx]) & (
                self._ids[row_idx] != ids[query_idx]
            )
            _update_top_k(
                top_ids,
                top_cosines,
                query_idx[is_candidate],
                self._ids[row_idx[is_candidate]],
                cosines[is_candidate],
            )
        return top_ids, top_cosines


def rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, rescaled by powers of two to avoid overflow, and their L2 norms."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled, np.sqrt(np.einsum("pd,pd->p", scaled, scaled))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse chi-square CDF by bisection on its incomplete gamma series."""

    def cdf(value: float) -> float:
        half = value / 2
        shapes = (dof / 2 + term for term in range(int(value) + 200))
        return sum(
            math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes
        )

    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _update_top_k(
    top_ids: np.ndarray,
    top_cosines: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    cosines: np.ndarray,
) -> None:
    """Merge verified candidates into each query's top k in place, breaking ties by smaller id."""
    updated_queries = np.unique(query_idx)
    k = top_cosines.shape[1]
    query_idx = np.append(np.repeat(updated_queries, k), query_idx)
    ids = np.append(top_ids[updated_queries], ids)
    cosines = np.append(top_cosines[updated_queries], cosines)
    order = np.lexsort((ids, -cosines, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
    ]
    top_ids[updated_queries], top_cosines[updated_queries] = (
        ids[top_idx],
        cosines[top_idx],
    )
