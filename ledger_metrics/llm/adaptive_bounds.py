"""Nearest-centroid search with adaptive distance bounds (Drake and Hamerly, 2012).

Each point tracks its closest centroids in order, with an upper bound on the distance to the nearest, a lower bound
for each runner-up, and one outer bound for all the rest. When centroids move, the bounds are loosened using the
triangle inequality, and distances are recomputed only where a lower bound no longer exceeds the upper bound.

Points and centroids are integer vectors. Bounds are rounded outwards to integers, and ambiguous cases are resolved
with exact squared distances, so results match an exhaustive search, with ties broken by the lower index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bounds saturate at this value. This is safe because a saturated upper bound never prunes a centroid.
MAX_DISTANCE = np.iinfo(np.int32).max

# The last lower bound is dropped once it prunes the search for less than this fraction of the points.
_MIN_RETENTION_RATIO = 0.02


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute exact squared Euclidean distances along the last axis of two broadcastable arrays."""
    differences = np.subtract(points, centroids, dtype=np.int64)
    return np.einsum("...i,...i->...", differences, differences)


def _floor_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = np.sqrt(squares).astype(np.int64)
    return roots - (roots * roots > squares)


def _ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = _floor_sqrt(squares)
    return roots + (roots * roots < squares)


def compute_centroid_drifts(
    old_centroids: np.ndarray, new_centroids: np.ndarray
) -> np.ndarray:
    """Return the distance each centroid moved, rounded up."""
    return _ceil_sqrt(squared_distances(old_centroids, new_centroids))


def initial_bound_count(n_centroids: int) -> int:
    return min(n_centroids - 1, max(1, n_centroids // 4))


def adapt_bound_count(search_counts: np.ndarray, n_bounds: int) -> int:
    """Return how many lower bounds to keep. ``search_counts[n]`` counts points that just computed ``n`` distances."""
    min_bounds = max(1, (len(search_counts) - 1) // 8)
    while (
        n_bounds > min_bounds
        and search_counts[n_bounds + 1] < _MIN_RETENTION_RATIO * search_counts.sum()
    ):
        n_bounds -= 1
    return n_bounds


@dataclass
class DistanceBounds:
    """Bounds on the distances from a batch of points to the centroids of one codebook.

    Attributes:
        closest: Per point, the index of the nearest centroid followed by those of the runners-up.
        limits: Per point, the upper bound, then the runner-up lower bounds and the outer bound in ascending order.
    """

    closest: np.ndarray
    limits: np.ndarray

    @classmethod
    def unknown(cls, n_points: int, n_bounds: int) -> DistanceBounds:
        """Create initial bounds that force a full search."""
        limits = np.zeros((n_points, n_bounds + 2), np.int64)
        limits[:, 0] = MAX_DISTANCE
        return cls(np.tile(np.arange(n_bounds + 1), (n_points, 1)), limits)

    def loosened(self, drifts: np.ndarray, n_bounds: int) -> DistanceBounds:
        """Return bounds loosened by the centroid ``drifts``. The first dropped lower bound becomes the outer bound."""
        closest = self.closest[:, : n_bounds + 1].astype(np.intp)
        limits = self.limits[:, : n_bounds + 2].astype(np.int64)
        limits[:, 0] += drifts[closest[:, 0]]
        limits[:, 1:-1] -= drifts[closest[:, 1:]]
        limits[:, -1] -= drifts.max()
        limits[:, :0:-1] = np.minimum.accumulate(limits[:, :0:-1], axis=1)
        return DistanceBounds(closest, limits.clip(0, MAX_DISTANCE))

    def settle(self, points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Move each point's nearest centroid to the front and return the number of distances computed per point."""
        n_tracked = self.closest.shape[1]
        n_unpruned = (self.limits[:, 1:] <= self.limits[:, :1]).sum(axis=1)
        for n_bounds in range(1, n_tracked):
            rows = np.flatnonzero(n_unpruned == n_bounds)
            self._measure(
                rows, np.sort(self.closest[rows, : n_bounds + 1]), points, centroids
            )
        rows = np.flatnonzero(n_unpruned == n_tracked)
        self.limits[rows, -1] = MAX_DISTANCE
        self._measure(rows, np.arange(len(centroids))[None], points, centroids)
        return np.select(
            [n_unpruned == 0, n_unpruned == n_tracked],
            [0, len(centroids)],
            n_unpruned + 1,
        )

    def _measure(
        self,
        rows: np.ndarray,
        candidates: np.ndarray,
        points: np.ndarray,
        centroids: np.ndarray,
    ) -> None:
        """Rank ``candidates`` by exact distance and tighten their bounds. They must be in ascending index order."""
        sq_distances = squared_distances(points[rows, None], centroids[candidates])
        order = np.argsort(sq_distances, axis=1, kind="stable")[
            :, : self.limits.shape[1]
        ]
        ranked = np.take_along_axis(
            candidates, order[:, : self.closest.shape[1]], axis=1
        )
        sq_distances = np.take_along_axis(sq_distances, order, axis=1)
        limits = self.limits[rows]
        limits[:, : order.shape[1]] = _floor_sqrt(sq_distances)
        limits[:, 0] = _ceil_sqrt(sq_distances[:, 0])
        limits[:, :0:-1] = np.minimum.accumulate(limits[:, :0:-1], axis=1)
        self.closest[rows, : ranked.shape[1]], self.limits[rows] = ranked, limits.clip(
            0, MAX_DISTANCE
        )
