"""Query-aware LSH (QALSH) with collision counting, for one shard of vectors within a task.

See Huang et al., "Query-aware locality-sensitive hashing for approximate nearest neighbor
search" (2015). Each hash function is one random projection, stored as a sorted array. A vector
collides with a query if it lies in a window centred on the query's projection. Widening the
windows simulates a larger radius (virtual rehashing) and scans only the newly covered entries.
"""

import math
from dataclasses import dataclass

import numpy as np

from meterflow.llm.ragged import concat_ranges


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters. At radius ``r``, a window extends ``half_width * r`` each side of the query.

    A vector becomes a candidate for exact distance verification once its collision count is within
    ``slack`` standard deviations of the expected count at distance ``r``. Higher slack improves
    recall but produces more candidates.
    """

    projections: int = 128
    half_width: float = 1.1
    slack: float = 1.5
    least_growth: float = 1.1
    seed: int = 0

    @property
    def threshold(self) -> int:
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return max(
            1, math.floor(self.projections * collision_prob - self.slack * stddev)
        )

    def directions(self, dimensions: int) -> np.ndarray:
        """Generate random projection vectors with norm ``sqrt(dimensions)``, one per row.

        They are orthogonal as far as the dimensionality allows, reducing collision count variance.
        """
        rng = np.random.default_rng(self.seed)
        shape = (dimensions, min(dimensions, self.projections))
        num_bases = math.ceil(self.projections / dimensions)
        bases = [np.linalg.qr(rng.standard_normal(shape)).Q.T for _ in range(num_bases)]
        return np.vstack(bases)[: self.projections] * math.sqrt(dimensions)


class CollisionIndex:
    """LSH index that stores one sorted array of projected vectors per projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashing: LshConfig):
        self._ids = ids
        self._vectors = vectors
        self._hashing = hashing
        self._directions = hashing.directions(vectors.shape[1])
        projected = self._directions @ vectors.T
        self._order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, self._order, axis=1)
        self.verified = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, count: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and distances of each query's ``count`` approximate nearest neighbours.

        Results are sorted by distance. A query stops when ``count`` verified vectors lie within its
        radius, or when its windows cover the whole index. Vectors with the query's id are excluded.
        """
        centres = queries @ self._directions.T
        states = [_QueryState(self._ids == query_id, count) for query_id in query_ids]
        low = high = self._positions(centres, "left")
        active, radii = np.arange(len(queries)), np.zeros(len(queries))
        while len(active):
            # The epsilon term lets exact duplicates of a query collide despite rounding errors.
            half_widths = self._hashing.half_width * radii + 1e-12 * np.abs(
                centres
            ).max(axis=1)
            new_low = self._positions(centres - half_widths[:, None], "left")
            new_high = self._positions(centres + half_widths[:, None], "right")
            for row, query_idx in enumerate(active):
                new_entries = self._entries(
                    new_low[row], low[row], high[row], new_high[row]
                )
                candidates = states[query_idx].collide(
                    new_entries, self._hashing.threshold
                )
                if len(candidates):
                    self.verified += len(candidates)
                    distances = euclidean_distances(
                        self._vectors[candidates], queries[query_idx]
                    )
                    states[query_idx].offer(self._ids[candidates], distances)

            bounds = np.array([states[query_idx].bound for query_idx in active])
            is_active = (bounds > radii) & (new_high - new_low < len(self._ids)).any(
                axis=1
            )
            active, centres = active[is_active], centres[is_active]
            low = new_low[is_active]
            high = new_high[is_active]
            growth = [
                states[query_idx].shortfall(self._hashing.threshold)
                for query_idx in active
            ]
            new_radii = np.maximum(
                growth * radii[is_active], self._next_entries(centres, low, high)
            )
            radii = np.minimum(
                new_radii * self._hashing.least_growth, bounds[is_active]
            )
        return [(state.ids, state.distances) for state in states]

    def _positions(self, values: np.ndarray, side: str) -> np.ndarray:
        positions = [
            np.searchsorted(*pair, side) for pair in zip(self._sorted, values.T)
        ]
        return np.column_stack(positions)

    def _entries(
        self,
        new_low: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        new_high: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of vectors newly covered by a query's windows, once per window."""
        row_offsets = np.arange(len(low)) * len(self._ids)
        starts = np.concatenate([row_offsets + new_low, row_offsets + high])
        return self._order.take(
            concat_ranges(starts, np.concatenate([low - new_low, new_high - high]))
        )

    def _next_entries(
        self, centres: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return, for each query, the radius at which half of its windows gain another entry."""
        rows = np.arange(len(self._sorted))
        size = len(self._ids)
        gap_below = np.where(low > 0, centres - self._sorted[rows, low - 1], np.inf)
        gap_above = np.where(
            high < size, self._sorted[rows, high % size] - centres, np.inf
        )
        return (
            np.median(np.minimum(gap_below, gap_above), axis=1)
            / self._hashing.half_width
        )


class _QueryState:
    """Tracks one query's collision counts and the nearest neighbours verified so far."""

    def __init__(self, excluded: np.ndarray, count: int):
        self._collisions = np.zeros(len(excluded), np.int16)
        self._unverified = ~excluded
        self._count = count
        self.ids = np.empty(0, np.int64)
        self.distances = np.empty(0)

    @property
    def bound(self) -> float:
        return self.distances[-1] if len(self.distances) == self._count else math.inf

    def collide(self, new_entries: np.ndarray, threshold: int) -> np.ndarray:
        """Update collision counts and return the indices that just reached the threshold."""
        self._collisions += np.bincount(
            new_entries, minlength=len(self._collisions)
        ).astype(np.int16)
        candidates = np.flatnonzero((self._collisions >= threshold) & self._unverified)
        self._unverified[candidates] = False
        return candidates

    def shortfall(self, threshold: int) -> float:
        """Return the factor by which the top collision counts must grow to reach the threshold.

        Counts grow no faster than the radius, so scaling it by this factor barely overshoots.
        """
        k = min(self._count + 1, len(self._collisions))
        return max(1.0, threshold / max(1, np.partition(self._collisions, -k)[-k]))

    def offer(self, ids: np.ndarray, distances: np.ndarray) -> None:
        in_range = distances <= self.bound
        ids = np.append(self.ids, ids[in_range])
        distances = np.append(self.distances, distances[in_range])
        top_k = np.lexsort((ids, distances))[: self._count]
        self.ids, self.distances = ids[top_k], distances[top_k]


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances, summing sequentially so rounding is the same on all machines."""
    return np.sqrt(np.cumsum((vectors - query) ** 2, axis=1)[:, -1])
