"""A vector-approximation file (VA-file; Weber, Schek and Blott, 1998) for one block of vectors.

Each dimension is quantized into ``2 ** bits`` cells, and a vector is approximated by its cell indices. A lookup table
per dimension holds the minimum and maximum squared distance between each cell and each centroid. Summing a vector's
entries bounds its distance to every centroid. The full vector is needed only when the lowest intervals overlap.

Each block is quantized independently, so building needs no pass over other blocks. An outlier widens only one cell.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from shelfcast.llm.vectors import squared_distances

MAX_BITS = 8

# Relative tolerance for rounding error, so that every exact distance stays within its bounds.
_TOLERANCE = 1e-12

# Callback that returns the full vectors for the given row indices of the block.
Fetch = Callable[[np.ndarray], np.ndarray]


class Approximations(NamedTuple):
    n_vectors: int
    # Cell indices as bit planes, indexed by bit and dimension and packed eight vectors per byte.
    planes: np.ndarray
    # Minimum and maximum values, indexed by dimension and cell.
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, bits: int) -> Approximations:
        """Quantize vectors, spreading distinct values evenly across cells so that duplicates do not skew them."""
        n_cells = min(1 << bits, len(vectors))
        cells = np.empty(vectors.shape[::-1], np.uint8)
        lows, highs = np.zeros((2, len(cells), n_cells), vectors.dtype)
        for dimension, column in enumerate(vectors.T):
            values, ranks = np.unique(column, return_inverse=True)
            cell_by_rank = np.arange(len(values)) * n_cells // len(values)
            cells[dimension] = cell_by_rank[ranks]
            used_cells, starts = np.unique(cell_by_rank, return_index=True)
            lows[dimension, used_cells], highs[dimension, used_cells] = (
                values[starts],
                values[np.append(starts[1:], 0) - 1],
            )
        planes = np.stack(
            [np.packbits(cells >> bit & 1, axis=1) for bit in range(bits)]
        )
        return cls(len(vectors), planes, lows, highs)

    def intervals(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the squared distance from each vector to each centroid."""
        cells = sum(
            np.unpackbits(plane, axis=1, count=self.n_vectors) << bit
            for bit, plane in enumerate(self.planes)
        )
        lows = self.lows.astype(float)
        highs = self.highs.astype(float)
        lows = lows - _TOLERANCE * np.abs(lows)
        highs = highs + _TOLERANCE * np.abs(highs)
        bounds = np.zeros((self.n_vectors, 2, len(centroids)))
        for cell_indices, low, high, centroid_coords in zip(
            cells, lows, highs, centroids.T.astype(float)
        ):
            delta_low = low[:, None] - centroid_coords
            delta_high = centroid_coords - high[:, None]
            lookup_table = np.square(
                np.stack(
                    [
                        np.maximum(delta_low, delta_high).clip(min=0),
                        np.minimum(delta_low, delta_high),
                    ],
                    axis=1,
                )
            )
            bounds += lookup_table.take(cell_indices, axis=0)
        return bounds[:, 0] * (1 - _TOLERANCE), bounds[:, 1] * (1 + _TOLERANCE)

    def nearest(self, centroids: np.ndarray, fetch: Fetch) -> np.ndarray:
        """Return the index of each vector's nearest centroid, breaking ties by lowest index."""
        return _find_nearest_with_bounds(*self.intervals(centroids), centroids, fetch)

    def nearest_before_and_after(
        self, old_centroids: np.ndarray, new_centroids: np.ndarray, fetch: Fetch
    ) -> list[np.ndarray]:
        """Compute :meth:`nearest` for the old and new centroids in one pass, reusing bounds for unchanged centroids."""
        moved = (old_centroids != new_centroids).any(axis=1)
        indices = np.arange(len(new_centroids))
        lower_bounds, upper_bounds = self.intervals(
            np.vstack([new_centroids, old_centroids[moved]])
        )
        states = (
            np.where(moved, len(new_centroids) + moved.cumsum() - 1, indices),
            old_centroids,
        ), (indices, new_centroids)
        return [
            _find_nearest_with_bounds(
                lower_bounds[:, cols], upper_bounds[:, cols], centroids, fetch
            )
            for cols, centroids in states
        ]


def _find_nearest_with_bounds(
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    centroids: np.ndarray,
    fetch: Fetch,
) -> np.ndarray:
    """Find the nearest centroids by pruning on bounds, using exact distances when multiple candidates remain."""
    is_candidate = lower_bounds <= upper_bounds.min(axis=1, keepdims=True)
    labels = is_candidate.argmax(axis=1)
    ambiguous_rows = np.flatnonzero(is_candidate.sum(axis=1) > 1)
    if len(ambiguous_rows):
        vectors = fetch(ambiguous_rows)
        is_candidate = is_candidate[ambiguous_rows]
        min_distances = np.full(len(ambiguous_rows), np.inf, object)
        for centroid_index in np.flatnonzero(is_candidate.any(axis=0)):
            rows = np.flatnonzero(is_candidate[:, centroid_index])
            distances = squared_distances(
                vectors[rows], centroids[centroid_index]
            ).astype(object)
            is_closer = distances < min_distances[rows]
            min_distances[rows[is_closer]], labels[ambiguous_rows[rows[is_closer]]] = (
                distances[is_closer],
                centroid_index,
            )
    return labels
