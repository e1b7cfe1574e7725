"""Pivot-based upper bounds on inner products, and best-first search within one block of vectors.

For any pivot ``p``, ``|d(q, p) - d(x, p)|`` is a lower bound on the distance ``d(q, x)``. The maximum over all pivots
gives an upper bound on the inner product, ``(|q|² + |x|² - d(q, x)²) / 2``. Pivot 0 is the origin, so row 0 of a
distance matrix holds the norms. Rounding can only loosen a bound, and all returned scores are exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfcast.llm.vectors import clip_to_int64, inner_products, pad_or_truncate

# A score cast to double and reduced by this relative tolerance never exceeds the exact score.
THRESHOLD_TOLERANCE = 2.0**-50

# Relative tolerance on squared distances that covers single-precision rounding error.
_BOUND_TOLERANCE = 4e-6
# Below this distance, no square or product overflows single precision.
_SINGLE_PRECISION_LIMIT = 2.0**40
# Vectors whose norm exceeds this multiple of the 90th percentile would make poor pivots.
_OUTLIER_FACTOR = 16
_PAIRS_PER_BATCH = 1 << 16
# Components gathered per batch, sized to stay in the CPU cache until they are multiplied.
_GATHER_BATCH_SIZE = 1 << 16


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return the origin followed by ``n_pivots`` sample vectors chosen by farthest-first traversal."""
    points = np.vstack([np.zeros(sample.shape[1]), sample.astype(float)])
    min_distances = _euclidean_distances(points, points[0])
    is_inlier = min_distances <= _OUTLIER_FACTOR * np.quantile(
        min_distances, 0.9, method="lower"
    )
    points = points[is_inlier]
    min_distances = min_distances[is_inlier]
    pivot_idx = [0]
    for _ in range(n_pivots):
        pivot_idx.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _euclidean_distances(points, points[pivot_idx[-1]])
        )
    return points[pivot_idx]


def compute_pivot_distances(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per pivot and one column per vector."""
    n_dims = max(pivots.shape[1], vectors.shape[1])
    points = pad_or_truncate(vectors, n_dims).astype(float)
    distances = np.array(
        [
            _euclidean_distances(points, pivot)
            for pivot in pad_or_truncate(pivots, n_dims)
        ]
    )
    if not np.isfinite(distances).all():
        raise OverflowError("a vector's squared length exceeds double precision")
    return (
        distances.astype(np.float32)
        if distances.max(initial=0) < _SINGLE_PRECISION_LIMIT
        else distances
    )


def block_upper_bounds(
    query_distances: np.ndarray, min_distances: np.ndarray, max_distances: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the score for each query and block.

    All arguments have one row per pivot: the query distances, and the minimum and maximum distance within each block.
    """
    distance_lower_bounds = np.zeros((query_distances.shape[1], min_distances.shape[1]))
    for query_dist, min_dist, max_dist in zip(
        query_distances[:, :, None], min_distances, max_distances
    ):
        np.maximum(
            distance_lower_bounds,
            np.maximum(query_dist - max_dist, min_dist - query_dist),
            out=distance_lower_bounds,
        )
    return np.minimum(
        _score_upper_bounds(query_distances, max_distances[0], distance_lower_bounds),
        (1 + _BOUND_TOLERANCE) * np.outer(query_distances[0], max_distances[0]),
    )


class Matches(NamedTuple):
    """Scored (query index, vector id) pairs. For ``clipped``, see :func:`shelfcast.llm.vectors.clip_to_int64`."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    clipped: np.ndarray


class PivotTable(NamedTuple):
    """A block of vectors with their distances to the pivots."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray

    def search(
        self,
        queries: np.ndarray,
        query_distances: np.ndarray,
        thresholds: np.ndarray,
        excluded_ids: np.ndarray | None,
        k: int,
    ) -> tuple[Matches, int]:
        """Return each query's top ``k`` matches, pruned by its score threshold, and the number of pairs scored."""
        queries, dtype = pad_or_truncate(
            queries, self.vectors.shape[1]
        ), np.result_type(query_distances, self.distances)
        approx_table = PivotTable(
            self.ids, self.vectors.astype(dtype), self.distances.astype(dtype)
        )
        matches = []
        n_scored = 0
        batch_size = max(1, _PAIRS_PER_BATCH // len(self.ids))
        for batch_idx in (
            np.arange(start, min(start + batch_size, len(queries)))
            for start in range(0, len(queries), batch_size)
        ):
            batch_excluded_ids = (
                None if excluded_ids is None else excluded_ids[batch_idx]
            )
            batch_args = (
                queries[batch_idx].astype(dtype),
                query_distances[:, batch_idx].astype(dtype),
                thresholds[batch_idx],
                batch_excluded_ids,
            )
            query_idx, vector_idx, n_pairs = approx_table._finalists(*batch_args, k)
            matches.append(self._best(queries, batch_idx[query_idx], vector_idx, k))
            n_scored += n_pairs
        return Matches(*map(np.concatenate, zip(*matches))), n_scored

    def floors(
        self,
        queries: np.ndarray,
        query_distances: np.ndarray,
        excluded_ids: np.ndarray | None,
        k: int,
    ) -> np.ndarray:
        """Return each query's k-th best score, rounded down, or ``-inf`` if it has fewer than ``k`` candidates."""
        thresholds = np.full(len(queries), -np.inf)
        if len(queries) and len(self.ids) >= k:
            matches, _ = self.search(
                queries, query_distances, thresholds, excluded_ids, k
            )
            ranks = np.arange(len(matches.queries)) - np.searchsorted(
                matches.queries, matches.queries
            )
            is_kth = (ranks == k - 1) & (matches.clipped >= 0)
            scores = matches.scores[is_kth].astype(float)
            thresholds[matches.queries[is_kth]] = (
                scores - np.abs(scores) * THRESHOLD_TOLERANCE
            )
        return thresholds

    def _finalists(
        self,
        queries: np.ndarray,
        query_distances: np.ndarray,
        thresholds: np.ndarray,
        excluded_ids: np.ndarray | None,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Score candidates by descending upper bound, until the next bound is below the query's k-th best score.

        Return the query and vector indices of the pairs that may be in the top ``k``, and the number of pairs scored.
        """
        order, upper_bounds = self._by_falling_cap(query_distances)
        # A score's rounding error is less than this factor times the vector's norm.
        error_factors = (
            query_distances[0] * (queries.shape[1] + 4) * np.finfo(queries.dtype).eps
        )
        top_k_scores = np.full((len(queries), k), -np.inf, queries.dtype)
        max_scores = np.full(order.shape, np.nan, queries.dtype)
        offset = n_scored = 0
        while offset < len(self.ids) and len(
            active := np.flatnonzero(upper_bounds[:, offset] >= thresholds)
        ):
            # Grow the window geometrically to limit iterations while keeping wasted work proportional to useful work.
            window = slice(offset, 2 * offset + k + 1)
            candidate_idx = order[active, window]
            scores = self._scores(queries[active], candidate_idx)
            if excluded_ids is not None:
                scores[self.ids.take(candidate_idx) == excluded_ids[active, None]] = (
                    np.nan
                )
            margins = error_factors[active, None] * self.distances[0].take(
                candidate_idx
            )
            max_scores[active, window] = scores + margins
            top_k_scores[active] = np.partition(
                np.hstack([top_k_scores[active], np.fmax(scores - margins, -np.inf)]),
                -k,
            )[:, -k:]
            thresholds = np.maximum(thresholds, top_k_scores.min(axis=1))
            offset = window.stop
            n_scored = n_scored + candidate_idx.size
        query_idx, positions = np.nonzero(max_scores >= thresholds[:, None])
        return query_idx, order[query_idx, positions], n_scored

    def _scores(self, queries: np.ndarray, candidate_idx: np.ndarray) -> np.ndarray:
        """Compute each query's approximate inner products with the vectors in its row of ``candidate_idx``."""
        scores = np.empty((*candidate_idx.shape, 1), queries.dtype)
        batch_size = max(
            1, _GATHER_BATCH_SIZE // (candidate_idx.shape[1] * queries.shape[1])
        )
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(candidate_idx), batch_size)
        ):
            np.matmul(
                self.vectors.take(candidate_idx[batch], axis=0),
                queries[batch, :, None],
                out=scores[batch],
            )
        return scores[:, :, 0]

    def _by_falling_cap(
        self, query_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's vector indices sorted by descending upper bound, along with those bounds."""
        distance_lower_bounds, diff = np.zeros(
            (2, query_distances.shape[1], len(self.ids)), query_distances.dtype
        )
        for query_dist, vector_dist in zip(query_distances[:, :, None], self.distances):
            np.maximum(
                distance_lower_bounds,
                np.abs(np.subtract(vector_dist, query_dist, out=diff), out=diff),
                out=distance_lower_bounds,
            )
        # A plain sort is much faster than argsort, so pack the vector index into the low bits of each bound.
        keys = -_score_upper_bounds(
            query_distances, self.distances[0], distance_lower_bounds
        ).astype(float)
        index_mask = (1 << len(self.ids).bit_length()) - 1
        packed_keys = keys.view(np.int64)
        packed_keys &= ~index_mask
        packed_keys |= np.arange(len(self.ids))
        keys.sort()
        return packed_keys & index_mask, -keys

    def _best(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray, k: int
    ) -> Matches:
        """Rerank candidates by exact score and return the top ``k`` per query, breaking ties by id."""
        scores, clipped = clip_to_int64(
            inner_products(queries[query_idx], self.vectors[vector_idx])
        )
        order = np.lexsort([self.ids[vector_idx], ~scores, -clipped, query_idx])
        top_k_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx[order]) < k
        ]
        return Matches(
            query_idx[top_k_idx],
            self.ids[vector_idx[top_k_idx]],
            scores[top_k_idx],
            clipped[top_k_idx],
        )


def _score_upper_bounds(
    query_distances: np.ndarray, norms: np.ndarray, distance_lower_bounds: np.ndarray
) -> np.ndarray:
    """Compute inner product upper bounds from vector norms and lower bounds on the query-to-vector distances."""
    query_term = np.square(query_distances[0]) / 2 + _BOUND_TOLERANCE * (
        1 + np.square(query_distances.max(axis=0))
    )
    return (
        query_term[:, None]
        + np.square(norms) * (0.5 + _BOUND_TOLERANCE)
        - np.square(distance_lower_bounds) / 2
    )


def _euclidean_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = points - point
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
