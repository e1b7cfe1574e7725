"""Exact k-means on integer vectors, using a vector-approximation file (VA-file) for cluster assignment.

Vectors are materialized once, in blocks that hold both their low-bit approximations and their full components; see
:mod:`shelfcast.llm.va_file`. They are never shuffled. In each iteration, tasks assign vectors by their approximations
and fetch a full vector only if its distance bounds overlap, or if it changes cluster and two sums need updating. Tasks
pre-aggregate those deltas before the shuffle, so clusters can be arbitrarily large. Previous assignments are recomputed
from the previous centroids rather than stored, so losing an executor loses no state.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, lit, sha2

from shelfcast.cluster import materialize
from shelfcast.llm.va_file import MAX_BITS, Approximations, Fetch
from shelfcast.llm.vectors import (
    clip_to_int64,
    column_sums,
    drop_null_vectors,
    to_matrix,
    squared_distances,
    to_python_ints,
    raise_if_clipped,
)

APPROXIMATION_BITS = 6
# Limit on the total number of centroid components, since centroids are collected and broadcast.
MAX_CENTROID_VALUES = 1 << 22

# Number of vector components, or vector-centroid pairs, that a task processes at once.
_VALUES_PER_BLOCK = 1 << 19
# Arbitrary-precision sums are split into digits of this many bits for the shuffle.
_DIGIT_BITS = 32
_BLOCK_SCHEMA = (
    "vec_ids array<long>, approximations binary, type string, vectors binary"
)


class ClusteringResult(NamedTuple):
    # Each vector's ``vec_id``, ``cluster``, and squared ``distance`` from that cluster's centroid.
    assignments: DataFrame
    centroids: list[list[int]]


def cluster_vectors(
    vectors: DataFrame,
    n_dimensions: int,
    n_clusters: int,
    n_iterations: int,
    seed: int = 0,
    bits: int = APPROXIMATION_BITS,
) -> ClusteringResult:
    """Run k-means on ``vec_id`` and ``vector`` columns, such as the output of :func:`shelfcast.llm.vectors.quantize`.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order. Each
    iteration assigns every vector to its nearest centroid (the first on ties) and updates each centroid to the floored
    mean of its vectors. Empty clusters keep their centroid. A final pass reassigns the vectors. ``bits`` affects only
    performance, not the result.

    Vectors that are null, contain a null, or do not have length ``n_dimensions`` are dropped. Duplicate rows count
    separately; during initialization, equal ids are ordered by vector and null ids sort last. With fewer vectors than
    clusters, each becomes a centroid, and empty input gives an empty result. Other columns are ignored. Arithmetic is
    exact at any magnitude; the only overflow error is a final distance that does not fit in 64 bits.
    """
    if (
        min(n_dimensions, n_clusters) < 1
        or n_dimensions * n_clusters > MAX_CENTROID_VALUES
    ):
        raise ValueError(
            f"the centroids must have between 1 and {MAX_CENTROID_VALUES} components in all"
        )
    if not 1 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be between 1 and {MAX_BITS}, not {bits}")
    valid_vectors = drop_null_vectors(vectors).where(
        array_size("vector") == n_dimensions
    )
    seeded_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_rows = (
        valid_vectors.orderBy(seeded_hash.asc_nulls_last(), "vector")
        .limit(n_clusters)
        .collect()
    )
    centroids = to_python_ints(
        np.array([row.vector for row in initial_rows], object).reshape(-1, n_dimensions)
    )
    prev_centroids = None

    encode_blocks = partial(
        _blocks,
        bits=bits,
        size=max(1, _VALUES_PER_BLOCK // max(n_dimensions, n_clusters)),
    )
    blocks = materialize(valid_vectors.mapInArrow(encode_blocks, _BLOCK_SCHEMA))
    # One row per cluster: the per-dimension sums, followed by the vector count.
    totals = np.zeros((len(centroids), n_dimensions + 1), object)
    for _ in range(n_iterations):
        totals += _changes(blocks, prev_centroids, centroids)
        non_empty = totals[:, -1] > 0
        prev_centroids = centroids
        centroids = centroids.copy()
        centroids[non_empty] = totals[non_empty, :-1] // totals[non_empty, -1:]
        if np.array_equal(prev_centroids, centroids):
            break
    return ClusteringResult(_assign_clusters(blocks, centroids), centroids.tolist())


def _blocks(
    batches: Iterator[pa.RecordBatch], bits: int, size: int
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch.slice(offset, size)
        for batch in batches
        for offset in range(0, len(batch), size)
    ):
        matrix = to_matrix(rows["vector"])
        yield pa.record_batch(
            {
                "vec_ids": pa.ListArray.from_arrays([0, len(rows)], rows["vec_id"]),
                "approximations": [
                    pickle.dumps(tuple(Approximations.of(matrix, bits)))
                ],
                "type": [matrix.dtype.str],
                "vectors": [matrix.tobytes()],
            }
        )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, Approximations, Fetch]]:
    """Yield each block with its approximations and a function that fetches its full vectors by index."""
    for batch in batches:
        for block in batch.to_struct_array():
            approximations = Approximations(
                *pickle.loads(block["approximations"].as_buffer())
            )
            matrix = np.frombuffer(
                block["vectors"].as_buffer(), block["type"].as_py()
            ).reshape(approximations.n_vectors, -1)
            yield block, approximations, partial(matrix.take, axis=0)


def _changes(
    blocks: DataFrame, prev_centroids: np.ndarray | None, centroids: np.ndarray
) -> np.ndarray:
    """Compute the deltas to cluster totals from reassigning vectors from ``prev_centroids``, if any, to the new ones."""
    centroids_bc = blocks.sparkSession.sparkContext.broadcast(
        (prev_centroids, centroids)
    )
    shape = (len(centroids), centroids.shape[1] + 1)

    def compute_partition_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deltas, (old_centroids, new_centroids) = (
            np.zeros(shape, object),
            centroids_bc.value,
        )
        for _, approximations, fetch in _decode_blocks(batches):
            if old_centroids is None:
                old_labels = np.full(approximations.n_vectors, -1)
                new_labels = approximations.nearest(new_centroids, fetch)
            else:
                old_labels, new_labels = approximations.nearest_before_and_after(
                    old_centroids, new_centroids, fetch
                )
            reassigned = np.flatnonzero(old_labels != new_labels)
            vectors = fetch(reassigned)
            for labels, sign in (
                (new_labels[reassigned], 1),
                (old_labels[reassigned], -1),
            ):
                for cluster_id in np.unique(labels[labels >= 0]):
                    members = vectors[labels == cluster_id]
                    deltas[cluster_id, :-1] += sign * column_sums(members)
                    deltas[cluster_id, -1] += sign * len(members)
        return _to_signed_digits(deltas.ravel())

    digits = blocks.drop("vec_ids").mapInArrow(
        compute_partition_deltas, "cell long, place long, digit long"
    )
    digit_sums = (
        digits.groupBy("cell", "place").agg(F.sum("digit").alias("digit")).toArrow()
    )
    centroids_bc.destroy()
    cell, place, digit = (column.to_numpy() for column in digit_sums.columns)
    total_deltas = np.zeros(shape[0] * shape[1], object)
    np.add.at(
        total_deltas, cell, to_python_ints(digit) << to_python_ints(place * _DIGIT_BITS)
    )
    return total_deltas.reshape(shape)


def _to_signed_digits(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split Python integers into signed digits that Spark can sum without overflow, omitting zero digits."""
    half_base, place = 1 << _DIGIT_BITS - 1, 0
    while np.count_nonzero(values):
        digits = (values + half_base) % (2 * half_base) - half_base
        cells = np.flatnonzero(digits)
        places = np.full(len(cells), place)
        yield pa.record_batch(
            {"cell": cells, "place": places, "digit": digits[cells].astype(np.int64)}
        )
        values = (values - digits) >> _DIGIT_BITS
        place = place + 1


def _assign_clusters(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_bc = blocks.sparkSession.sparkContext.broadcast(centroids)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, approximations, fetch in _decode_blocks(batches):
            labels = approximations.nearest(centroids_bc.value, fetch)
            exact_distances = np.empty(approximations.n_vectors, object)
            for cluster_id in np.unique(labels):
                members = np.flatnonzero(labels == cluster_id)
                exact_distances[members] = squared_distances(
                    fetch(members), centroids_bc.value[cluster_id]
                )
            distance, clipped = clip_to_int64(exact_distances)
            columns = {
                "cluster": labels.astype(np.int32),
                "distance": distance,
                "clipped": clipped,
            }
            yield pa.record_batch({"vec_id": block["vec_ids"].values, **columns})

    assignments = blocks.mapInArrow(
        assign_partition, "vec_id long, cluster int, distance long, clipped byte"
    )
    return assignments.select(
        "vec_id", "cluster", raise_if_clipped("distance", "clipped")
    )
