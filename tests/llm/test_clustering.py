import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.cluster import create_small_df
from shelfcast.llm import clustering, queries
from shelfcast.llm.va_file import Approximations
from shelfcast.llm.vectors import to_python_ints
from tests.llm.samples import to_multiset, add_conflicting_columns


def squared_distance(first, second):
    return sum((a - b) ** 2 for a, b in zip(first, second))


def reference_nearest_centroid(vector, centroids):
    """Return (squared distance, index) for the nearest centroid."""
    return min(
        (squared_distance(vector, centroid), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )


def reference_k_means(rows, n_clusters, n_iterations, seed):
    def sampling_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:n_clusters]]
    for _ in range(n_iterations):
        labels = [
            reference_nearest_centroid(vector, centroids)[1] for _, vector in rows
        ]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(rows, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [
        (vec_id, *reference_nearest_centroid(vector, centroids)[::-1])
        for vec_id, vector in rows
    ], centroids


POINTS = st.lists(
    st.lists(st.integers(-4, 4) | st.integers(-(2**62), 2**62), min_size=3, max_size=3),
    min_size=1,
)


@settings(deadline=None)
@given(POINTS, POINTS, st.integers(1, 8))
def test_bounds_contain_exact_distances_and_ties_resolve_to_first_centroid(
    vectors, centroids, bits
):
    matrix = np.array(vectors)
    centroid_matrix = np.array(centroids, object)
    approximations = Approximations.of(matrix, bits)
    exact = np.array(
        [
            [squared_distance(vector, centroid) for centroid in centroids]
            for vector in vectors
        ],
        object,
    )
    lower_bounds, upper_bounds = approximations.intervals(centroid_matrix)
    assert (lower_bounds <= exact).all() and (exact <= upper_bounds).all()
    labels = approximations.nearest(centroid_matrix, matrix.__getitem__)
    assert labels.tolist() == [
        reference_nearest_centroid(vector, centroids)[1] for vector in vectors
    ]


@settings(deadline=None)
@given(POINTS, POINTS, POINTS, st.integers(1, 3))
def test_single_pass_finds_nearest_centroid_before_and_after_update(
    vectors, old_centroids, new_positions, step
):
    updates = dict(zip(range(step - 1, len(old_centroids), step), new_positions))
    new_centroids = [
        updates.get(i, centroid) for i, centroid in enumerate(old_centroids)
    ]
    matrix = np.array(vectors)
    centroid_matrices = (
        np.array(centroids, object) for centroids in (old_centroids, new_centroids)
    )
    actual = Approximations.of(matrix, 2).nearest_before_and_after(
        *centroid_matrices, matrix.__getitem__
    )
    for labels, centroids in zip(actual, (old_centroids, new_centroids), strict=True):
        assert labels.tolist() == [
            reference_nearest_centroid(vector, centroids)[1] for vector in vectors
        ]


def test_full_vectors_are_fetched_only_when_bounds_overlap():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-300, 300, (8, 64))
    well_separated = centroids.repeat(250, axis=0) + rng.integers(-40, 40, (2000, 64))
    vectors = np.vstack([well_separated, (centroids[:-1] + centroids[1:]) // 2]).astype(
        np.int16
    )
    fetched = []
    approximations = Approximations.of(vectors, 4)
    labels = approximations.nearest(
        to_python_ints(centroids),
        lambda indices: fetched.extend(indices) or vectors[indices],
    )
    assert (
        fetched == list(range(2000, 2007))
        and approximations.planes.nbytes < 0.26 * vectors.nbytes
    )
    assert (
        labels.tolist()
        == np.square(vectors[:, None] - centroids).sum(axis=2).argmin(axis=1).tolist()
    )


def test_edge_case_embedding_clusters_match_reference_k_means(spark, out):
    rng = np.random.default_rng(1)
    valid_rows = [
        (n, rng.normal(n % 3 / 10, 0.1, 64).astype(np.float32).tolist())
        for n in range(120)
    ]
    valid_rows += [(n, valid_rows[0][1]) for n in range(200, 260)] + [
        valid_rows[5],
        (None, valid_rows[9][1]),
        (-7, [0.0] * 64),
    ]
    valid_rows += [(300, [2.0**100] + [-0.5] * 63)]
    invalid_vectors = [
        None,
        [],
        [0.5] * 63,
        [0.5] * 65,
        *([value] + [0.5] * 63 for value in (None, math.nan, math.inf)),
    ]
    embeddings_df = create_small_df(
        spark,
        valid_rows + list(enumerate(invalid_vectors, start=400)),
        "vec_id long, embedding array<float>",
    )
    add_conflicting_columns(embeddings_df).selectExpr(
        "*", "1 as vector", "2 as cluster"
    ).repartition(5).write.parquet(f"{out}/embeddings.parquet")

    assignments, centroids = reference_k_means(
        [(n, [math.floor(1024 * x) for x in vector]) for n, vector in valid_rows],
        8,
        10,
        3,
    )
    inertias = [
        sum(distance for _, label, distance in assignments if label == cluster_id)
        for cluster_id in range(8)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert to_multiset(queries.embedding_clusters(spark, out)) == to_multiset(expected)


@pytest.mark.parametrize(("n_rows", "bits"), [(3, 6), (90, 1)])
def test_matches_reference_with_small_blocks_empty_clusters_and_too_few_vectors(
    spark, monkeypatch, n_rows, bits
):
    monkeypatch.setattr(clustering, "_VALUES_PER_BLOCK", 40)
    rows = [(n // 2, [n % 2 * 5 - 3, -(n % 3)]) for n in range(n_rows)]
    actual = clustering.cluster_vectors(
        create_small_df(spark, rows, "vec_id int, vector array<int>"), 2, 5, 4, 1, bits
    )
    expected, centroids = reference_k_means(rows, 5, 4, 1)
    assert (
        to_multiset(actual.assignments) == to_multiset(expected)
        and actual.centroids == centroids
    )


def test_raises_when_distance_overflows_64_bits(spark):
    vectors = create_small_df(
        spark, [(1, [0]), (2, [2**40])], "vec_id long, vector array<long>"
    )
    with pytest.raises(Exception, match="distance of vector . does not fit"):
        clustering.cluster_vectors(vectors, 1, 1, 1).assignments.collect()
