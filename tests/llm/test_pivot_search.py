import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.cluster import create_small_df
from shelfcast.llm import queries
from shelfcast.llm.pivot_search import PivotIndex, SearchSettings, top_inner_products
from shelfcast.llm.pivot_table import (
    PivotTable,
    block_upper_bounds,
    choose_pivots,
    compute_pivot_distances,
)
from shelfcast.llm.vectors import quantize
from tests.llm.samples import to_multiset, add_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def reference_top_k_search(queries, vectors, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in vectors
            if id_ != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


def generate_clustered_vectors(n_clusters, cluster_size):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-60, 60, (n_clusters, 24)).repeat(cluster_size, axis=0)
    return centroids + rng.integers(-2, 3, centroids.shape)


def search_by_row_indices(vectors, query_indices, k, n_pivots=32):
    distances = compute_pivot_distances(choose_pivots(vectors, n_pivots), vectors)
    table = PivotTable(np.arange(len(vectors)), vectors, distances)
    return table.search(
        vectors[query_indices],
        distances[:, query_indices],
        np.full(len(query_indices), -np.inf),
        query_indices,
        k,
    )


@pytest.mark.parametrize("scale", [1, 1_000_000])
def test_bounds_prune_most_clustered_vectors_without_losing_results(scale):
    vectors = generate_clustered_vectors(20, 100) * scale
    for query_id in range(0, 2000, 97):
        result, n_scored = search_by_row_indices(vectors, np.array([query_id]), 10)
        expected = list(
            reference_top_k_search(
                [(query_id, vectors[query_id].tolist())],
                enumerate(vectors.tolist()),
                10,
            )
        )
        assert (
            list(zip(result.ids, result.scores)) == [row[2:] for row in expected]
            and n_scored < 400
        )


COMPONENTS = (
    st.integers(-3, 3) | st.integers(2**25, 2**25 + 3) | st.integers(-(2**62), 2**62)
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(COMPONENTS, min_size=3, max_size=3), min_size=1, max_size=30),
    st.integers(1, 4),
)
def test_rounding_does_not_drop_results_at_any_magnitude(rows, k):
    vectors = np.array(rows)
    result, _ = search_by_row_indices(vectors, np.arange(len(rows)), k, n_pivots=3)
    expected = reference_top_k_search(enumerate(rows), list(enumerate(rows)), k)
    for (query_id, _, vec_id, score), *row, clipped in zip(
        expected, *result, strict=True
    ):
        assert (
            (row, clipped) == ([query_id, vec_id, score], 0)
            if -(2**63) <= score < 2**63
            else clipped
        )
    distances = compute_pivot_distances(choose_pivots(vectors, 3), vectors).astype(
        float
    )
    assert (
        block_upper_bounds(distances, distances, distances)
        >= vectors.astype(object) @ vectors.T.astype(object)
    ).all()


@settings(deadline=None)
@given(
    st.lists(st.lists(COMPONENTS, min_size=3, max_size=3), min_size=1, max_size=12),
    st.integers(1, 4),
)
def test_floor_is_tight_lower_bound_on_kth_best_score(rows, k):
    vectors = np.array(rows)
    ids = np.arange(len(rows))
    distances = compute_pivot_distances(choose_pivots(vectors, 3), vectors)
    lower_bounds = (
        PivotTable(ids, vectors, distances).floors(vectors, distances, ids, k).tolist()
    )
    ranked = reference_top_k_search(enumerate(rows), list(enumerate(rows)), k)
    kth_scores = {
        query_id: min(score, 2**63 - 1)
        for query_id, rank, _, score in ranked
        if rank == k and score >= -(2**63)
    }
    for query_id, lower_bound in enumerate(lower_bounds):
        expected = kth_scores.get(query_id, -math.inf)
        assert lower_bound <= expected and lower_bound == pytest.approx(expected)


def test_block_search_matches_brute_force_with_ties_duplicates_and_ragged_vectors(
    spark,
):
    rng = np.random.default_rng(1)
    rows = [(n, rng.integers(-3, 4, rng.integers(0, 6)).tolist()) for n in range(150)]
    rows += [(n, [1, 2, 3]) for n in range(200, 280)] + [
        rows[10],
        rows[11],
        (-20, [128, -300, 0, 0, 0, 0, 5]),
    ]
    invalid_rows = [(None, [9, 9]), (300, None), (310, [9, None])]
    vectors_df = add_conflicting_columns(
        create_small_df(spark, rows + invalid_rows, SCHEMA)
    )
    small_settings = SearchSettings(
        n_pivots=4,
        sample_size=50,
        vectors_per_block=3,
        queries_per_meeting=9,
        blocks_per_page=50,
    )
    result_df = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 7, settings=small_settings
    )
    assert to_multiset(result_df) == to_multiset(
        reference_top_k_search([row for row in rows if row[0] % 10 == 0], rows, 7)
    )


def test_search_prunes_most_blocks_of_clustered_vectors(spark):
    rows = list(
        enumerate(
            np.random.default_rng(2)
            .permutation(generate_clustered_vectors(40, 150))
            .tolist()
        )
    )
    vectors_df = create_small_df(spark, rows, SCHEMA)
    index = PivotIndex(vectors_df, SearchSettings(vectors_per_block=50))
    result_df = index.search(vectors_df.where("vec_id % 100 = 0"), 10)
    assert to_multiset(result_df) == to_multiset(
        reference_top_k_search(rows[::100], rows, 10)
    )
    assert index.n_visits < 0.15 * len(rows[::100]) * index.blocks.count()


def test_block_pruning_starts_in_first_round(spark):
    rows = list(enumerate(generate_clustered_vectors(20, 50).tolist()))
    vectors_df = create_small_df(spark, rows, SCHEMA)
    index = PivotIndex(
        vectors_df, SearchSettings(sample_size=400, vectors_per_block=len(rows))
    )
    assert to_multiset(
        index.search(vectors_df.where("vec_id % 50 = 0"), 5)
    ) == to_multiset(reference_top_k_search(rows[::50], rows, 5))
    assert index.n_visits < 0.25 * len(rows[::50]) * index.blocks.count()


def test_search_over_empty_table_returns_no_rows(spark):
    vectors_df = create_small_df(spark, [(1, [2, 3])], SCHEMA)
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).collect() == []


def test_nearest_embeddings_match_brute_force_on_edge_cases(spark, out):
    rng = np.random.default_rng(3)
    valid_rows = [
        (n, rng.normal(0, 0.2, 8).astype(np.float32).tolist()) for n in range(130)
    ]
    valid_rows += [
        (140, [0.0, 4e7]),
        (141, [4e7, 0.0]),
        (142, [0.0] * 8 + [-(2.0**100)]),
        (160, []),
        (161, valid_rows[0][1]),
    ]
    invalid_rows = [
        (180, None),
        (200, [0.1, None]),
        (220, [math.nan]),
        (221, [-math.inf]),
    ]
    embeddings_df = create_small_df(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{out}/embeddings.parquet")
    quantized_rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = list(
        reference_top_k_search(
            [row for row in quantized_rows if row[0] % 20 == 0], quantized_rows, 20
        )
    )
    assert to_multiset(queries.nearest_embeddings(spark, out)) == to_multiset(expected)
    assert (
        any(row[1:3] == (1, 141) for row in expected)
        and sum(row[0] == 140 for row in expected) == 20
    )


def test_int64_overflow_raises_only_for_returned_scores(spark):
    vectors_df = create_small_df(
        spark, [(1, [2**40]), (2, [-(2**40)]), (3, [5])], SCHEMA
    )
    index = PivotIndex(vectors_df)
    assert index.search(vectors_df.limit(1), 1).collect() == [(1, 1, 3, 5 * 2**40)]
    with pytest.raises(Exception, match="score of vector 2 does not fit"):
        index.search(vectors_df.limit(1), 2).collect()


def test_returns_all_vectors_when_fewer_than_k(spark):
    vectors_df = create_small_df(spark, [(1, [2]), (2, [-3])], SCHEMA)
    result_df = top_inner_products(
        vectors_df.limit(1), vectors_df, 5, skip_own_id=False
    )
    assert to_multiset(result_df) == to_multiset([(1, 1, 1, 4), (1, 2, 2, -6)])


def test_quantize_converts_finite_vectors_and_returns_null_otherwise(spark):
    embeddings = [
        [0.99, -0.01, 0.5],
        [],
        None,
        [0.1, None],
        [math.nan],
        [-math.inf],
        [2.0**100],
    ]
    actual = (
        create_small_df(spark, zip(embeddings), "embedding array<float>")
        .select(quantize("embedding", 64))
        .collect()
    )
    assert [row[0] for row in actual] == [
        [63, -1, 32],
        [],
        None,
        None,
        None,
        None,
        [2**106],
    ]
