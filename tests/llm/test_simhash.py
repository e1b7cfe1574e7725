import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from shelfcast.cluster import create_small_df
from shelfcast.llm import pigeonhole, queries, simhash
from shelfcast.llm.components import find_component_roots, with_min_neighbour
from shelfcast.llm.simhash import drop_near_duplicates, fingerprint
from tests.llm.samples import ascii_lower, to_multiset, create_documents_df, split_words


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Label each fingerprint with the lowest index in its component, using all pairwise Hamming distances."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    return labels.tolist()


def expected_groups(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    labels = reference_connected_components(fingerprints, 2)
    ids_by_label = {
        label: [
            r[0]
            for r, row_label in zip(rows, labels)
            if row_label == label and r[0] is not None
        ]
        for label in labels
    }
    return (
        fingerprints,
        labels,
        {label: min(doc_ids, default=None) for label, doc_ids in ids_by_label.items()},
    )


def test_fingerprints_and_components_match_brute_force_on_edge_cases(
    spark, corpus_dir, rows
):
    fingerprints, labels, min_id_by_label = expected_groups(rows)
    expected = [
        (row[0], f"{value:016x}", min_id_by_label[label])
        for row, value, label in zip(rows, fingerprints, labels)
    ]
    assert to_multiset(queries.near_duplicate_groups(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_deduplication_keeps_one_row_per_group(documents, rows):
    deduplicated_df = drop_near_duplicates(documents, 3, 2)
    assert deduplicated_df.dtypes == documents.dtypes
    assert to_multiset(deduplicated_df, "doc_id", "row") == to_multiset(
        (doc_id, "own row") for doc_id in expected_groups(rows)[2].values()
    )


@given(st.text(" \n\x0b\x1faBÉ", max_size=40), st.integers(1, 9))
def test_fingerprint_is_independent_of_chunk_size(text, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "_BYTES_AT_ONCE", chunk_bytes)
        assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"A " * 140_000, 3) % 2**64 == xxhash.xxh64_intdigest(
        b"a a a", 42
    )


@pytest.mark.parametrize(("distance", "n_parts"), [(1, 2), (2, 2), (2, 3), (3, 4)])
def test_components_match_brute_force_with_chains_dense_clusters_and_skewed_bits(
    spark, distance, n_parts, monkeypatch
):
    monkeypatch.setattr(pigeonhole, "part_count", lambda *_: n_parts)
    monkeypatch.setattr(pigeonhole, "_CROWDING", 4 if distance < 3 else 0.1)
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [0]
    for _ in range(150):
        values.append(flip_random_bits(values[-1], rng.randint(1, distance + 1)))
    centre = rng.getrandbits(64)
    values += [flip_random_bits(centre, rng.randint(1, 6)) for _ in range(2500)]
    values += [rng.getrandbits(14) << 50 for _ in range(200)]
    values = sorted({(value + 2**63) % 2**64 - 2**63 for value in values})

    fingerprints_df = create_small_df(spark, zip(values), "fingerprint long")
    expected = [
        (value, values[label])
        for value, label in zip(
            values, reference_connected_components(values, distance)
        )
    ]
    result_df = find_component_roots(
        pigeonhole.find_hamming_links(fingerprints_df, distance)
    )
    assert to_multiset(result_df) == to_multiset(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_heavily_duplicated_rows_are_partially_deduplicated_before_shuffle(
    spark, tmp_path, capsys
):
    rows = (
        [(7, "one row over and over")] * 3000
        + [(9, "a later copy of it")] * 3000
        + [(8, "A later copy of it")]
    )
    create_documents_df(spark, rows, n_partitions=8).write.parquet(
        str(tmp_path / "rows")
    )
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(str(tmp_path / "rows")), 3, 2
    )
    deduplicated_df.explain()
    plan_below_group_limit = re.search(
        r"WindowGroupLimit [^\n]*Partial(.*?)FileScan",
        capsys.readouterr().out,
        re.DOTALL,
    )
    assert not re.search("Exchange|Join", plan_below_group_limit[1])
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [7, 8]


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = [
        np.random.default_rng(part).random((50, 5)).cumsum(axis=1) for part in range(3)
    ]
    thresholds, cost = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    total_costs = [
        sum(c[:, t + 1] for c, t in zip(costs, allocation))
        for allocation in valid_allocations
    ]
    assert cost == pytest.approx(np.min(total_costs, axis=0))
    assert cost == pytest.approx(
        sum(c[np.arange(50), t + 1] for c, t in zip(costs, thresholds.T))
    )
    assert (thresholds.sum(axis=1) == 1).all()


def test_probing_skips_fingerprint_part_with_hot_key():
    parts = [list(range(21)), list(range(21, 42)), list(range(42, 64))]
    estimator = pigeonhole.ProbeCostEstimator.of(parts, 10_000, 2, [(0, 5, 3000)])
    assert estimator.thresholds(np.array([5, 8])).tolist() == [[-1, 1, 0], [0, 0, 0]]


def test_correlated_bits_are_grouped_and_part_count_decreases_with_corpus_size():
    same_parity = np.equal.outer(np.arange(64) % 2, np.arange(64) % 2)
    assert sorted(pigeonhole.group_bits(0.8 * same_parity, 2)) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]
    assert [pigeonhole.part_count(n, 2) for n in (10**5, 10**10)] == [3, 2]


def test_path_and_star_graphs_each_form_one_component(spark, many_partitions):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(9000, n) for n in range(1000, 3000)]
        + [(-5, -5), (1, 0)]
    )
    expected = [(n, 0) for n in range(1, 101)] + [
        (n, 1000) for n in [*range(1001, 3000), 9000]
    ]
    assert to_multiset(
        find_component_roots(create_small_df(spark, edges, "a long, b long"))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("end", "other", "hub"), [("root", "node", 0), ("node", "root", 10**6)]
)
def test_giant_component_edges_are_spread_across_partitions(
    spark, many_partitions, out, end, other, hub
):
    spark.range(1, 20_001).select(
        col("id").alias(other), lit(hub).cast("long").alias(end)
    ).write.parquet(out)
    edges_df = spark.read.parquet(out)
    partition_stats_df = (
        with_min_neighbour(edges_df, end, 500)
        .groupBy(spark_partition_id())
        .agg(count("*"), F.min("least"))
    )
    partition_sizes = [row[1] for row in partition_stats_df.collect()]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 6000
    root, *nodes = sorted([hub, *range(1, 20_001)])
    assert to_multiset(find_component_roots(edges_df, 500)) == to_multiset(
        (node, root) for node in nodes
    )
