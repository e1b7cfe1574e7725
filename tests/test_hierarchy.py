from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.cluster import create_small_df
from shelfcast.operators.aggregates import sum_arrays
from shelfcast.operators.hierarchy import (
    KEYS,
    ROWS_PER_ITEM,
    HistorySize,
    check_level_coherence,
    measure_history,
    roll_up,
    roll_up_history,
    series_catalog,
)

SCHEMA = ", ".join(f"{key} string" for key in KEYS) + ", units array<bigint>"
N_DAYS = 40

optional_key = st.sampled_from(["a", "b", None])
required_key = st.sampled_from(["p", "q"])
counts = st.lists(
    st.none() | st.integers(-(2**31), 2**31), min_size=N_DAYS, max_size=N_DAYS
)
history_row = st.tuples(
    optional_key, required_key, optional_key, optional_key, required_key, counts
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(history_row, max_size=8))
def test_rollup_matches_reference_with_null_keys_and_duplicate_pairs(spark, shop, rows):
    keys = pd.DataFrame([row[:-1] for row in rows], columns=KEYS, dtype=object)
    reference = replace(
        shop, keys=keys, counts=np.array([row[-1] for row in rows], float)
    )
    actual = roll_up(spark.createDataFrame(rows, SCHEMA), N_DAYS).collect()
    assert {(row.lvl, row.id): row.units for row in actual} == {
        key: list(sums) for key, sums in reference.series().items()
    }
    assert {(row.lvl, row.id): row.n_members for row in actual} == {
        key: len(m) for key, m in reference.members().items()
    }


@pytest.mark.parametrize("most_rows", [20, 99])
def test_two_stage_rollup_matches_reference_with_and_without_item_skew(
    spark, shop, most_rows
):
    rng = np.random.default_rng(0)
    choices = [
        ["a", "b", None],
        ["p", "q"],
        ["a", None],
        ["a", "b", None],
        ["hot"] * 3 + ["x", "y", None],
    ]
    keys = pd.DataFrame(
        {
            key: rng.choice(np.array(values, object), 60)
            for key, values in zip(KEYS, choices)
        }
    )
    reference = replace(shop, keys=keys, counts=rng.integers(-5, 99, (60, 100)))
    chunks = [
        (*row, units[n : n + 64].tolist(), n)
        for row, units in zip(keys.values, reference.counts)
        for n in (0, 64)
    ]
    chunks_df = create_small_df(spark, chunks, f"{SCHEMA}, offset int").repartition(3)
    size = measure_history(chunks_df.where("offset = 0"), most_rows)
    actual = {
        row[:2]: row[2:] for row in roll_up_history(chunks_df, 100, size).collect()
    }
    expected_sums = reference.series()
    assert actual == {
        key: (len(rows), list(expected_sums[key]))
        for key, rows in reference.members().items()
    }
    assert size == (60, ["hot"] * (most_rows == 20))

    simulated_large_df = roll_up_history(
        chunks_df, 100, size._replace(n_rows=12 * ROWS_PER_ITEM)
    )
    assert {row[:2]: row[2:] for row in simulated_large_df.collect()} == actual
    assert simulated_large_df.rdd.getNumPartitions() > 12


def test_empty_history_has_no_series(spark):
    empty_df = create_small_df(spark, [], f"{SCHEMA}, offset int")
    assert measure_history(empty_df) == HistorySize(0, [])
    assert roll_up_history(empty_df, 100, HistorySize(0, [])).collect() == []


def test_series_ids_put_state_before_item_and_item_before_store(spark):
    history_df = spark.createDataFrame(
        [("NO", "NO_1", "TEA", "TEA_1", "TEA_1_001", [1])], SCHEMA
    )
    assert [
        series.id for series in series_catalog(history_df).orderBy("lvl").collect()
    ] == [
        *(
            "Total_X",
            "NO_X",
            "NO_1_X",
            "TEA_X",
            "TEA_1_X",
            "NO_TEA",
            "NO_TEA_1",
            "NO_1_TEA",
            "NO_1_TEA_1",
        ),
        *("TEA_1_001_X", "NO_TEA_1_001", "TEA_1_001_NO_1"),
    ]


def test_sums_are_exact_beyond_double_precision_and_can_preserve_nulls(spark):
    df = spark.createDataFrame(
        [("k", [2**60, None]), ("k", [1, None]), ("k", None)],
        "key string, v array<bigint>",
    )
    assert sum_arrays(df, ["key"], ["v"], 2, fill=None).first().v == [2**60 + 1, None]


def test_chunked_array_sums_match_full_array_sums(spark):
    chunks = [
        ("k", offset, list(range(offset, min(offset + 64, 150))))
        for offset in (0, 64, 128)
    ]
    df = spark.createDataFrame(chunks * 2, "key string, offset int, v array<bigint>")
    assert sum_arrays(df, ["key"], ["v"], 150, offset="offset").collect() == [
        ("k", 2, list(range(0, 300, 2)))
    ]


def test_coherence_check_reports_empty_levels(spark):
    history_df = spark.createDataFrame([(None, "s", "c", "d", "i", [4, 0])], SCHEMA)
    actual = {
        (row.lvl, row.day): row[2:]
        for row in check_level_coherence(roll_up(history_df, 2), 2).collect()
    }
    assert len(actual) == 24
    assert actual[2, 1] == (0, 0, 0, 4, 4, False)
    assert actual[3, 1] == (1, 1, 4, 4, 0, True)
