"""Tests that scenarios are aggregated map-side and produce the same quantiles regardless of partitioning."""

from unittest import mock

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfcast.models import scenarios
from shelfcast.operators.hierarchy import PAIR_LEVEL, series_catalog, series_id
from shelfcast.settings import ScenarioSettings
from tests.compare import assert_same_rows

ORIGIN = 30


def create_pairs_df(spark, keys):
    rows = [
        (*key, [(n + day * day) % 5 for day in range(ORIGIN)])
        for n, key in enumerate(keys)
    ]
    pairs_df = spark.createDataFrame(
        rows, "item_id string, store_id string, state_id string, units array<bigint>"
    )
    constant_columns = {
        "cat_id": lit("TEA"),
        "dept_id": lit("TEA_1"),
        "wt": lit(1.5),
        "lvl": lit(PAIR_LEVEL),
    }
    return (
        pairs_df.withColumns(constant_columns)
        .withColumn("id", series_id(PAIR_LEVEL))
        .coalesce(1)
        .localCheckpoint()
    )


def compute_coherent_quantiles(pairs_df):
    values = F.slice("units", 1, 9).cast("array<double>").alias("values")
    forecasts_df = pairs_df.select(
        lit(ORIGIN).alias("origin_day"), "lvl", "id", lit(1).alias("h"), values
    )
    return scenarios.coherent_quantiles(
        pairs_df, forecasts_df, [ORIGIN], 2, ScenarioSettings(19, 14, 14)
    )


def test_scenarios_are_partially_aggregated_before_shuffle(spark):
    pairs_df = create_pairs_df(
        spark,
        [
            (f"T{item}", f"NO_{store}", "NO")
            for item in range(200)
            for store in range(2)
        ],
    )
    with mock.patch.object(
        scenarios, "roll_up", wraps=scenarios.roll_up
    ) as roll_up_spy:
        compute_coherent_quantiles(pairs_df)
    assert (
        roll_up_spy.call_args.args[0].count()
        <= 2 + spark.sparkContext.defaultParallelism
    )


def test_aggregation_handles_skewed_items_id_collisions_and_null_states(
    spark, monkeypatch
):
    keys = [("T", f"S{store}", ["NO", "SU", None][store % 3]) for store in range(7)]
    pairs_df = create_pairs_df(
        spark, [*keys, ("C", "S1", "A_B"), ("B_C", "S2", "A"), ("U", "S1", "NO")]
    )
    result = compute_coherent_quantiles(pairs_df).toArrow()
    member_counts = [
        (row["lvl"], row["id"], row["n_members"])
        for row in result.to_pylist()
        if row["h"] == 1
    ]
    assert sorted(member_counts) == sorted(
        map(tuple, series_catalog(pairs_df).collect())
    )

    monkeypatch.setattr(scenarios, "_PAIRS_PER_TASK", 3)
    assert_same_rows(compute_coherent_quantiles(pairs_df).toArrow(), result)
