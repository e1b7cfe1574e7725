"""Tests that stages that buffer rows in memory scale their partition count with row count, not compressed size."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    input_file_name,
    lit,
    sequence,
    spark_partition_id,
)

from shelfcast.operators import hierarchy, prices, scans
from shelfcast.plans import evaluation
from shelfcast.run import Run
from tests.shop import SETTINGS


def count_rows_per_partition(df):
    return (
        df.withColumn("_task", spark_partition_id())
        .toArrow()
        .to_pandas()["_task"]
        .value_counts()
    )


def test_archive_is_written_with_bounded_partition_size(
    spark, shop_dir, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(evaluation, "_ARCHIVED_POINTS_PER_TASK", 100, raising=False)
    runs_df = (
        Run(spark, shop_dir, settings=SETTINGS)
        .catalog()
        .select(lit(200).alias("origin_day"), "lvl", "id")
    )
    ones = array_repeat(lit(1.0), SETTINGS.horizon)
    steps = explode(sequence(lit(1), lit(SETTINGS.horizon)))
    tables = {
        "past_means": runs_df.withColumn("means", ones),
        "past_variances": runs_df.withColumn("variances", ones),
        "past_quantiles": runs_df.withColumn("h", steps).withColumn(
            "scaled_quantiles", F.slice(ones, 1, 9)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    archive_df = evaluation.quantile_archive(
        spark, f"{tmp_path},{shop_dir}", out, settings=SETTINGS
    )
    rows_per_file = dict(
        archive_df.select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    ).values()
    assert max(rows_per_file) < sum(rows_per_file) / 6


def test_rollup_partition_count_scales_with_history_length(spark, capsys):
    keys = (col("id").cast("string").alias(key) for key in hierarchy.KEYS)
    spans_df = spark.range(9).select(
        *keys, array("id").alias("units"), lit(0).alias("offset")
    )

    def get_partition_count(n_days):
        hierarchy.roll_up_history(
            spans_df, n_days, hierarchy.HistorySize(10_000_000, [])
        ).explain()
        return int(
            re.search(r"hashpartitioning\(_lot#\w+, (\d+)\)", capsys.readouterr().out)[
                1
            ]
        )

    assert get_partition_count(4000) == 2 * get_partition_count(2000)


def test_prices_are_averaged_with_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(prices, "_PRICES_PER_TASK", 250, raising=False)
    columns = (
        "'NO_1' as store_id",
        "string(id div 4) as item_id",
        "id % 4 as wm_yr_wk",
        "2d as sell_price",
    )
    partition_sizes = count_rows_per_partition(
        prices.series_prices(spark.range(2000).selectExpr(*columns))
    )
    assert partition_sizes.sum() == 4000 and partition_sizes.max() <= 500


def test_scans_are_deduplicated_and_summed_with_bounded_partition_size(
    spark, shop, shop_dir, monkeypatch
):
    monkeypatch.setattr(scans, "_ROWS_PER_TASK", 400, raising=False)
    sold_at = f"timestamp'{str(shop.calendar['date'].min())[:10]} 12:00:00' as sold_at"
    columns = (
        "id % 3000 as scan_id",
        "string(id % 1000) as item_id",
        "'NO_1' as store_id",
        sold_at,
        "2 as units",
    )
    calendar = Run(spark, shop_dir, settings=SETTINGS).calendar
    totals_df = scans.window_totals(
        spark.range(6000).selectExpr(*columns), calendar, 1, 5
    )
    assert totals_df.groupBy("day", "units", "n_scans").count().collect() == [
        (1, 6, 3, 1000)
    ]
    assert count_rows_per_partition(totals_df).max() <= 400


def test_history_is_compared_to_scans_with_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(scans, "_ROWS_PER_TASK", 250, raising=False)
    pairs_df = spark.range(400).selectExpr(
        "string(id) as item_id", "'NO_1' as store_id"
    )
    history_df = pairs_df.withColumn("units", array_repeat(lit(1), 10))
    totals_df = pairs_df.selectExpr("*", "1 as day", "1 as units", "1 as n_scans")
    partition_sizes = count_rows_per_partition(
        scans.find_history_mismatches(history_df, totals_df, 1, 4000)
    )
    assert partition_sizes.sum() == 3600 and partition_sizes.max() <= 500
