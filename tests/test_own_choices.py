"""Tests for jobs that accept user-defined groupings, prediction intervals and input files."""

from dataclasses import replace
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from shelfcast import InputError
from shelfcast.plans import groupings, ingestion
from shelfcast.sources.keyed import KeyedTable
from shelfcast.sources.tables import Table
from tests.shop import SETTINGS
from tests.support import to_indexed_pandas, read_csv_parts, expect_crash_before_commit

TRAIN_END = SETTINGS.train_end
HORIZON = SETTINGS.horizon


def test_custom_groupings_have_aggregated_units_prices_and_bounds(
    spark, shop, shop_dir, out
):
    forecast_df = groupings.custom_hierarchy_forecast(
        spark, shop_dir, out, settings=SETTINGS
    )
    result = to_indexed_pandas(forecast_df, "interval_pct", "grouping_keys", "id", "h")
    by_store = result.loc[80, "state_id,store_id,cat_id"]
    assert set(by_store.index.unique("id")) == {
        "NO_NO_1_TEA",
        "NO_NO_2_TEA",
        "SU_SU_1_TEA",
        "SU_SU_1_JAM",
    }
    assert by_store["sell_price"].isna().all() and set(
        by_store.loc["SU_SU_1_JAM", "method"]
    ) == {"zero"}

    item = result.loc[80, "item_id", "TEA_1_001_X"]
    units = np.nansum(shop.counts[:4], axis=0)
    weekly_prices = (
        shop.prices.query("item_id == 'TEA_1_001'")
        .groupby("wm_yr_wk")["sell_price"]
        .mean()
    )
    np.testing.assert_array_equal(item["units"], units[TRAIN_END:])
    np.testing.assert_allclose(
        item["sell_price"],
        weekly_prices[shop.calendar["wm_yr_wk"][TRAIN_END:][:HORIZON]],
    )
    np.testing.assert_allclose(
        item["upper_bound"] - item["mean"],
        NormalDist().inv_cdf(0.9) * item["variance"] ** 0.5,
    )
    assert (item["units"] - item["mean"]).abs().sum() < 0.5 * (
        item["units"] - units[:TRAIN_END].mean()
    ).abs().sum()

    ids = read_csv_parts(Table(spark, f"{out}/submission").locations[0])["id"]
    labels = "0.050 0.100 0.200 0.500 0.800 0.900 0.950".split()
    assert (
        list(ids[:7]) == [f"JAM_JAM_1_{label}_validation" for label in labels]
        and len(ids) == 10 * 7 * 2
    )


@pytest.mark.parametrize(
    "choice",
    [
        {"groupings": [("aisle",)]},
        {"priced": [("cat_id",)]},
        {"intervals": [0]},
        {"intervals": [100]},
    ],
)
def test_rejects_unknown_keys_and_invalid_intervals(spark, shop_dir, choice):
    with pytest.raises(InputError):
        groupings.forecast_groupings(spark, shop_dir, settings=SETTINGS, **choice)


def test_supports_fractional_intervals(spark, shop_dir, out):
    options = {"groupings": [()], "priced": [], "intervals": (99.5, 50)}
    result = to_indexed_pandas(
        groupings.forecast_groupings(
            spark, shop_dir, out, settings=SETTINGS, **options
        ),
        "interval_pct",
        "h",
    )
    widest = result.loc[99.5]
    z = NormalDist().inv_cdf(0.9975)
    np.testing.assert_allclose(
        widest["upper_bound"] - widest["mean"], z * widest["variance"] ** 0.5
    )
    ids = read_csv_parts(Table(spark, f"{out}/submission").locations[0])["id"]
    assert list(ids[:5]) == [
        f"Total_X_{label}_validation"
        for label in "0.0025 0.250 0.500 0.750 0.9975".split()
    ]


def test_grouping_fits_are_reused_after_crash_or_interval_change(
    spark, shop, shop_dir, out, monkeypatch
):
    def run_forecast(**overrides):
        options = {
            "groupings": [("item_id", "store_id")],
            "priced": [],
            "settings": replace(SETTINGS, **overrides),
        }
        return to_indexed_pandas(
            groupings.forecast_groupings(spark, shop_dir, out, **options),
            "interval_pct",
            "id",
            "h",
        )

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    with expect_crash_before_commit("grouped_fits", commits_allowed=1):
        run_forecast(boosting=replace(SETTINGS.boosting, series_per_core=1))
    (committed_part,) = Table(spark, f"{out}/grouped_fits").parts
    resumed = run_forecast().loc[95]
    rerun = run_forecast(intervals=(80,), variance_mode="inverse").loc[80]
    fits = Table(spark, f"{out}/grouped_fits")
    assert fits.parts[0] == committed_part and fits.version == 2
    assert set(resumed.index.unique("id")) == {
        series_id for level, series_id in shop.series() if level == 12
    }
    assert rerun["mean"].equals(resumed["mean"]) and not rerun["variance"].equals(
        resumed["variance"]
    )


def test_sales_file_days_are_inferred_regardless_of_column_order(
    spark, shop, tmp_path, out, caplog
):
    history = (
        shop.with_counts(shop.counts[:, :70]).history().rename(columns={"d_7": "d_007"})
    )
    history.assign(sold_7=1, d_x=2).iloc[:, ::-1].to_csv(
        tmp_path / "sales.csv", index=False
    )
    result = to_indexed_pandas(
        ingestion.load_sales_file(spark, str(tmp_path / "sales.csv"), out), "lvl", "id"
    )
    total = shop.series()[1, "Total_X"][:70]
    expected = [
        70,
        42,
        total[:42].sum(),
        total[42:].sum(),
        1,
        np.abs(np.diff(total)).mean(),
    ]
    assert result.loc[1, "Total_X"].tolist() == pytest.approx(expected) and set(
        result.index
    ) == set(shop.series())
    assert (
        Table(spark, f"{out}/series").properties["train_end"] == 42
        and "d_x, sold_7" in caplog.text
    )


@pytest.mark.parametrize("days", ["d_1,d_3", "d_1,d_2,d_2", "d_1,d_01", "d_2"])
def test_rejects_sales_file_with_duplicate_or_missing_days(spark, tmp_path, out, days):
    (tmp_path / "sales.csv").write_text(
        f"item_id,dept_id,cat_id,store_id,state_id,{days}\n"
    )
    with pytest.raises(InputError, match="repeat or have a gap"):
        ingestion.load_sales_file(spark, str(tmp_path / "sales.csv"), out)


def test_quantile_ingestion_writes_long_format_and_is_idempotent(
    spark, shop, tmp_path, out
):
    values = ",".join(str(h) for h in range(1, HORIZON + 1))
    row_id = "Total_X_0.250_validation"
    # Synthetic test data, including the malformed lines.
    lines = [
        ("first.csv", f"{row_id},9{values}", "superseded"),
        ("first.csv", f" {row_id} ,-1.5e{values}\r", "ok"),
        ("first.csv", f"{row_id},x{values}", "bad_value"),
        ("first.csv", f"total{row_id[5:]},{values}", "bad_id"),
        ("last.csv", f"{values},{row_id}", "ok"),
        ("last.csv", f"{values},id", "header"),
        ("last.csv", None, "field_count"),
    ]
    lines_pdf = pd.DataFrame(
        lines, columns=["file_name", "raw_line", "expected"]
    ).reset_index(names="line_id")
    input_dir = shop.write(tmp_path, submission_lines=lines_pdf)
    for _ in range(2):
        report = to_indexed_pandas(
            ingestion.submission_csv_ingest(spark, input_dir, out, settings=SETTINGS),
            "line_id",
        )
    assert list(report["status"]) == list(lines_pdf["expected"])
    stored = to_indexed_pandas(
        KeyedTable(spark, f"{out}/received_quantiles").read(), "file_name", "h"
    )["value"]
    assert stored.tolist() == [-15, *range(2, HORIZON + 1), *range(1, HORIZON + 1)]
    assert KeyedTable(spark, f"{out}/rejected_quantile_lines").read().count() == 4
