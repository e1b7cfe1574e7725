from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from shelfcast import ScenarioSettings
from shelfcast.functions.quantiles import QUANTILES
from shelfcast.plans import publishing
from shelfcast.sources.tables import Table
from tests.shop import SETTINGS
from tests.support import LEVELS, to_indexed_pandas

ORIGIN = 250


@pytest.mark.parametrize(
    "levels",
    [(10, 11, 12), range(1, 13), (1, 3, 10, 12)],
    ids=["item trees", "all levels", "some crossing levels"],
)
def test_reconciled_means_match_least_squares_projection(spark, shop, tmp_path, levels):
    rng = np.random.default_rng(5)
    members = {key: rows for key, rows in shop.members().items() if key[0] in levels}
    means = rng.normal(10, 5, (len(members), 10))
    means[:, 2:][rng.random((len(members), 8)) < 0.25] = np.nan
    means[:, 1] = [len(rows) for rows in members.values()]
    input_rows = [
        (series_id, level, ORIGIN, list(row))
        for (level, series_id), row in zip(members, means)
    ]
    input_rows += [input_rows[0], ("nobody_X", 10, ORIGIN, [1.0])]
    means_pdf = pd.DataFrame(input_rows, columns=["id", "lvl", "origin_day", "means"])

    result_df = publishing.least_squares_reconciliation(
        spark, shop.write(tmp_path, past_means=means_pdf), settings=SETTINGS
    )
    result = to_indexed_pandas(result_df, "h", "lvl", "id")
    assert len(result) == np.isfinite(means).sum()
    np.testing.assert_allclose(
        result.loc[2, "reconciled_mean"], result.loc[2, "base_mean"]
    )
    for _, step in result.groupby("h"):
        summing_matrix = np.array(
            [np.isin(range(len(shop.keys)), members[key[1:]]) for key in step.index],
            float,
        )
        expected = (
            summing_matrix @ np.linalg.lstsq(summing_matrix, step["base_mean"])[0]
        )
        np.testing.assert_allclose(step["reconciled_mean"], expected, atol=1e-7)


def scenario_forecast(spark, shop, input_dir, scaled_quantiles):
    """Return one-step-ahead coherent quantiles, given the same scaled quantiles for one item in two stores."""
    input_rows = [
        (f"TEA_1_001_{store}", 12, ORIGIN, 1, scaled_quantiles)
        for store in ("NO_1", "NO_2", "NO_2")
    ]
    input_rows += [
        ("TEA_2_001_NO_1", 12, ORIGIN, 1, scaled_quantiles[:5]),
        ("nobody", 12, ORIGIN, 1, scaled_quantiles),
    ]
    quantiles_pdf = pd.DataFrame(
        input_rows, columns=["id", "lvl", "origin_day", "h", "scaled_quantiles"]
    )
    result_df = publishing.coherent_quantile_forecast(
        spark, shop.write(input_dir, past_quantiles=quantiles_pdf), settings=SETTINGS
    )
    return to_indexed_pandas(result_df, "h", "lvl", "id").loc[1]


def test_scenarios_preserve_input_quantiles_and_are_coherent(spark, shop, tmp_path):
    scaled_quantiles = [-1.0, 0.5, 1.5, 1.0, 2.0, 3.0, 3.5, 5.0, 6.0]
    result = scenario_forecast(spark, shop, tmp_path, scaled_quantiles)
    quantiles = result.loc[:, "q005":"q995"]
    members = shop.members()
    assert (
        set(result.index) == set(members) and (np.diff(quantiles, prepend=0) >= 0).all()
    )

    scale = np.abs(np.diff(shop.counts[0])).mean()
    np.testing.assert_allclose(
        quantiles.loc[12, "TEA_1_001_NO_1"],
        np.sort(scaled_quantiles).clip(min=0) * scale,
    )
    assert result.loc[(1, "Total_X"), ["n_forecast", "n_members"]].tolist() == [2, 8]
    assert (quantiles.loc[12, "TEA_2_001_SU_1"] == 2).all()

    pair_means = result.loc[12, "mean"][
        shop.keys["item_id"] + "_" + shop.keys["store_id"]
    ].to_numpy()
    np.testing.assert_allclose(
        result["mean"], [pair_means[members[key]].sum() for key in result.index]
    )
    summed_store_quantiles = (
        quantiles.loc[12].loc[["TEA_1_001_NO_1", "TEA_1_001_NO_2"]].sum()
    )
    assert (
        quantiles.loc[(11, "NO_TEA_1_001"), "q975"]
        < 0.95 * summed_store_quantiles["q975"]
    )


def test_scenarios_recover_mean_of_skewed_forecast(spark, shop, tmp_path):
    exponential_quantiles = list(-np.log(1 - LEVELS))
    mean = scenario_forecast(spark, shop, tmp_path, exponential_quantiles).loc[
        (12, "TEA_1_001_NO_1"), "mean"
    ]
    assert mean == pytest.approx(np.abs(np.diff(shop.counts[0])).mean(), rel=0.02)


def test_quantiles_of_perfectly_correlated_series_are_additive(spark, shop, tmp_path):
    counts = shop.counts.copy()
    counts[:2] = np.random.default_rng(0).integers(0, 10**6, counts.shape[1])
    result = scenario_forecast(
        spark, shop.with_counts(counts), tmp_path, list(np.arange(9.0))
    ).loc[:, "q005":"q995"]
    np.testing.assert_allclose(
        result.loc[11, "NO_TEA_1_001"], 2 * result.loc[12, "TEA_1_001_NO_1"]
    )


def test_earlier_runs_correct_bias_at_top_levels(spark, shop, tmp_path):
    stationary_shop = shop.with_counts(
        np.random.default_rng(2).normal(100, 10, shop.counts.shape).round()
    )
    units = stationary_shop.series()
    origins = (190, 220, 250)
    biased_quantiles = 1.2 * (
        100 + 10 * np.array([quantile.z for quantile in QUANTILES])
    )
    input_rows = [
        (
            series_id,
            12,
            origin,
            h,
            list(biased_quantiles / np.abs(np.diff(sales)).mean()),
        )
        for (level, series_id), sales in units.items()
        for origin in origins * (level == 12)
        for h in range(1, 29)
    ]
    quantiles_pdf = pd.DataFrame(
        input_rows, columns=["id", "lvl", "origin_day", "h", "scaled_quantiles"]
    )
    input_dir = stationary_shop.write(tmp_path, past_quantiles=quantiles_pdf)
    result_df = publishing.coherent_quantile_forecast(
        spark, input_dir, settings=SETTINGS
    )
    result = to_indexed_pandas(
        result_df.where("lvl <= 3"), "origin_day", "lvl", "id", "h"
    )
    actuals = np.array(
        [
            units[level, series_id][origin + h - 1]
            for origin, level, series_id, h in result.index
        ]
    )
    is_covered = (result["q025"] <= actuals) & (actuals <= result["q975"])
    assert (
        is_covered[190, 1].mean() < 0.1
        and (is_covered.loc[220:].groupby("lvl").mean() >= 0.87).all()
    )


def test_flat_forecast_gains_weekly_seasonality_despite_small_noisy_earlier_run(
    spark, shop, tmp_path
):
    daily_means = np.where(np.arange(1, shop.counts.shape[1] + 1) % 7 < 2, 150, 80)
    seasonal_shop = shop.with_counts(
        np.random.default_rng(3).normal(daily_means, 5, shop.counts.shape).round()
    )
    scales = {
        series_id: np.abs(np.diff(sales)).mean()
        for (level, series_id), sales in seasonal_shop.series().items()
        if level == 12
    }
    flat_quantiles = 100 + 5 * np.array([quantile.z for quantile in QUANTILES])
    runs = [
        *zip(scales, [ORIGIN - 30] * 2, (0.7, 2.1)),
        *((series_id, ORIGIN, 1) for series_id in scales),
    ]
    input_rows = [
        (series_id, 12, origin, h, list(bias * flat_quantiles / scales[series_id]))
        for series_id, origin, bias in runs
        for h in range(1, 29)
    ]
    quantiles_pdf = pd.DataFrame(
        input_rows, columns=["id", "lvl", "origin_day", "h", "scaled_quantiles"]
    )
    input_dir = seasonal_shop.write(tmp_path, past_quantiles=quantiles_pdf)
    result_df = publishing.coherent_quantile_forecast(
        spark, input_dir, settings=SETTINGS
    )
    total = to_indexed_pandas(
        result_df.where(f"lvl = 1 and origin_day = {ORIGIN}"), "h"
    )
    np.testing.assert_allclose(
        total["mean"], len(scales) * daily_means[ORIGIN : ORIGIN + 28], rtol=0.04
    )


def test_pair_without_forecast_falls_back_to_same_weekday_sales(spark, shop, tmp_path):
    counts = shop.counts.copy()
    counts[6] = np.arange(1, counts.shape[1] + 1) % 7
    result = scenario_forecast(spark, shop.with_counts(counts), tmp_path, [1.0] * 9)
    assert (result.loc[(12, "TEA_2_001_SU_1"), "q005":"q995"] == (ORIGIN + 1) % 7).all()


def test_scenarios_respect_settings_and_report_unusable_runs(
    spark, shop, tmp_path, out
):
    input_rows = [
        ("TEA_1_001_NO_1", 12, origin, 1, list(np.arange(9.0)))
        for origin in (ORIGIN, 0, 999, 999)
    ]
    quantiles_pdf = pd.DataFrame(
        input_rows, columns=["id", "lvl", "origin_day", "h", "scaled_quantiles"]
    )
    settings = replace(
        SETTINGS, scenarios=ScenarioSettings(count=3, history_days=2, recent_days=7)
    )
    input_dir = shop.write(tmp_path, past_quantiles=quantiles_pdf)
    result = to_indexed_pandas(
        publishing.coherent_quantile_forecast(spark, input_dir, out, settings=settings),
        "h",
        "lvl",
        "id",
    )
    quantiles = (
        result.loc[(1, 12, "TEA_1_001_NO_1"), "q005":"q995"]
        / np.abs(np.diff(shop.counts[0])).mean()
    )
    assert quantiles.tolist() == pytest.approx([3, 3, 3, 3, 4, 5, 5, 5, 5])
    assert sorted(Table(spark, f"{out}/unusable_runs").read().collect()) == [
        (0, 1),
        (999, 2),
    ]


def test_top_down_allocates_item_means_by_recent_sales_and_preserves_totals(
    spark, shop, tmp_path
):
    input_rows = [
        (f"{item}_X", 10, ORIGIN, [60.0, np.nan, -6.0])
        for item in ("TEA_1_001", "TEA_1_001", "JAM_1_001", "new")
    ]
    means_pdf = pd.DataFrame(input_rows, columns=["id", "lvl", "origin_day", "means"])
    result_df = publishing.top_down_means(
        spark,
        shop.write(tmp_path, past_means=means_pdf),
        settings=SETTINGS,
        window_days=7,
    )
    result = to_indexed_pandas(result_df, "h", "id")["mean"]
    recent_sales = shop.counts[:4, ORIGIN - 7 : ORIGIN].sum(axis=1)
    np.testing.assert_allclose(
        result[1], [60, *(60 * recent_sales / recent_sales.sum())]
    )
    assert result.groupby("h").sum().to_dict() == pytest.approx({1: 120, 3: -12})
