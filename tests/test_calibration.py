"""Test that recalibration corrects overly narrow intervals using only data available at each forecast origin."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.cluster import create_small_df
from shelfcast.functions.quantiles import QUANTILES
from shelfcast.operators.calibration import recalibrate
from shelfcast.plans.evaluation import recalibrated_quantiles
from tests.shop import SETTINGS
from tests.support import LEVELS, to_indexed_pandas

HORIZON, WINDOW = SETTINGS.horizon, 100
ORIGINS = range(HORIZON, SETTINGS.observed_end + 1, HORIZON)
# Actual sales have five times the forecast standard deviation, and a mean of 100 rather than 95.
INPUT_QUANTILES = 95 + 2 * np.array([quantile.z for quantile in QUANTILES])


@pytest.fixture(scope="module")
def noisy(shop):
    counts = np.random.default_rng(3).normal(100, 10, shop.counts.shape).round()
    counts[-1] = 100
    return shop.with_counts(counts)


@pytest.fixture(scope="module")
def found(spark, noisy, tmp_path_factory):
    ids = [series_id for level, series_id in noisy.members() if level == 12]
    runs = pd.DataFrame(
        [
            (series_id, 12, origin)
            for series_id in (*ids, ids[0], "nobody")
            for origin in ORIGINS
        ]
    )
    runs.columns = ["id", "lvl", "origin_day"]
    input_dir = noisy.write(
        tmp_path_factory.mktemp("calibration"),
        past_means=runs.assign(means=[[95.0] * HORIZON] * len(runs)),
        past_variances=runs.assign(variances=[[4.0] * HORIZON] * len(runs)),
        past_quantiles=runs[:1].assign(h=1, scaled_quantiles=[[np.nan, 1.0]]),
    )
    recalibrated_df = recalibrated_quantiles(
        spark, input_dir, settings=SETTINGS, window_days=WINDOW
    )
    return to_indexed_pandas(recalibrated_df, "origin_day", "id", "h")


def test_keeps_all_known_series_even_without_scale_or_actuals(noisy, found):
    assert len(found) == len(ORIGINS) * len(noisy.keys) * HORIZON


def test_only_runs_without_prior_errors_are_unchanged(found):
    early_runs = found.loc[: 3 * HORIZON, ["n_errors", "is_shifted"]].drop_duplicates()
    assert early_runs.values.tolist() == [
        [0, False],
        [7 * HORIZON, True],
        [14 * HORIZON, True],
    ]
    np.testing.assert_allclose(
        found.loc[HORIZON].loc[:, "q005":].drop_duplicates(), [INPUT_QUANTILES]
    )


def test_level_with_few_errors_shrinks_toward_pooled_shift(spark):
    run_schema = "model string, origin_day int, lvl int"
    shifts = [
        ("m", 9, level, n, [shift] * 9)
        for level, n, shift in [(0, 1000, 1.0), (10, 50, 6.0), (12, 800, 6.0)]
    ]
    forecasts = [("m", 9, level, "x", 1, 2.0, [10.0] * 9) for level in (10, 11, 12)]
    recalibrated_df = recalibrate(
        create_small_df(
            spark,
            forecasts,
            f"{run_schema}, id string, h int, wt double, values array<double>",
        ),
        create_small_df(
            spark, shifts, f"{run_schema}, n_errors long, shifts array<double>"
        ),
        prior_errors=200,
    )
    assert to_indexed_pandas(recalibrated_df, "lvl")["q500"].tolist() == pytest.approx(
        [14, 12, 20]
    )


def test_shifts_match_error_quantiles_in_window(noisy, found):
    scales = np.abs(np.diff(noisy.counts[:-1])).mean(axis=1, keepdims=True)
    for origin in (ORIGINS[10], ORIGINS[-1]):
        actual = noisy.counts[:-1, origin - WINDOW : origin]
        shifts = (
            found.loc[(origin, "TEA_1_001_NO_1", 1), "q005":].to_numpy(float)
            - INPUT_QUANTILES
        ) / scales[0]
        cdf_upper = [
            ((actual - q) / scales <= shift + 1e-9).mean()
            for q, shift in zip(INPUT_QUANTILES, shifts)
        ]
        cdf_lower = [
            ((actual - q) / scales < shift - 1e-9).mean()
            for q, shift in zip(INPUT_QUANTILES, shifts)
        ]
        assert (cdf_lower <= LEVELS).all() and (LEVELS <= cdf_upper).all()


def test_intervals_reach_nominal_coverage_out_of_sample(noisy, found):
    held_out = found.loc[WINDOW : SETTINGS.train_end].drop("JAM_1_001_SU_1", level="id")
    units = noisy.series()
    actual = np.array(
        [
            units[12, series_id][origin + h - 1]
            for origin, series_id, h in held_out.index
        ]
    )
    assert (
        (INPUT_QUANTILES[1] <= actual) & (actual <= INPUT_QUANTILES[-2])
    ).mean() < 0.35
    assert (
        (held_out["q025"] <= actual) & (actual <= held_out["q975"])
    ).mean() == pytest.approx(0.95, abs=0.02)
    assert (
        (held_out["q250"] <= actual) & (actual <= held_out["q750"])
    ).mean() == pytest.approx(0.5, abs=0.05)
