"""Test that sketch estimates match the exact results within their error bounds."""

import numpy as np
import pandas as pd

from shelfcast.plans import evaluation, ingestion
from tests.compare import run_named_query
from tests.support import LEVELS, to_indexed_pandas


def assert_ranks_are_close(estimates, exact, group_columns):
    assert set(estimates.index.droplevel("quantile")) == set(
        exact.groupby(group_columns).groups
    )
    for key, group in exact.groupby(group_columns):
        values = np.sort(group["value"])
        approx = estimates.loc[key]
        assert set(approx["n_values"]) == {len(values)}
        assert (
            np.isin(approx["value"], values).all()
            and approx["value"].is_monotonic_increasing
        )
        assert (
            np.searchsorted(values, approx["value"], "left")
            <= (LEVELS + 0.001) * len(values) + 1
        ).all()
        assert (
            np.searchsorted(values, approx["value"], "right")
            >= (LEVELS - 0.001) * len(values) - 1
        ).all()


def test_residual_quantiles(spark, rough_dir):
    moments = (
        run_named_query("forecast_moment_alignment", rough_dir)
        .to_pandas()
        .query("sigma > 0")
    )
    exact = moments.eval("day = origin_day + h").merge(
        run_named_query("hierarchy_rollup", rough_dir).to_pandas()
    )
    exact = exact.eval("value = (units - mean) / sigma").assign(
        week_ahead=(exact["h"] + 6) // 7
    )
    estimates = to_indexed_pandas(
        evaluation.approx_residual_quantiles(spark, rough_dir),
        "lvl",
        "week_ahead",
        "quantile",
    )
    assert_ranks_are_close(estimates, exact, ["lvl", "week_ahead"])


def test_active_series(spark, rough_dir):
    scans, calendar = (
        pd.read_parquet(f"{rough_dir}/{name}.parquet")
        for name in ("till_scans", "retail_calendar")
    )
    sales = (
        scans[scans["units"] > 0]
        .assign(date=scans["sold_at"].dt.strftime("%Y-%m-%d"))
        .merge(calendar)
    )
    sales["pair"] = list(zip(sales["item_id"], sales["store_id"]))
    scoped_sales = pd.concat(
        [sales.assign(scope="state"), sales.assign(scope="all", state_id="all")]
    )
    exact = scoped_sales.groupby(["scope", "state_id", "wm_yr_wk"])[
        ["pair", "item_id"]
    ].nunique()

    estimates = to_indexed_pandas(
        ingestion.approx_active_series(spark, rough_dir),
        "scope",
        "state_id",
        "wm_yr_wk",
    )
    assert estimates.index.equals(exact.index)
    np.testing.assert_allclose(estimates, exact, rtol=0.05)
