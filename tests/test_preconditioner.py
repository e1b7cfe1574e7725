"""Tests that reconciliation converges quickly on large panels and matches least squares on irregular ones."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from shelfcast import InputError
from shelfcast.cluster import create_small_df
from shelfcast.operators import crossing, reconciliation
from shelfcast.operators.hierarchy import KEYS, SERIES_KEY, explode_levels
from tests.support import to_indexed_pandas

ORIGIN = 250
KEY_SCHEMA = ", ".join(f"{key} string" for key in KEYS)


def build_panel(n_stores, n_items, fraction=1.0):
    """Return hierarchy keys for a random fraction of all store-item pairs, with skewed state and department sizes."""
    rng = np.random.default_rng(0)
    states = rng.zipf(1.5, n_stores) % 4
    departments = rng.zipf(1.5, n_items) % 9
    return [
        (
            f"st{states[store]}",
            f"s{store}",
            f"c{departments[item] // 3}",
            f"d{departments[item]}",
            f"i{item}",
        )
        for store, item in product(range(n_stores), range(n_items))
        if rng.random() < fraction
    ]


def build_irregular_panel():
    """Return a panel with missing and duplicate pairs, null keys, and items and stores with multiple parents."""
    edge_cases = [
        (None, "s0", "c0", None, "new"),
        ("st1", "s1", None, "d1", "new"),
        ("far", "s2", "c2", "d1", "i0"),
    ]
    keys = build_panel(5, 12, 0.7)
    duplicate_pairs = [
        keys[0],
        ("far", *keys[1][1:]),
        ("far", *keys[2][1:]),
        (*keys[3][:3], "other", keys[3][4]),
    ]
    return keys + edge_cases + duplicate_pairs


def build_series_membership(spark, keys):
    """Map each ``row`` index to every series it belongs to, and assign each series an index."""
    keys_df = create_small_df(
        spark,
        [(*key, index) for index, key in enumerate(keys)],
        f"{KEY_SCHEMA}, row int",
    )
    members = explode_levels(keys_df).toArrow().to_pandas()
    return members.assign(series=members.groupby(list(SERIES_KEY)).ngroup())


def reconcile_noisy_means(spark, keys, members, fractions=(1.0,)):
    """Reconcile noisy base means and return one pandas DataFrame per forecast step.

    ``fractions`` gives the fraction of series that have a mean at each step, either overall or per level.
    The horizon includes one extra step with no means, which produces no rows.
    """
    sizes = members.groupby(list(SERIES_KEY)).size()
    rng = np.random.default_rng(1)
    levels = sizes.index.get_level_values("lvl")
    probabilities = np.column_stack(
        [np.broadcast_to(fraction, 12)[levels - 1] for fraction in fractions]
    )
    noisy_means = sizes.to_numpy()[:, None] * rng.normal(1, 0.2, probabilities.shape)
    means = np.where(
        rng.random(probabilities.shape) < probabilities, noisy_means, np.nan
    )
    rows = [
        (ORIGIN, level, series_id, values)
        for (level, series_id), values in zip(sizes.index, means.tolist())
    ]
    means_df = create_small_df(
        spark, rows, "origin_day int, lvl int, id string, means array<double>"
    )
    result = reconciliation.reconcile_least_squares(
        means_df, create_small_df(spark, keys, KEY_SCHEMA), len(fractions) + 1
    )
    result = to_indexed_pandas(result, "h", *SERIES_KEY)
    assert len(result) == np.isfinite(means).sum()
    return [step.droplevel("h") for _, step in result.groupby("h")]


def assert_least_squares(steps, members):
    membership_matrix = pd.crosstab([members["lvl"], members["id"]], members["row"])
    for step in steps:
        summing_matrix = membership_matrix.loc[step.index].to_numpy(float)
        expected = (
            summing_matrix @ np.linalg.lstsq(summing_matrix, step["base_mean"])[0]
        )
        np.testing.assert_allclose(step["reconciled_mean"], expected, atol=1e-7)


def test_complete_panel_converges_in_one_iteration(spark, monkeypatch):
    monkeypatch.setattr(crossing, "_MAX_PASSES", 2)
    keys = build_panel(6, 30)
    members = build_series_membership(spark, keys)
    assert_least_squares(reconcile_noisy_means(spark, keys, members), members)


def test_irregular_panel_matches_least_squares_with_missing_means(spark, monkeypatch):
    monkeypatch.setattr(crossing, "_ROWS_PER_BLOCK", 15)
    monkeypatch.setattr(crossing, "MAX_PULLS", 400)
    keys = build_irregular_panel()
    members = build_series_membership(spark, keys)
    level_masks = [
        np.isin(range(1, 13), levels)
        for levels in ((1,), (3, 5), (3, 10), (9, 11), (2, 4, 12), range(1, 12))
    ]
    assert_least_squares(
        reconcile_noisy_means(
            spark, keys, members, [1.0, 0.95, 0.8, 0.8, 0.5, 0.5, 0.2, *level_masks]
        ),
        members,
    )


@pytest.mark.parametrize(("n_stores", "n_items"), [(10, 40), (40, 1000)])
def test_converges_in_few_iterations_at_100x_rows(
    spark, monkeypatch, n_stores, n_items
):
    monkeypatch.setattr(crossing, "_MAX_PASSES", 25)
    keys = build_panel(n_stores, n_items, 0.8)
    members = build_series_membership(spark, keys)
    for step in reconcile_noisy_means(spark, keys, members, [1.0, 0.95]):
        residuals = members.join(
            (step["base_mean"] - step["reconciled_mean"]).rename("pull"),
            on=list(SERIES_KEY),
        )
        np.testing.assert_allclose(residuals.groupby("row")["pull"].sum(), 0, atol=1e-5)
        if len(step) == members["series"].nunique():
            np.testing.assert_allclose(
                step["reconciled_mean"].groupby("lvl").sum(),
                step["reconciled_mean"].iloc[0],
            )


def test_rejects_panel_exceeding_cell_limit(spark, monkeypatch):
    monkeypatch.setattr(crossing, "MAX_PULLS", 3)
    with pytest.raises(InputError, match="at most 3 departments"):
        reconcile_noisy_means(
            spark, build_panel(4, 4), build_series_membership(spark, build_panel(4, 4))
        )
