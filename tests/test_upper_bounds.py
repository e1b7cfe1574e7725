"""Tests that the upper bounds used to check till scans need only one shuffle of compact rows per input."""

import numpy as np
import pytest

from shelfcast.cluster import materialize, create_small_df
from shelfcast.operators import dataset, forecasts
from shelfcast.operators.hierarchy import HistorySize


@pytest.mark.parametrize(("n_days", "crowded"), [(5, []), (75, []), (96, ["TEA"])])
def test_pair_scales_are_computed_from_summed_rows(spark, n_days, crowded):
    counts = np.random.default_rng(0).integers(-1, 9, (3, n_days))
    items = ["TEA", "TEA", "JAM"]
    spans = [
        (item, "NO_1", offset, [count or None for count in row[offset : offset + 64]])
        for item, row in zip(items, counts.tolist())
        for offset in range(0, n_days, 64)
    ]
    history_df = create_small_df(
        spark, spans, "item_id string, store_id string, offset int, units array<bigint>"
    )
    scales_df = dataset.pair_scales(history_df, n_days, HistorySize(3, crowded))
    pair_units = {"TEA_NO_1": counts[0] + counts[1], "JAM_NO_1": counts[2]}
    assert dict(scales_df.select("id", "wt").collect()) == {
        key: abs(np.diff(row)).mean() for key, row in pair_units.items()
    }


def test_latest_valid_forecast_selection_shares_shuffle_with_join(spark, capsys):
    runs = [
        (10, 2, [1.0] * 9),
        (11, 1, [0.0] * 8 + [3.0]),
        (11, 2, [float("nan")] + [9.0] * 8),
        (10, 3, [5.0] * 9),
    ]
    schema = "lvl int, id string, origin_day int, h int, scaled_quantiles array<double>"
    quantiles_df = materialize(
        create_small_df(spark, [(12, "TEA_NO_1", *run) for run in 2 * runs], schema)
    )
    schema = "lvl int, id string, item_id string, store_id string, wt double"
    scales_df = materialize(
        create_small_df(spark, [(12, "TEA_NO_1", "TEA", "NO_1", 2.0)], schema)
    )
    bounds_df = forecasts.get_latest_upper_bounds(quantiles_df, scales_df)
    bounds_df.explain()
    assert capsys.readouterr().out.count("Exchange hash") == 2
    assert sorted(bounds_df.collect()) == [
        ("TEA", "NO_1", 12, 11, 6.0),
        ("TEA", "NO_1", 13, 10, 10.0),
    ]
