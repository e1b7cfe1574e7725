"""Test that custom grouping forecasts are joined to the forecast horizon only, not the full series history."""

import re

from shelfcast.plans import groupings
from tests.shop import SETTINGS


def test_sales_and_prices_are_sliced_to_horizon_before_shuffle(
    spark, shop, shop_dir, out, capsys
):
    forecast_df = groupings.custom_hierarchy_forecast(
        spark, shop_dir, out, settings=SETTINGS
    )
    forecast_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert set(
        re.findall(
            rf"slice\((\w+)#\d+, {SETTINGS.train_end + 1}, {SETTINGS.horizon}\)",
            pre_shuffle_plan,
        )
    ) == {
        "units",
        "prices",
    }
    item_rows = (
        forecast_df.where("id = 'TEA_2_001_X' and interval_pct = 60")
        .orderBy("h")
        .collect()
    )
    expected = shop.series()[10, "TEA_2_001_X"][
        SETTINGS.train_end : SETTINGS.observed_end
    ]
    assert [row.units for row in item_rows] == expected.tolist()
