import pandas as pd
import pytest

from shelfcast import InputError, Settings
from shelfcast.operators import calendar as calendars
from shelfcast.operators.calendar import Calendar, per_series_features, pooled_features
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import Table
from tests.support import to_indexed_pandas


def create_calendar(spark, shop, input_dir, rows):
    return Calendar(
        Inputs(spark, shop.write(input_dir, retail_calendar=rows)).calendar(), 20
    )


@pytest.mark.parametrize("column", ["store_id", "d_17"])
def test_rejects_history_missing_key_or_day_column(spark, shop, tmp_path, column):
    inputs = Inputs(
        spark, shop.write(tmp_path, unit_history=shop.history().drop(columns=column))
    )
    with pytest.raises(InputError, match=column):
        inputs.history(20)


def test_rejects_missing_tables_and_wrong_column_types(spark, shop, tmp_path):
    inputs = Inputs(
        spark,
        shop.write(tmp_path, weekly_prices=shop.prices.astype({"sell_price": str})),
    )
    with pytest.raises(InputError, match="sell_price is string"):
        inputs.read("weekly_prices")
    with pytest.raises(InputError, match="till_scans"):
        inputs.read("till_scans")


def test_reads_table_from_first_matching_folder_and_pins_version(
    spark, shop, shop_dir, out
):
    prices_df = Inputs(spark, shop_dir).read("weekly_prices")
    Table(spark, f"{out}/weekly_prices").replace(prices_df.limit(3))
    inputs = Inputs(spark, f"{out},{shop_dir}")
    assert (inputs.read("weekly_prices").count(), inputs.history_keys().count()) == (
        3,
        len(shop.keys),
    )
    assert Inputs(spark, f"{shop_dir},{out}").read("weekly_prices").count() == len(
        shop.prices
    )

    Table(spark, f"{out}/weekly_prices").replace(prices_df.limit(5))
    new_inputs = Inputs(spark, f"{out},{shop_dir}")
    assert (
        inputs.read("weekly_prices").count(),
        new_inputs.read("weekly_prices").count(),
    ) == (3, 5)
    assert inputs.fingerprint("weekly_prices") != new_inputs.fingerprint(
        "weekly_prices"
    )


def test_fingerprint_changes_only_when_files_change(spark, shop, tmp_path):
    inputs = Inputs(spark, shop.write(tmp_path))
    before = inputs.fingerprint("weekly_prices")
    assert inputs.fingerprint("weekly_prices") == before
    shop.write(tmp_path, weekly_prices=shop.prices[1:])
    assert inputs.fingerprint("weekly_prices") != before


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda rows: rows.drop(index=5), "gap or a repeat at day 6"),
        (lambda rows: pd.concat([rows, rows[3:4]]), "gap or a repeat at day 5"),
        (lambda rows: rows[:19], "between 20 and"),
        (lambda rows: rows.replace({"2020-06-08": "soon"}), "valid date"),
        (lambda rows: rows.replace({"wm_yr_wk": {898: 900}}), "unbroken"),
    ],
)
def test_rejects_invalid_calendar(spark, shop, tmp_path, spoil, complaint):
    with pytest.raises(InputError, match=complaint):
        create_calendar(spark, shop, tmp_path, spoil(shop.calendar))


def test_rejects_calendar_too_large_to_broadcast(spark, shop, tmp_path, monkeypatch):
    monkeypatch.setattr(calendars, "MAX_DAYS", 100)
    with pytest.raises(InputError, match="and 100 days"):
        create_calendar(spark, shop, tmp_path, shop.calendar)


def test_event_in_both_columns_counts_twice(spark, shop, tmp_path):
    rows = shop.calendar.copy()
    rows.loc[0, ["event_name_1", "event_name_2"]] = "Éclair day"
    features = to_indexed_pandas(
        per_series_features(create_calendar(spark, shop, tmp_path, rows), 2020), "day"
    )
    assert features.loc[[1, 2, 10], ["event_flags", "num_events"]].values.tolist() == [
        ["02", 2],
        ["00", 0],
        ["11", 2],
    ]


def test_accepts_calendar_without_events(spark, shop, tmp_path):
    rows = shop.calendar.assign(
        **dict.fromkeys(calendars.EVENT_COLUMNS, pd.Series(dtype="string"))
    )
    calendar = create_calendar(spark, shop, tmp_path, rows)
    assert per_series_features(calendar, 2020).select(
        "event_flags", "num_events"
    ).distinct().collect() == [("", 0)]
    assert pooled_features(calendar, 2020, calendar.event_codes).select(
        "event_name_1"
    ).distinct().collect() == [(-1,)]


@pytest.mark.parametrize(
    "change",
    [{"seasonal_lags": (27, 35)}, {"variance_mode": "other"}, {"train_end": 4}],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        Settings(**change)
