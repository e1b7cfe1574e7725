"""Feature rows for the per-series models: recent lags, calendar features, SNAP benefit days and price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    least,
    lit,
    try_element_at,
    when,
)

from shelfcast.functions.days import (
    slice_days,
    explode_days,
    first_sale_day,
    value_on_day,
)
from shelfcast.operators.calendar import ANY_SNAP, get_state_flag_columns
from shelfcast.operators.hierarchy import SERIES_KEY
from shelfcast.settings import Settings
from shelfcast.sources.schemas import SNAP_COLUMN_PREFIX


def get_state_for_flag(flag: str) -> str:
    """Return the state that a SNAP flag column belongs to."""
    return flag.removeprefix(SNAP_COLUMN_PREFIX).upper()


def shared_feature_names(calendar_features: DataFrame) -> list[str]:
    """Return the numeric features shared by all series on a day. ``day`` itself is the trend feature."""
    return [
        name
        for name in calendar_features.columns
        if name not in ("wm_yr_wk", "event_flags")
    ]


def feature_order(calendar_features: DataFrame, n_lags: int) -> list[str]:
    """Return the feature names in model input order, oldest lag first."""
    lags = [f"lag{lag}" for lag in range(n_lags, 0, -1)]
    return [*lags, *shared_feature_names(calendar_features), "snap", "sell_price"]


def with_labels(series: DataFrame, train_end: int, n_lags: int) -> DataFrame:
    """Add ``first_sale``, ``active`` and ``labels``, using only the history through ``train_end``.

    ``first_sale`` is null if nothing has sold by then. ``active`` holds the units from the first sale on, and
    ``labels`` the subset with a full lag window.
    """
    first_sale = col("first_sale")
    return series.withColumn(
        "first_sale", first_sale_day(slice_days("units", 1, train_end))
    ).withColumns(
        {
            "active": slice_days("units", first_sale, train_end),
            "labels": slice_days("units", first_sale + n_lags, train_end),
        }
    )


def build_training_rows(
    priced_series: DataFrame, calendar_features: DataFrame, settings: Settings
) -> DataFrame:
    """Build one labelled row per series and training day whose lags all fall on or after the first sale."""

    def build_series_features(day: Column) -> dict[str, Column]:
        lags = {
            f"lag{lag}": value_on_day("units", day - lag)
            for lag in range(1, settings.recent_lags + 1)
        }
        return {
            "label": value_on_day("units", day),
            **lags,
            "sell_price": value_on_day("prices", day),
        }

    days = explode_days(
        col("first_sale") + settings.recent_lags,
        settings.train_end,
        build_series_features,
    )
    rows = priced_series.withColumn("first_sale", first_sale_day("units")).select(
        *SERIES_KEY, "state_id", days
    )
    return _with_day_features(rows, calendar_features)


def build_future_rows(
    priced_series: DataFrame, calendar_features: DataFrame, settings: Settings
) -> DataFrame:
    """Build one row per series and day after training. Lags are omitted, as they are filled in during forecasting."""
    days = explode_days(
        settings.train_end + 1,
        settings.forecast_end,
        lambda day: {"sell_price": value_on_day("prices", day)},
    )
    rows = priced_series.select(*SERIES_KEY, "state_id", days).withColumn(
        "h", col("day") - settings.train_end
    )
    return _with_day_features(
        rows.select(*SERIES_KEY, "state_id", "h", "day", "sell_price"),
        calendar_features,
    )


def build_initial_lag_windows(series: DataFrame, settings: Settings) -> DataFrame:
    """Build the lags for the first day after training. Lags before the first sale are null."""
    active_series = with_labels(series, settings.train_end, settings.recent_lags).where(
        col("first_sale").isNotNull()
    )
    lags = (
        try_element_at("active", lit(-lag)).alias(f"lag{lag}")
        for lag in range(1, settings.recent_lags + 1)
    )
    return active_series.select(
        *SERIES_KEY,
        *lags,
        least(array_size("active"), lit(settings.recent_lags)).alias("n_values"),
    )


def _with_day_features(rows: DataFrame, calendar_features: DataFrame) -> DataFrame:
    """Join the calendar features. ``snap`` is the series' state flag at levels keyed by state, else the any-state flag."""
    state_flags = (
        when(col("state_id") == get_state_for_flag(flag), col(flag))
        for flag in get_state_flag_columns(calendar_features)
    )
    leading_columns = [
        name for name in rows.columns if name not in ("state_id", "sell_price")
    ]
    calendar_columns = [
        name for name in calendar_features.columns if name not in ("day", "wm_yr_wk")
    ]
    return rows.join(broadcast(calendar_features), "day").select(
        *leading_columns,
        *calendar_columns,
        coalesce(*state_flags, col(ANY_SNAP)).alias("snap"),
        "sell_price",
    )
