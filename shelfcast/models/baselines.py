"""Lightweight per-series baselines for benchmarking the trained models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    floor,
    get,
    inline,
    lit,
    log,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from shelfcast.functions.days import (
    day_range,
    first_sale_day,
    value_on_day,
    exp_smoothing_level,
)
from shelfcast.functions.numeric import (
    snap_to_zero,
    variance_from_log,
    int_array_literal,
)
from shelfcast.functions.quantiles import (
    QUANTILES,
    gaussian_quantiles,
    mean_pinball_loss,
)
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.features import with_labels
from shelfcast.operators.forecasts import RUN_KEY
from shelfcast.operators.hierarchy import SERIES_KEY
from shelfcast.operators.intermittence import with_sales
from shelfcast.settings import VARIANCE_MODES, Settings

_MIN_SIGMA = 1e-9
_RIDGE_PENALTY = 1.0


def _constant_fit_by_value(
    series: DataFrame, origins: Sequence[int], n_lags: int, days_ahead: int = 0
) -> DataFrame:
    """Compute the initial predictions of the mean and variance models: their target means, before any tree is added.

    The fit depends only on the frequency of each unit count, so the result has one row per origin, series and
    ``value``. Each row holds the fit, the ``scale`` as of the origin, and ``n_ahead``, the value's frequency in
    the next ``days_ahead`` days. ``l2`` and ``log_residual`` are null unless the labels vary. Without labels,
    ``mean`` falls back to the mean since the first sale, or 0.
    """
    day, origin, first_sale, value = map(
        col, ("day", "origin_day", "first_sale", "value")
    )
    value_counts = (
        series.withColumn("first_sale", first_sale_day("units"))
        .withColumn("origin_day", explode(int_array_literal(origins)))
        .withColumn("day", explode(day_range(1, origin + days_ahead)))
        .withColumn("value", value_on_day("units", day))
        .groupBy(*RUN_KEY, "value")
        .agg(
            count_if(day.between(first_sale + n_lags, origin)).alias("n_labels"),
            count_if(day.between(first_sale, origin)).alias("n_active"),
            count_if(day > origin).alias("n_ahead"),
            F.sum(
                when(day <= origin, F.abs(value - value_on_day("units", day - 1)))
            ).alias("change"),
        )
    )
    run_window = Window.partitionBy(*RUN_KEY)

    def weighted_mean(term: Column, weight_column: str) -> Column:
        return try_divide(
            F.sum(term * col(weight_column)).over(run_window),
            F.sum(weight_column).over(run_window),
        )

    squared_residual = when(col("n_labels") > 0, F.pow(value - col("mean"), 2))
    return (
        value_counts.withColumn(
            "scale", try_divide(F.sum("change").over(run_window), origin - 1)
        )
        .withColumn(
            "mean",
            coalesce(
                weighted_mean(value, "n_labels"),
                weighted_mean(value, "n_active"),
                lit(0.0),
            ),
        )
        .withColumn(
            "l2",
            F.min(when(squared_residual > 0, squared_residual)).over(run_window) / 2,
        )
        .withColumn(
            "log_residual", weighted_mean(log(squared_residual + col("l2")), "n_labels")
        )
    )


def _fit_constant_models(series: DataFrame, settings: Settings) -> DataFrame:
    by_value = _constant_fit_by_value(
        series, [settings.train_end], settings.recent_lags
    )
    return by_value.select(*SERIES_KEY, "mean", "l2", "log_residual").distinct()


def _variance(mode: str) -> Column:
    return variance_from_log(col("log_residual"), col("l2"), mode)


def constant_moments(series: DataFrame, settings: Settings) -> DataFrame:
    """Return each series' constant fit as arrays of ``means`` and ``variances`` over one horizon."""
    return _fit_constant_models(series, settings).select(
        *SERIES_KEY,
        array_repeat("mean", settings.horizon).alias("means"),
        array_repeat(_variance(settings.variance_mode), settings.horizon).alias(
            "variances"
        ),
    )


def compare_variance_modes(series: DataFrame, settings: Settings) -> DataFrame:
    """Compare the constant fit's standard deviation under both variance modes for each series whose labels vary."""
    sigmas = (
        snap_to_zero(sqrt(_variance(mode)), _MIN_SIGMA).alias(f"sigma_{mode}")
        for mode in VARIANCE_MODES
    )
    fits = (
        _fit_constant_models(series, settings)
        .where(col("l2").isNotNull())
        .select(*SERIES_KEY, "mean", "l2", *sigmas)
    )
    return fits.withColumn("collapsed", col("sigma_default") < col("sigma_inverse") / 2)


def backtest_constant_fit(
    series: DataFrame, origins: Sequence[int], settings: Settings
) -> DataFrame:
    """Compute the constant fit's scaled pinball loss per origin, variance mode and level, without lookahead."""
    n_ahead = col("n_ahead")
    fits = _constant_fit_by_value(
        series, origins, settings.recent_lags, settings.horizon
    )
    sigmas = create_map(
        *(
            part
            for mode in VARIANCE_MODES
            for part in (lit(mode), sqrt(_variance(mode)))
        )
    )
    scorable = fits.where((col("scale") > 0) & (n_ahead > 0))
    by_mode = scorable.select("*", explode(sigmas).alias("variance_mode", "sigma"))
    loss = mean_pinball_loss(
        col("value"), gaussian_quantiles(col("mean"), col("sigma"))
    ) / col("scale")
    return by_mode.groupBy("origin_day", "variance_mode", "lvl").agg(
        (F.sum(n_ahead) / settings.horizon).cast("bigint").alias("n_series"),
        (F.sum(loss * n_ahead) / F.sum(n_ahead)).alias("loss"),
    )


def weekday_quantiles(
    series: DataFrame, calendar: Calendar, train_end: int
) -> DataFrame:
    """Compute nine empirical quantiles of units per series and weekday, from the first sale through ``train_end``."""
    weekdays = (
        struct(lit(wday).alias("wday"), int_array_literal(days).alias("days"))
        for wday, days in calendar.days_by_weekday.items()
    )
    active_days = F.filter(
        "days", lambda day: day.between(col("first_sale"), train_end)
    )
    sorted_units = sort_array(
        transform(active_days, lambda day: value_on_day("units", day))
    )
    by_weekday = (
        series.withColumn("first_sale", first_sale_day("units"))
        .select("*", inline(array(*weekdays)))
        .select(*SERIES_KEY, "wday", sorted_units.alias("units"))
    )
    n_days = array_size("units")
    ranks = {
        quantile.column: floor((n_days * quantile.per_mille - 1) / 1000).cast("int")
        for quantile in QUANTILES
    }
    stats = struct(
        n_days.alias("n_days"),
        *(get("units", rank).alias(name) for name, rank in ranks.items()),
    )
    return by_weekday.select(
        *SERIES_KEY, "wday", inline(when(n_days > 0, array(stats)))
    )


def forecast_smoothed_demand(
    series: DataFrame, train_end: int, alpha: float
) -> DataFrame:
    """Forecast a flat ``mean`` per series: smoothed demand probability times smoothed demand size.

    The probability is updated daily, so it decays when a series stops selling (Teunter, Syntetos and Babai, 2011).
    """
    probability = exp_smoothing_level(
        transform("active", lambda units: (units > 0).cast("int")), alpha
    )
    levels = with_sales(series, train_end).select(
        *SERIES_KEY,
        coalesce(probability, lit(0.0)).alias("sale_chance"),
        exp_smoothing_level(col("sales"), alpha).alias("sale_size"),
    )
    return levels.withColumn(
        "mean", coalesce(col("sale_chance") * col("sale_size"), lit(0.0))
    )


def autoregressive_forecast(series: DataFrame, settings: Settings) -> DataFrame:
    """Forecast each trainable series recursively, using a ridge regression on its own recent lags."""
    n_lags = settings.recent_lags

    def forecast_series(active: np.ndarray) -> list[float]:
        windows = np.lib.stride_tricks.sliding_window_view(
            active.astype(float), n_lags + 1
        )
        # Centre the data so that the intercept is not penalised.
        means = windows.mean(axis=0)
        gram = (windows - means).T @ (windows - means)
        weights = np.linalg.solve(
            gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(n_lags), gram[:-1, -1]
        )
        values = list(windows[-1, 1:])
        for _ in range(settings.horizon):
            values.append(means[-1] + (values[-n_lags:] - means[:-1]) @ weights)
        return values[n_lags:]

    def forecast_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (row.lvl, row.id, forecast_series(row.active), len(row.active) - n_lags)
                for row in batch.itertuples()
                if row.active is not None and len(row.active) > n_lags
            ]
            if rows:
                yield pd.DataFrame(rows)

    active = with_labels(series, settings.train_end, n_lags).select(
        *SERIES_KEY, "active"
    )
    forecasts = active.mapInPandas(
        forecast_partition, "lvl int, id string, means array<double>, n_train int"
    )
    steps = forecasts.select("*", posexplode("means").alias("index", "mean"))
    return steps.select(*SERIES_KEY, (col("index") + 1).alias("h"), "mean", "n_train")
