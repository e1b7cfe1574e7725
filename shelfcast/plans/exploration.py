"""Jobs that aggregate, profile and export sales and prices without fitting any models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shelfcast.cluster import materialize
from shelfcast.functions.days import total
from shelfcast.operators import intermittence, prices, profiles
from shelfcast.operators.aggregates import sum_arrays
from shelfcast.operators.hierarchy import (
    KEYS,
    PAIR_LEVEL,
    SERIES_KEY,
    explode_days,
    check_level_coherence,
    explode_levels,
)
from shelfcast.run import Run
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import schemas

# Spark only pushes a per-group top-N limit below the shuffle for limits up to this size.
_MAX_SAMPLE_PER_LEVEL = 1000


def hierarchy_rollup(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up daily sales to all 12 hierarchy levels, with one row per series and observed day, including zeros."""
    return explode_days(
        Run(spark, input_dir, settings=settings)
        .series_to_store(keys=KEYS)
        .drop("n_members")
    )


def hierarchy_coherence_check(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each level sums to the daily grand total. Differences are sales from rows with a null key."""
    return check_level_coherence(
        Run(spark, input_dir, settings=settings).series(), settings.observed_end
    )


def active_panel_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export each series' active days to compact files, globally sorted by id and day when read in filename order."""
    run = Run(spark, input_dir, output_dir, settings)
    return (
        run.table("active_panel")
        .replace(profiles.build_active_panel(run.series(), settings))
        .read()
    )


def series_scale_profile(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each series' selling period, volume and scale, with and without the validation period."""
    return profiles.scale_profile(
        Run(spark, input_dir, settings=settings).series(), settings
    )


def forecast_eligibility(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which series each model can train on, which need a fallback, and their training row counts."""
    return profiles.assess_eligibility(
        Run(spark, input_dir, settings=settings).series(), settings
    )


def demand_pattern_classes(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each series' training demand as smooth, erratic, intermittent or lumpy to guide model selection.

    Gaussian quantiles suit smooth series. The neural network or empirical quantiles work better for the rest.
    """
    run = Run(spark, input_dir, settings=settings)
    return intermittence.classify_demand_patterns(
        run.series(settings.train_end), settings.train_end
    )


def suspected_stockouts(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: Settings = DEFAULTS,
    false_alarms: float = 0.001,
) -> DataFrame:
    """Detect improbably long zero-sales periods for each item-store pair and estimate the lost units.

    Models interpret these days as zero demand. Periods flagged ``is_open`` extend to the last observed day and may
    indicate a delisting. ``false_alarms`` is the tolerated number of false positives per series.
    """
    pairs = Run(spark, input_dir, settings=settings).series(levels=[PAIR_LEVEL])
    return intermittence.detect_stockouts(pairs, settings.observed_end, false_alarms)


def event_demand_lift(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute demand lift per series and named event, relative to non-event days since the series' first sale."""
    run = Run(spark, input_dir, settings=settings)
    return profiles.event_lift(run.series(), run.calendar, settings.observed_end)


def series_trial_sample(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    per_level: int = 100,
) -> DataFrame:
    """Take a deterministic sample of series, stratified by level, and write their full history for trial runs.

    Sampling needs only the keys, so only the sampled series are aggregated.
    """
    if not 1 <= per_level <= _MAX_SAMPLE_PER_LEVEL:
        raise ValueError(f"per_level must lie between 1 and {_MAX_SAMPLE_PER_LEVEL}")
    run = Run(spark, input_dir, output_dir, settings)
    sampled_keys = profiles.sample_by_level(run.catalog(), per_level)
    members = explode_levels(run.inputs.history_spans(settings.observed_end)).join(
        broadcast(sampled_keys), list(SERIES_KEY)
    )
    sample = materialize(
        sum_arrays(
            members,
            sampled_keys.columns,
            ["units"],
            settings.observed_end,
            offset="offset",
        )
    )
    run.table("trial_sample").replace(explode_days(sample.select(*SERIES_KEY, "units")))
    return sample.select(*sampled_keys.columns, total("units").alias("total_units"))


def series_weekly_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the average weekly shelf price for each state-item and item-store series."""
    return prices.series_prices(Run(spark, input_dir).inputs.read(schemas.PRICES))


def daily_series_prices(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Expand weekly series prices to one row per day. Weeks without a price produce no rows."""
    run = Run(spark, input_dir, settings=settings)
    weekly = prices.series_prices(run.inputs.read(schemas.PRICES))
    daily = weekly.join(
        broadcast(run.calendar.days.select("day", "wm_yr_wk")), "wm_yr_wk"
    )
    return daily.select(*SERIES_KEY, "day", "wm_yr_wk", "sell_price")


def state_price_matrix(
    spark: SparkSession, input_dir: str, *, states: Sequence[str] = ("AV", "KE", "ZO")
) -> DataFrame:
    """Pivot weekly item prices into one column for each of the given states."""
    return prices.pivot_prices_by_state(
        Run(spark, input_dir).inputs.read(schemas.PRICES), states
    )


def price_coverage_gaps(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find periods where an active series has no price feature, with the units sold in each period."""
    run = Run(spark, input_dir, settings=settings)
    series = run.series(levels=prices.PRICED_LEVELS)
    priced_series = prices.with_daily_prices(
        series, prices.series_prices(run.inputs.read(schemas.PRICES)), run.calendar
    )
    return prices.find_price_gaps(
        priced_series, run.calendar, settings.train_end, settings.forecast_end
    )


def hierarchy_weekly_revenue(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute revenue from each store's shelf prices and roll up weekly units and revenue to all levels."""
    run = Run(spark, input_dir, settings=settings)
    return prices.weekly_revenue(
        run.history(),
        run.inputs.read(schemas.PRICES),
        run.calendar,
        settings.observed_end,
    )
