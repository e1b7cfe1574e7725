"""Jobs that run the per-series forecaster with user-defined groupings and prediction intervals."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, elt, inline, lit, sqrt, struct

from shelfcast.errors import InputError
from shelfcast.functions.days import slice_days, collect_runs, value_on_day
from shelfcast.functions.quantiles import (
    central_quantiles,
    validate_intervals,
    gaussian_quantile,
    upper_quantile,
)
from shelfcast.models import boosted
from shelfcast.operators import submission
from shelfcast.operators.aggregates import sum_arrays
from shelfcast.operators.calendar import per_series_features
from shelfcast.operators.hierarchy import KEYS, LEVELS, SERIES_KEY, explode_groupings
from shelfcast.operators.joins import shuffle_join
from shelfcast.operators.prices import (
    PRICED_KEYS,
    PRICED_LEVELS,
    series_prices,
    with_daily_prices,
)
from shelfcast.plans import stages, waves
from shelfcast.run import Run
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import schemas

Grouping = Sequence[str]

_DAY_ARRAYS = ("units", "prices")


def forecast_groupings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    groupings: Sequence[Grouping] = tuple(LEVELS.values()),
    priced: Sequence[Grouping] = tuple(LEVELS[level] for level in PRICED_LEVELS),
    intervals: Collection[float] | None = None,
) -> DataFrame:
    """Aggregate, fit and forecast series for arbitrary hierarchy groupings and central prediction intervals.

    A grouping is a tuple of hierarchy keys. Groupings also listed in ``priced`` use their mean shelf price as a
    feature, and those containing ``state_id`` use their state's benefit days. Intervals are percentages and default to
    ``settings.intervals``. The median and interval bounds are written to the ``submission`` CSV table. Returns one row
    per series, step and interval with actual sales; ``interval_pct`` is an integer unless an interval is fractional.

    Completed fits are reused after an interruption, and when only the intervals or the variance mode change.
    """
    levels = dict(enumerate(dict.fromkeys(map(tuple, groupings)), start=1))
    _validate_groupings(levels.values(), priced)
    intervals = (
        settings.intervals if intervals is None else validate_intervals(intervals)
    )
    run = Run(
        spark, input_dir, output_dir, settings, calendar_end=settings.observed_end
    )
    priced_levels = {
        level: keys for level, keys in levels.items() if keys in map(tuple, priced)
    }
    fingerprint = stages.fit_stamp(run, levels, priced_levels)
    series = (
        run.table("grouped_series")
        .ensure(fingerprint, lambda: _build_priced_series(run, levels, priced_levels))
        .read()
    )

    def fit_and_forecast() -> DataFrame:
        calendar = per_series_features(run.calendar, settings.base_year)
        fits = waves.fit_series(
            series,
            calendar,
            settings,
            boosted.forecast_only,
            run.table("grouped_fits"),
            fingerprint,
        )
        return boosted.forecast_steps(fits, {"variance": settings.variance_mode}).where(
            col("h") <= settings.horizon
        )

    steps = (
        run.table("grouped_forecasts")
        .ensure(f"{fingerprint}/{settings.variance_mode}", fit_and_forecast)
        .read()
    )
    _write_submission(run, steps, intervals)

    z_scores = (
        struct(lit(pct).alias("interval_pct"), lit(upper_quantile(pct).z).alias("z"))
        for pct in intervals
    )
    first_day = settings.train_end + 1
    last_day = settings.observed_end
    sigma = sqrt("variance")
    actuals = series.select(
        *SERIES_KEY,
        *(slice_days(name, first_day, last_day).alias(name) for name in _DAY_ARRAYS),
    )
    return (
        shuffle_join(steps, actuals, SERIES_KEY)
        .select("*", inline(array(*z_scores)))
        .select(
            elt("lvl", *(lit(",".join(keys)) for keys in levels.values())).alias(
                "grouping_keys"
            ),
            "id",
            "h",
            "interval_pct",
            "method",
            value_on_day("units", col("h")).alias("units"),
            value_on_day("prices", col("h")).alias("sell_price"),
            "mean",
            "variance",
            gaussian_quantile(col("mean"), sigma, -col("z")).alias("lower_bound"),
            gaussian_quantile(col("mean"), sigma, col("z")).alias("upper_bound"),
        )
    )


def custom_hierarchy_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast by department, store-category and item (with prices), using 60%, 80% and 90% prediction intervals."""
    groupings = [
        ("cat_id", "dept_id"),
        ("state_id", "store_id", "cat_id"),
        ("item_id",),
    ]
    options = {
        "groupings": groupings,
        "priced": [("item_id",)],
        "intervals": (60, 80, 90),
    }
    return forecast_groupings(
        spark, input_dir, output_dir, settings=settings, **options
    )


def _validate_groupings(
    groupings: Collection[Grouping], priced: Sequence[Grouping]
) -> None:
    for kind, requested, allowed_keys in (
        ("grouping", groupings, KEYS),
        ("priced grouping", priced, PRICED_KEYS),
    ):
        invalid_keys = {key for keys in requested for key in keys} - set(allowed_keys)
        if invalid_keys:
            raise InputError(
                f"a {kind} may use the keys {list(allowed_keys)}, not {sorted(invalid_keys)}"
            )
    if not groupings:
        raise InputError("give at least one grouping")


def _build_priced_series(
    run: Run, levels: dict[int, Grouping], priced_levels: dict[int, Grouping]
) -> DataFrame:
    last_day = run.settings.observed_end
    members = explode_groupings(run.inputs.history_spans(last_day), levels)
    state_members = explode_groupings(
        run.inputs.history_keys(),
        {level: keys for level, keys in levels.items() if "state_id" in keys},
    )
    states = state_members.groupBy(*SERIES_KEY).agg(F.min("state_id").alias("state_id"))
    series = shuffle_join(
        sum_arrays(members, SERIES_KEY, ["units"], last_day, offset="offset"),
        states,
        SERIES_KEY,
        "left",
    )
    priced_series = with_daily_prices(
        series,
        series_prices(run.inputs.read(schemas.PRICES), priced_levels),
        run.calendar,
    )
    n_series = (
        explode_groupings(run.inputs.history_keys(), levels)
        .select(*SERIES_KEY)
        .distinct()
        .count()
    )
    return waves.laid_out(priced_series, n_series, run.settings)


def _write_submission(run: Run, steps: DataFrame, intervals: Sequence[float]) -> None:
    quantiles = central_quantiles(intervals)
    moment_arrays = (
        collect_runs("h", name)["value"].alias(f"{name}s")
        for name in ("mean", "variance")
    )
    rows = submission.build_gaussian_rows(
        steps.groupBy(*SERIES_KEY).agg(*moment_arrays),
        run.settings.horizon,
        quantiles=quantiles,
    )
    run.csv_table("submission").replace(
        submission.format_submission(
            rows, run.settings.horizon, submission.ORDER_BY_LEVEL
        )
    )
