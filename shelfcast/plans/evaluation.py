"""Jobs that evaluate stored forecast runs against actual sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, monotonically_increasing_id

from shelfcast.cluster import materialize, compute_task_count
from shelfcast.errors import InputError
from shelfcast.functions.quantiles import explode_quantiles
from shelfcast.models.baselines import constant_moments
from shelfcast.operators import (
    calibration,
    forecasts,
    lines,
    quantile_lines,
    scoring,
    submission,
)
from shelfcast.operators.dataset import with_scale
from shelfcast.operators.hierarchy import roll_up
from shelfcast.operators.joins import shuffle_join
from shelfcast.operators.prices import with_daily_revenue
from shelfcast.plans.publishing import load_moments
from shelfcast.run import Run
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import schemas
from shelfcast.sources.tables import Table

# Each point explodes into nine rows, which the task sorts by run before writing. This limit avoids spilling to disk.
_ARCHIVED_POINTS_PER_TASK = 200_000


def quantile_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Archive both models' past quantile forecasts with their actuals, in sales units and one row per quantile.

    The archive is partitioned by model and origin. Loading a run overwrites only that run's partition.
    """
    run = Run(spark, input_dir, output_dir, settings)
    n_means, n_quantiles = (
        run.inputs.read(name).count()
        for name in (schemas.MEANS, schemas.SCALED_QUANTILES)
    )
    n_points = n_means * settings.horizon + n_quantiles
    n_tasks = (
        compute_task_count(spark, n_points, _ARCHIVED_POINTS_PER_TASK)
        if n_points > _ARCHIVED_POINTS_PER_TASK
        else None
    )
    quantile_rows = _load_points_with_actuals(run, n_tasks=n_tasks).select(
        "*", explode_quantiles(col("values"))
    )
    archive = quantile_rows.select(
        "model", *forecasts.POINT_KEY, "quantile", "value", "actual", "wt"
    )
    return (
        run.table("quantile_archive")
        .replace_partitions(archive, ["model", "origin_day"])
        .read()
    )


def quantile_blend(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average the two models into one monotonic, non-negative quantile forecast."""
    return forecasts.blend(
        _load_points_with_actuals(Run(spark, input_dir, settings=settings))
    )


def recalibrated_quantiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    window_days: int = 56,
    prior_errors: int = 200,
) -> DataFrame:
    """Recalibrate stored quantiles using the errors of earlier runs, so that intervals reach their nominal coverage.

    Shifts use errors from the same model and level in the ``window_days`` up to the origin. With few errors relative
    to ``prior_errors``, they shrink towards the shifts pooled over all levels. Both are stored in ``quantile_shifts``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    points = materialize(_load_forecast_points(run))
    shifts = calibration.compute_quantile_shifts(
        points,
        forecasts.collect_observed_origins(points, settings.observed_end),
        window_days,
    )
    return calibration.recalibrate(
        points, run.table("quantile_shifts").replace(shifts).read(), prior_errors
    )


def pinball_loss_by_level(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score past quantiles by scaled pinball loss. Level 0 and quantile ``all`` hold the totals."""
    return scoring.loss_by_level(
        _load_points_with_actuals(Run(spark, input_dir, settings=settings))
    )


def interval_coverage(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the empirical coverage and width of the 50, 67, 95 and 99 percent prediction intervals."""
    return scoring.coverage_by_level(
        _load_points_with_actuals(Run(spark, input_dir, settings=settings))
    )


def series_model_comparison(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the better model for each series, evaluated on the days that both models forecast."""
    return scoring.compare_models(
        _load_points_with_actuals(Run(spark, input_dir, settings=settings))
    )


def worst_forecast_series(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS, n: int = 20
) -> DataFrame:
    """List the ``n`` series with the highest loss per model and level, for error analysis."""
    return scoring.get_worst_series(
        _load_points_with_actuals(Run(spark, input_dir, settings=settings)), n
    )


def revenue_weighted_pinball(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score past runs by pinball loss, weighting each series by its revenue in the horizon before the run."""
    run = Run(spark, input_dir, settings=settings)
    origin_dfs = (
        run.inputs.read(name).select("origin_day")
        for name in (schemas.MEANS, schemas.SCALED_QUANTILES)
    )
    # Origins outside this range have no observed days in the preceding horizon.
    origins = forecasts.collect_observed_origins(
        DataFrame.union(*origin_dfs), settings.observed_end + settings.horizon - 1
    )
    series = with_scale(run.series(), settings.observed_end)
    return scoring.revenue_weighted_loss(
        _load_points_with_actuals(run, series),
        _recent_revenue(run, origins),
        by=["model"],
    )


def submission_score(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: Settings = DEFAULTS,
    forecast_dir: str | None = None,
    csv_file: str | None = None,
) -> DataFrame:
    """Score a quantile submission on the validation days, per level and overall (level 0).

    ``csv_file`` is an external ``id,F1,...`` file or a directory of part files; it is rejected if incomplete or
    invalid. ``forecast_dir`` is a forecast job's output directory. If neither is given, the constant baseline is scored.
    Within a level, series are weighted by revenue in the last horizon of training. Levels are weighted equally.
    """
    run = Run(spark, input_dir, settings=settings)
    series = materialize(with_scale(run.series_to_store(), settings.observed_end))
    if csv_file:
        submission_rows = _read_validated_submission(run, csv_file)
    elif forecast_dir:
        submission_rows = Table(spark, f"{forecast_dir}/quantiles").read()
    else:
        submission_rows = submission.build_gaussian_rows(
            constant_moments(series, settings), settings.horizon
        )
    # Only the validation days are joined, so day indices in the join are relative to the end of training.
    validation_series = series.withColumn(
        "units", F.slice("units", settings.train_end + 1, settings.horizon)
    )
    points = submission.extract_validation_points(
        submission_rows, settings.horizon
    ).withColumn("origin_day", lit(0))
    points_with_actuals = forecasts.with_actuals(
        points, forecasts.mask_units_without_scale(validation_series)
    )
    points_with_actuals = points_with_actuals.withColumn(
        "origin_day", lit(settings.train_end)
    )
    level_losses = scoring.revenue_weighted_loss(
        points_with_actuals, _recent_revenue(run, [settings.train_end])
    )
    return scoring.with_overall_loss(level_losses).orderBy("lvl")


def point_error_by_horizon(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the error and bias of past mean forecasts by forecast step."""
    return scoring.error_by_step(
        _load_means_with_actuals(Run(spark, input_dir, settings=settings))
    )


def residual_variance_targets(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute floored log squared residuals of past mean forecasts as training targets for a variance model."""
    return scoring.variance_targets(
        _load_means_with_actuals(Run(spark, input_dir, settings=settings))
    )


def approx_residual_quantiles(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the quantiles of standardised residuals per level and week ahead, to test the normality assumption."""
    run = Run(spark, input_dir, settings=settings)
    moments = forecasts.get_valid_moments(load_moments(run), settings.horizon).where(
        col("sigma") > 0
    )
    week_ahead = ceil(col("h") / 7).cast("int")
    points = forecasts.with_actuals(
        moments, run.scaled_series(schemas.MEANS)
    ).withColumn("week_ahead", week_ahead)
    return scoring.estimate_quantiles(
        points, ["lvl", "week_ahead"], (col("actual") - col("mean")) / col("sigma")
    )


def _read_validated_submission(run: Run, path: str) -> DataFrame:
    metadata_cols = monotonically_increasing_id().alias("line_id"), lit(path).alias(
        "file_name"
    )
    raw_lines = materialize(
        run.spark.read.text(path).select(*metadata_cols, col("value").alias("raw_line"))
    )
    catalog = materialize(run.catalog())
    parsed = quantile_lines.parse(raw_lines, catalog, run.settings.horizon)
    error_counts = dict(
        parsed.where(~col("status").isin(lines.OK, lines.HEADER))
        .groupBy("status")
        .count()
        .collect()
    )
    if error_counts:
        raise InputError(f"{path} has lines that cannot be scored: {error_counts}")
    submission_rows = shuffle_join(
        parsed, catalog.select("lvl", col("id").alias("series_id")), ["series_id"]
    )
    submission.require_complete(
        submission_rows, catalog.count(), run.settings.horizon, allow_negative=True
    )
    return submission_rows


def _recent_revenue(run: Run, origins: Sequence[int]) -> DataFrame:
    """Return each series' daily revenue on the observed days of the horizon ending at each origin."""
    n_days = run.settings.horizon
    last_day = run.settings.observed_end
    windows = {
        origin: range(max(1, origin - n_days + 1), min(origin, last_day) + 1)
        for origin in origins
    }
    days = set().union(*windows.values())
    weeks = [
        week.key
        for week in run.calendar.weeks
        if not days.isdisjoint(range(week.first_day, week.last_day + 1))
    ]
    prices = run.inputs.read(schemas.PRICES).where(col("wm_yr_wk").isin(weeks))
    daily_revenue = with_daily_revenue(
        run.inputs.history_windows(windows), prices, run.calendar
    )
    return roll_up(daily_revenue, n_days, ["revenue"], by=["origin_day"])


def _load_points_with_actuals(
    run: Run, series: DataFrame | None = None, n_tasks: int | None = None
) -> DataFrame:
    return _load_forecast_points(run, series, n_tasks).where(col("actual").isNotNull())


def _load_forecast_points(
    run: Run, series: DataFrame | None = None, n_tasks: int | None = None
) -> DataFrame:
    moments = forecasts.get_valid_moments(load_moments(run), run.settings.horizon)
    quantiles = forecasts.get_valid_quantiles(run.inputs.read(schemas.SCALED_QUANTILES))
    series = (
        run.scaled_series(schemas.MEANS, schemas.SCALED_QUANTILES)
        if series is None
        else series
    )
    return forecasts.build_forecast_points(moments, quantiles, series, n_tasks)


def _load_means_with_actuals(run: Run) -> DataFrame:
    means = forecasts.get_finite_means(
        run.inputs.read(schemas.MEANS), run.settings.horizon
    )
    return forecasts.with_actuals(means, run.scaled_series(schemas.MEANS))
