"""Jobs that generate and evaluate inexpensive baseline forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import baselines
from shelfcast.operators import submission
from shelfcast.plans.stages import publish_quantiles
from shelfcast.run import Run
from shelfcast.settings import DEFAULTS, Settings


def constant_learner_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a validated quantile submission for the constant baseline, i.e. the per-series model with no trees."""
    run = Run(spark, input_dir, output_dir, settings)
    moments = baselines.constant_moments(run.series(settings.train_end), settings)
    submission_rows = submission.build_gaussian_rows(moments, settings.horizon)
    return publish_quantiles(
        run, submission_rows, run.catalog().count(), submission.ORDER_BY_LEVEL
    )


def variance_mode_comparison(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find series whose prediction intervals collapse under the default variance mode, using the constant baseline."""
    run = Run(spark, input_dir, settings=settings)
    return baselines.compare_variance_modes(run.series(settings.train_end), settings)


def rolling_origin_backtest(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: Settings = DEFAULTS,
    n_origins: int = 4,
) -> DataFrame:
    """Backtest the constant baseline under both variance modes, with origins spaced one horizon apart."""
    origins = [
        settings.train_end - offset * settings.horizon
        for offset in reversed(range(n_origins))
    ]
    if not origins or origins[0] < 1:
        raise ValueError(
            f"{n_origins} origins do not fit into {settings.train_end} days"
        )
    return baselines.backtest_constant_fit(
        Run(spark, input_dir, settings=settings).series(), origins, settings
    )


def empirical_quantile_baseline(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute empirical sales quantiles per series and weekday as a distribution-free baseline."""
    run = Run(spark, input_dir, settings=settings)
    return baselines.weekday_quantiles(
        run.series(settings.train_end), run.calendar, settings.train_end
    )


def intermittent_demand_baseline(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: Settings = DEFAULTS,
    rate: float = 0.05,
) -> DataFrame:
    """Forecast each series by smoothing its demand frequency and size, as a baseline for intermittent demand."""
    if not 0 < rate <= 1:
        raise ValueError(f"rate must lie in (0, 1], not {rate}")
    run = Run(spark, input_dir, settings=settings)
    return baselines.forecast_smoothed_demand(
        run.series(settings.train_end), settings.train_end, rate
    )


def autoregressive_recursive_forecast(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each series recursively with a small linear autoregressive model."""
    run = Run(spark, input_dir, settings=settings)
    return baselines.autoregressive_forecast(run.series(settings.train_end), settings)
