"""Jobs that validate, repair and reconcile stored forecast runs and export them as quantile submission files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, isnull, lit, when

from shelfcast.cluster import materialize
from shelfcast.functions.quantiles import QUANTILES, is_valid_quantile_array
from shelfcast.models import scenarios
from shelfcast.operators import forecasts, reconciliation, submission
from shelfcast.operators.dataset import with_scale
from shelfcast.operators.hierarchy import PAIR_KEY, PAIR_LEVEL, pair_catalog
from shelfcast.operators.joins import shuffle_join
from shelfcast.run import Run
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import schemas

log = logging.getLogger(__name__)

_RUN_KEY = ["origin_day"]


def load_moments(run: Run) -> DataFrame:
    """Load the mean and variance forecasts into a single DataFrame."""
    return forecasts.combine_moments(
        run.inputs.read(schemas.MEANS), run.inputs.read(schemas.VARIANCES)
    )


def gaussian_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each stored run's means and variances as a wide CSV file of non-negative Gaussian quantiles.

    Steps with missing or invalid values are left empty and counted per column in ``gaussian_file_audit``. Series
    missing either means or variances are written to ``unpaired_forecasts``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    moments = materialize(load_moments(run))
    rows = _build_gaussian_rows(moments, settings)
    _write_submissions(run, "gaussian_files", rows, submission.ORDER_BY_LEVEL)
    run.store(
        gaussian_file_audit=submission.audit_columns(rows, settings.horizon, _RUN_KEY),
        unpaired_forecasts=moments.where(col("has_means") != col("has_variances")),
    )
    return submission.drop_id_parts(rows)


def rescaled_quantile_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rescale each stored run's network quantiles to units and write a wide CSV file, without clipping or sorting them.

    Steps without nine finite values are left empty. Series missing from the history have no scale and are
    written to ``unknown_series`` instead.
    """
    run = Run(spark, input_dir, output_dir, settings)
    network_runs = materialize(_load_network_runs(run))
    rows = submission.build_rescaled_rows(network_runs, settings.horizon)
    _write_submissions(run, "network_files", rows, submission.ORDER_BY_ID)
    run.table("unknown_series").replace(network_runs.where(isnull("wt")).drop("wt"))
    return submission.drop_id_parts(rows)


def submission_checks(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each submission column for missing and negative values, for the stored runs of both models."""
    run = Run(spark, input_dir, settings=settings)
    rows_by_model = {
        forecasts.GAUSSIAN: _build_gaussian_rows(load_moments(run), settings),
        forecasts.NETWORK: submission.build_rescaled_rows(
            _load_network_runs(run), settings.horizon
        ),
    }
    gaussian, network = (
        rows.withColumn("model", lit(model)) for model, rows in rows_by_model.items()
    )
    return submission.audit_columns(
        gaussian.unionByName(network), settings.horizon, ["model", *_RUN_KEY]
    )


def submission_preview(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS, n: int = 25
) -> DataFrame:
    """Return the first and last ``n`` rows of each network run's submission file, in file order."""
    run = Run(spark, input_dir, settings=settings)
    rows = submission.build_rescaled_rows(
        materialize(_load_network_runs(run)), settings.horizon
    )
    return submission.drop_id_parts(
        submission.preview_files(rows, "origin_day", submission.ORDER_BY_ID, n)
    )


def forecast_moment_alignment(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Align stored means and variances by forecast step and report the reason for any mismatch."""
    return forecasts.diagnose_moments(
        load_moments(Run(spark, input_dir)), settings.horizon
    )


def quantile_crossing_repair(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Make stored network quantiles ordered and non-negative. Lists beyond repair go to ``unusable_quantiles``."""
    run = Run(spark, input_dir, output_dir)
    scaled_quantiles = run.inputs.read(schemas.SCALED_QUANTILES)
    reason = when(
        array_size("scaled_quantiles") == len(QUANTILES), "not_finite"
    ).otherwise("wrong_length")
    invalid_quantiles = scaled_quantiles.where(
        ~is_valid_quantile_array("scaled_quantiles")
    ).dropDuplicates(list(forecasts.POINT_KEY))
    run.table("unusable_quantiles").replace(
        invalid_quantiles.withColumn("reason", reason)
    )
    return forecasts.repair_crossings(forecasts.get_valid_quantiles(scaled_quantiles))


def forecast_completeness(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find missing, partially forecast and unknown series in each stored network run."""
    run = Run(spark, input_dir, settings=settings)
    return forecasts.find_incomplete_series(
        run.inputs.read(schemas.SCALED_QUANTILES), run.catalog(), 2 * settings.horizon
    )


def bottom_up_moments(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute bottom-up forecasts for all levels by summing the stored item-store means and variances."""
    run = Run(spark, input_dir, settings=settings)
    return reconciliation.reconcile_bottom_up(
        load_moments(run), run.inputs.history_keys(), settings.horizon
    )


def top_down_means(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    window_days: int = 56,
) -> DataFrame:
    """Disaggregate stored item means to item-store means in proportion to each store's recent sales.

    Item totals are far less noisy than single-store sales, and the store means sum to the item mean. Runs whose origin
    is not an observed day have no recent sales and are listed in ``unusable_runs``.
    """
    run = Run(spark, input_dir, settings=settings)
    means = run.inputs.read(schemas.MEANS)
    origins = _validate_origins(run, means)
    pairs = run.series(max(origins, default=1), PAIR_KEY, [PAIR_LEVEL])
    return reconciliation.reconcile_top_down(
        means, pairs, origins, settings.horizon, window_days
    )


def least_squares_reconciliation(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile independent mean forecasts by least squares so that they are coherent across the hierarchy."""
    inputs = Run(spark, input_dir).inputs
    return reconciliation.reconcile_least_squares(
        inputs.read(schemas.MEANS), inputs.history_keys(), settings.horizon
    )


def coherent_quantile_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Derive quantiles for all levels from stored item-store quantiles using a single joint distribution.

    Item-store series keep their own quantiles, made monotonic, non-negative and bias-corrected per weekday, and
    ``mean`` is coherent across levels. See :mod:`shelfcast.models.scenarios` for how dependence between series is
    estimated. Runs whose origin is not an observed day are listed in ``unusable_runs``.
    """
    run = Run(spark, input_dir, output_dir, settings)
    pair_quantiles = run.inputs.read(schemas.SCALED_QUANTILES).where(
        col("lvl") == PAIR_LEVEL
    )
    origins = _validate_origins(run, pair_quantiles)
    valid_quantiles = forecasts.get_valid_quantiles(pair_quantiles)
    pair_sales = with_scale(
        run.series(keys=PAIR_KEY, levels=[PAIR_LEVEL]), settings.observed_end
    )
    pairs = materialize(
        shuffle_join(
            pair_sales, pair_catalog(run.inputs.read(schemas.HISTORY)), PAIR_KEY
        )
    )
    return scenarios.coherent_quantiles(
        pairs, valid_quantiles, origins, 2 * settings.horizon, settings.scenarios
    )


def _validate_origins(run: Run, forecast_runs: DataFrame) -> list[int]:
    """Return forecast origins within the observed period. Write the rest with their row counts and log a warning."""
    last_day = run.settings.observed_end
    invalid_runs = forecast_runs.where(~col("origin_day").between(1, last_day)).groupBy(
        "origin_day"
    )
    report = run.table("unusable_runs").replace(
        invalid_runs.agg(count("*").alias("n_rows"))
    )
    if n_runs := report.read().count():
        log.warning(
            "%d run(s) start from no observed day and are left out; see %s",
            n_runs,
            report.folder.path,
        )
    return forecasts.collect_observed_origins(forecast_runs, last_day)


def _write_submissions(
    run: Run, name: str, rows: DataFrame, order: tuple[str, ...]
) -> None:
    run.csv_table(name).replace(
        submission.format_submission(rows, run.settings.horizon, order, _RUN_KEY),
        _RUN_KEY,
    )


def _build_gaussian_rows(moments: DataFrame, settings: Settings) -> DataFrame:
    return submission.build_gaussian_rows(
        moments.where(col("has_means") & col("has_variances")),
        settings.horizon,
        _RUN_KEY,
    )


def _load_network_runs(run: Run) -> DataFrame:
    steps = forecasts.get_quantile_steps(run.inputs.read(schemas.SCALED_QUANTILES))
    return submission.pack_runs(steps, run.scaled_series(schemas.SCALED_QUANTILES))
