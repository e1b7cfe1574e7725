"""Clean stored forecast runs and normalize them to a common schema. A run is identified by its ``origin_day``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_min,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    isnull,
    lit,
    max_by,
    sqrt,
    when,
)

from shelfcast.functions.days import day_range, value_on_day
from shelfcast.functions.numeric import finite_or_null
from shelfcast.functions.quantiles import (
    QUANTILES,
    Quantile,
    gaussian_quantile,
    gaussian_quantiles,
    is_valid_quantile_array,
    quantile_columns,
    clip_and_sort_quantiles,
    rescale_quantiles,
)
from shelfcast.operators.hierarchy import PAIR_KEY, SERIES_KEY
from shelfcast.operators.joins import lookup_join, shuffle_join

RUN_KEY = ("origin_day", *SERIES_KEY)
POINT_KEY = (*RUN_KEY, "h")
GAUSSIAN, NETWORK = "gaussian", "network"


def collect_observed_origins(runs: DataFrame, last_day: int) -> list[int]:
    """Collect the distinct run origins that fall on an observed day. The result size is bounded by the number of days."""
    return sorted(
        runs.where(col("origin_day").between(1, last_day))
        .agg(collect_set("origin_day"))
        .first()[0]
    )


def combine_moments(means: DataFrame, variances: DataFrame) -> DataFrame:
    """Return one row per run and series found in either table, with ``has_means`` and ``has_variances``.

    Rows with equal keys are exact duplicates, so a single aggregation both deduplicates and merges the two tables.
    """
    unioned = means.withColumn("is_mean", lit(True)).unionByName(
        variances.withColumn("is_mean", lit(False)), True
    )
    return unioned.groupBy(*RUN_KEY).agg(
        any_value("means", True).alias("means"),
        any_value("variances", True).alias("variances"),
        bool_or("is_mean").alias("has_means"),
        bool_or(~col("is_mean")).alias("has_variances"),
    )


def explode_moments(moments: DataFrame, horizon: int) -> DataFrame:
    """Explode to one row per step with its finite ``mean`` and ``variance``. ``sigma`` is null for invalid steps."""
    mean, variance = col("mean"), col("variance")
    return (
        moments.withColumn("h", explode(day_range(1, horizon)))
        .withColumns(
            {
                "mean": finite_or_null(value_on_day("means", col("h"))),
                "variance": finite_or_null(value_on_day("variances", col("h"))),
            }
        )
        .withColumn("sigma", when(mean.isNotNull() & (variance >= 0), sqrt(variance)))
        .drop("means", "variances")
    )


def get_valid_moments(moments: DataFrame, horizon: int) -> DataFrame:
    """Return the steps that have a finite mean and a finite, non-negative variance."""
    return (
        explode_moments(moments, horizon)
        .where(col("sigma").isNotNull())
        .select(*POINT_KEY, "mean", "variance", "sigma")
    )


def diagnose_moments(moments: DataFrame, horizon: int) -> DataFrame:
    """Return every step with a ``status``: either ``ok`` or the reason it is invalid."""
    status = (
        when(~col("has_means"), "no_mean_row")
        .when(~col("has_variances"), "no_variance_row")
        .when(isnull("mean") | isnull("variance"), "missing_value")
        .when(col("variance") < 0, "negative_variance")
        .otherwise("ok")
    )
    return explode_moments(moments, horizon).select(
        *POINT_KEY, "mean", "variance", "sigma", status.alias("status")
    )


def central_intervals(moments: DataFrame, horizon: int) -> DataFrame:
    """Compute the median and the central 95 percent prediction interval of every valid step."""
    bounds = {
        "lower_bound": Quantile(25),
        "median": Quantile(500),
        "upper_bound": Quantile(975),
    }
    columns = (
        gaussian_quantile(col("mean"), col("sigma"), q.z).alias(name)
        for name, q in bounds.items()
    )
    return get_valid_moments(moments, horizon).select(*POINT_KEY, *columns)


def get_finite_means(means: DataFrame, horizon: int) -> DataFrame:
    """Return one row per run, series and step that has a finite ``mean``."""
    steps = means.dropDuplicates(list(RUN_KEY)).withColumn(
        "h", explode(day_range(1, horizon))
    )
    return steps.select(
        *POINT_KEY, finite_or_null(value_on_day("means", col("h"))).alias("mean")
    ).where(col("mean").isNotNull())


def get_quantile_steps(scaled_quantiles: DataFrame) -> DataFrame:
    """Deduplicate by run, series and step. ``values`` is the quantile array if it is valid, else null."""
    steps = scaled_quantiles.dropDuplicates(list(POINT_KEY))
    return steps.withColumn(
        "values",
        when(is_valid_quantile_array("scaled_quantiles"), col("scaled_quantiles")),
    )


def get_valid_quantiles(scaled_quantiles: DataFrame) -> DataFrame:
    """Return one row per run, series and step that has nine finite ``values``."""
    valid_quantiles = scaled_quantiles.where(
        is_valid_quantile_array("scaled_quantiles")
    )
    deduplicated = valid_quantiles.select(
        *POINT_KEY, *quantile_columns(col("scaled_quantiles"))
    ).dropDuplicates(list(POINT_KEY))
    return deduplicated.select(
        *POINT_KEY, array(*(quantile.column for quantile in QUANTILES)).alias("values")
    )


def repair_crossings(valid_quantiles: DataFrame) -> DataFrame:
    """Clip the quantiles at 0 and sort them, reporting the number of crossings and negative values repaired."""
    values = [col("values")[index] for index in range(len(QUANTILES))]
    repaired = valid_quantiles.select(
        *POINT_KEY,
        sum(
            (upper < lower).cast("int") for lower, upper in zip(values, values[1:])
        ).alias("n_crossings"),
        sum((value < 0).cast("int") for value in values).alias("n_negative"),
        clip_and_sort_quantiles("values").alias("values"),
    )
    return repaired.select("*", *quantile_columns(col("values"))).drop("values")


def find_incomplete_series(
    scaled_quantiles: DataFrame, catalog: DataFrame, n_steps: int
) -> DataFrame:
    """Find the series that are missing, partially covered or not in the catalog, at the levels that each run forecast."""
    steps = collect_set(
        when(
            is_valid_quantile_array("scaled_quantiles") & col("h").between(1, n_steps),
            col("h"),
        )
    )
    coverage = scaled_quantiles.groupBy(*RUN_KEY).agg(steps.alias("steps"))
    runs = scaled_quantiles.select("origin_day", "lvl").distinct()
    expected = lookup_join(catalog, runs, ["lvl"], "id").select(
        *RUN_KEY, lit(True).alias("known")
    )
    valid_steps = coalesce("steps", array().cast("array<int>"))
    status = (
        when(isnull("known"), "unknown")
        .when(isnull("steps"), "absent")
        .when(array_size(valid_steps) < n_steps, "partial")
    )
    findings = shuffle_join(expected, coverage, RUN_KEY, "full").select(
        *RUN_KEY,
        status.alias("status"),
        array_size(valid_steps).alias("usable_steps"),
        array_min(array_except(day_range(1, n_steps), valid_steps)).alias(
            "first_missing_h"
        ),
    )
    return findings.where(col("status").isNotNull())


def join_known_series(
    points: DataFrame, scaled_series: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Inner join points to known series, adding the scale ``wt`` and the ``actual`` units (null if not observed)."""
    actual = value_on_day("units", col("origin_day") + col("h"))
    matched = shuffle_join(
        points,
        scaled_series.select(*SERIES_KEY, "units", "wt"),
        SERIES_KEY,
        n_tasks=n_tasks,
    )
    return matched.select(*points.columns, actual.alias("actual"), "wt")


def with_actuals(points: DataFrame, scaled_series: DataFrame) -> DataFrame:
    """Like :func:`join_known_series`, but keep only the points on observed days."""
    return join_known_series(points, scaled_series).where(col("actual").isNotNull())


def mask_units_without_scale(scaled_series: DataFrame) -> DataFrame:
    """Null out the units of series without a scale, so that they have no actuals. Their scaled scores are undefined.

    A filter would be pushed down below the scale projection and compute the scale a second time.
    """
    return scaled_series.withColumn("units", when(col("wt") > 0, col("units")))


def build_forecast_points(
    moments: DataFrame,
    quantiles: DataFrame,
    scaled_series: DataFrame,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return both models' nine quantile ``values`` per point, in units. ``actual`` is null if the point cannot be scored."""
    # Shuffle Gaussian forecasts as two moments rather than as nine quantiles.
    gaussian = moments.select(
        lit(GAUSSIAN).alias("model"), *POINT_KEY, array("mean", "sigma").alias("values")
    )
    network = quantiles.select(lit(NETWORK).alias("model"), *POINT_KEY, "values")
    points = join_known_series(
        gaussian.unionByName(network), mask_units_without_scale(scaled_series), n_tasks
    )
    values = col("values")
    rescaled = when(col("model") == NETWORK, rescale_quantiles(values, col("wt")))
    return points.withColumn(
        "values", rescaled.otherwise(gaussian_quantiles(values[0], values[1]))
    )


def blend(points: DataFrame) -> DataFrame:
    """Average the models' quantiles at every point, then clip them at 0 and sort them."""
    averages = array(*(avg(col("values")[index]) for index in range(len(QUANTILES))))
    blended = points.groupBy(*POINT_KEY).agg(
        count("*").cast("int").alias("n_models"), averages.alias("values")
    )
    ordered = blended.withColumn("values", clip_and_sort_quantiles("values"))
    return ordered.select(*POINT_KEY, "n_models", *quantile_columns(col("values")))


def get_latest_upper_bounds(
    scaled_quantiles: DataFrame, scaled_pairs: DataFrame
) -> DataFrame:
    """Return the highest quantile, in units, of the latest valid forecast for each item, store and day.

    Only that quantile is shuffled, and only once: duplicates and earlier forecasts are dropped in the join stage.
    """
    scales = scaled_pairs.select(*SERIES_KEY, *PAIR_KEY, "wt").where(col("wt") > 0)
    valid_quantiles = scaled_quantiles.where(
        is_valid_quantile_array("scaled_quantiles")
    )
    highest_quantiles = valid_quantiles.select(
        *POINT_KEY, element_at("scaled_quantiles", -1).alias("highest")
    )
    day = (col("origin_day") + col("h")).alias("day")
    upper_bound = max_by(col("highest") * col("wt"), "origin_day").alias("upper_bound")
    grouped = shuffle_join(highest_quantiles, scales, SERIES_KEY).groupBy(
        *SERIES_KEY, *PAIR_KEY, day
    )
    return grouped.agg(F.max("origin_day").alias("origin_day"), upper_bound).drop(
        *SERIES_KEY
    )
