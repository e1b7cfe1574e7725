"""Forecast accuracy metrics. Quantile metrics take archive points, which hold all nine quantiles in one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.days import total
from shelfcast.functions.numeric import clip_negative
from shelfcast.functions.quantiles import (
    QUANTILE_LEVELS,
    QUANTILES,
    mean_pinball_loss,
    pinball_loss,
    explode_quantiles,
)
from shelfcast.operators.forecasts import GAUSSIAN, NETWORK, POINT_KEY, RUN_KEY
from shelfcast.operators.hierarchy import SERIES_KEY
from shelfcast.operators.joins import shuffle_join
from shelfcast.operators.ordering import top_per_group

ALL_LEVELS, ALL_QUANTILES = 0, "all"

# Losses within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000


def _scaled_loss() -> Column:
    return mean_pinball_loss(col("actual"), col("values")) / col("wt")


def loss_by_level(points: DataFrame) -> DataFrame:
    """Compute mean scaled pinball loss per model, level and quantile, with totals over levels and quantiles."""
    errors = [
        (col("actual") - col("values")[index]) / col("wt")
        for index in range(len(QUANTILES))
    ]
    loss_sums = array(
        *(
            F.sum(pinball_loss(error, level))
            for error, level in zip(errors, QUANTILE_LEVELS)
        )
    )
    level_losses = points.groupBy("model", "lvl").agg(
        count("*").alias("n_values"), loss_sums.alias("losses")
    )
    grouping_sets = [
        ("model", "lvl", "quantile"),
        ("model", "lvl"),
        ("model", "quantile"),
        ("model",),
    ]
    return (
        level_losses.select("*", explode_quantiles(col("losses")))
        .groupingSets(grouping_sets, "model", "lvl", "quantile")
        .agg(
            F.sum("n_values").alias("n_values"),
            (F.sum("value") / F.sum("n_values")).alias("loss"),
        )
        .fillna({"lvl": ALL_LEVELS, "quantile": ALL_QUANTILES})
    )


def coverage_by_level(points: DataFrame) -> DataFrame:
    """Compute the coverage (bounds inclusive) and mean scaled width of each central interval per model and level."""

    def build_interval(index: int) -> Column:
        bounds = col("values")[index], col("values")[len(QUANTILES) - 1 - index]
        percent = lit((1000 - 2 * QUANTILES[index].per_mille) // 10)
        return struct(
            percent.alias("interval_pct"),
            least(*bounds).alias("lower"),
            greatest(*bounds).alias("upper"),
        )

    actual = col("actual")
    lower = col("lower")
    upper = col("upper")
    intervals = points.select(
        "*", inline(array(*map(build_interval, range(len(QUANTILES) // 2))))
    )
    return intervals.groupBy("model", "lvl", "interval_pct").agg(
        count("*").alias("n_points"),
        count_if(actual < lower).alias("n_below"),
        count_if(actual > upper).alias("n_above"),
        (count_if(actual.between(lower, upper)) / count("*")).alias("coverage"),
        avg((upper - lower) / col("wt")).alias("mean_scaled_width"),
    )


def compare_models(points: DataFrame) -> DataFrame:
    """Compare the two models' losses per series on the points that both forecast. Ties go to the simpler model."""
    losses = {
        f"{model}_loss": when(col("model") == model, _scaled_loss())
        for model in (GAUSSIAN, NETWORK)
    }
    common_points = (
        points.groupBy(*POINT_KEY)
        .agg(*(F.max(loss).alias(name) for name, loss in losses.items()))
        .dropna()
    )
    mean_losses = common_points.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_points"), *(avg(name).alias(name) for name in losses)
    )
    winner = when(
        col("gaussian_loss") - col("network_loss") > _TIE_TOLERANCE, NETWORK
    ).otherwise(GAUSSIAN)
    return mean_losses.withColumn("winner", winner)


def get_worst_series(points: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` series with the highest loss per model and level. Rounding keeps near ties in a stable order."""
    losses = points.groupBy("model", *SERIES_KEY).agg(
        avg(_scaled_loss()).alias("loss"), count("*").alias("n_points")
    )
    worst = top_per_group(
        losses, ["model", "lvl"], [F.round("loss", 6).desc(), col("id")], n, "place"
    )
    return worst.select("model", "lvl", "place", "id", "loss", "n_points")


def revenue_weighted_loss(
    points: DataFrame, recent_revenue: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each run's loss per level, weighting series by their total ``recent_revenue`` for the run's origin."""
    losses = points.groupBy(*by, *RUN_KEY).agg(avg(_scaled_loss()).alias("loss"))
    weights = recent_revenue.select(
        *RUN_KEY, total("revenue", "double").alias("weight")
    )
    weighted = shuffle_join(losses, weights, RUN_KEY, "left").withColumn(
        "weight", coalesce("weight", lit(0.0))
    )
    weight = clip_negative(col("weight"))
    return weighted.groupBy(*by, "origin_day", "lvl").agg(
        count("*").alias("n_series"),
        F.sum(weight).alias("revenue"),
        try_divide(F.sum(weight * col("loss")), F.sum(weight)).alias("weighted_loss"),
        avg("loss").alias("plain_loss"),
    )


def with_overall_loss(level_losses: DataFrame) -> DataFrame:
    """Return one run's losses per level, plus a rollup row with their unweighted mean."""
    mean_losses = (avg(name).alias(name) for name in ("weighted_loss", "plain_loss"))
    return (
        level_losses.rollup("lvl")
        .agg(F.sum("n_series").alias("n_series"), *mean_losses)
        .fillna({"lvl": ALL_LEVELS})
    )


def error_by_step(means: DataFrame) -> DataFrame:
    """Compute bias and error metrics per level and forecast step from mean forecasts joined with actuals."""
    error = col("actual") - col("mean")
    return means.groupBy("lvl", "h").agg(
        count("*").alias("n_points"),
        avg("mean").alias("mean_forecast"),
        avg("actual").alias("mean_actual"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(try_divide(F.abs(error), "wt")).alias("scaled_mae"),
    )


def variance_targets(means: DataFrame) -> DataFrame:
    """Compute ``ln(residual^2 + l2)`` from mean forecasts joined with actuals.

    The floor ``l2`` is half the smallest positive squared residual per run and series. It keeps the target
    finite when the residual is zero.
    """
    residual = col("residual")
    squared = residual * residual
    floor = F.min(when(squared > 0, squared)).over(Window.partitionBy(*RUN_KEY)) / 2
    residuals = means.select(
        *POINT_KEY, (col("actual") - col("mean")).alias("residual")
    )
    return residuals.withColumn("l2", floor).withColumn(
        "log_target", log(squared + col("l2"))
    )


def estimate_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Estimate the nine quantiles of ``value`` per group using a mergeable sketch of bounded size."""
    approx_quantiles = percentile_approx(value, list(QUANTILE_LEVELS), SKETCH_ACCURACY)
    aggregated = df.groupBy(*group_cols).agg(
        count(value).alias("n_values"), approx_quantiles.alias("values")
    )
    return aggregated.select("*", explode_quantiles(col("values"))).select(
        *group_cols, "quantile", "n_values", "value"
    )
