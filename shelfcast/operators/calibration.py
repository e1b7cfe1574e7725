"""Conformal calibration of quantile forecasts using earlier runs' errors (Romano, Patterson and Candès, 2019)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    percentile_approx,
    zip_with,
)

from shelfcast.functions.numeric import int_array_literal
from shelfcast.functions.quantiles import (
    QUANTILE_LEVELS,
    quantile_columns,
    clip_and_sort_quantiles,
)
from shelfcast.operators.forecasts import POINT_KEY
from shelfcast.operators.scoring import ALL_LEVELS, SKETCH_ACCURACY

_RUN_KEY = ["model", "origin_day"]


def select_calibration_points(
    points: DataFrame, origins: Sequence[int], window_days: int
) -> DataFrame:
    """Assign each point that has an actual to every ``origin_day`` whose trailing ``window_days`` include its day."""
    day = col("origin_day") + col("h")
    matching_origins = F.filter(
        int_array_literal(origins),
        lambda origin: origin.between(day, day + window_days - 1),
    )
    return points.where(col("actual").isNotNull()).withColumn(
        "origin_day", explode(matching_origins)
    )


def compute_quantile_shifts(
    points: DataFrame, origins: Sequence[int], window_days: int
) -> DataFrame:
    """Compute the ``shifts`` that would have given each quantile its nominal coverage, per model, origin and level.

    Shifts use the ``n_errors`` points of earlier runs in the ``window_days`` ending at the origin, so no later error
    leaks in. They are in units of the scale ``wt``, which does cover all observed days. Level 0 pools all levels.
    """
    shifts = (
        percentile_approx(
            (col("actual") - col("values")[index]) / col("wt"), level, SKETCH_ACCURACY
        )
        for index, level in enumerate(QUANTILE_LEVELS)
    )
    groups = select_calibration_points(points, origins, window_days).groupingSets(
        [[*_RUN_KEY, "lvl"], _RUN_KEY], *_RUN_KEY, "lvl"
    )
    return groups.agg(
        count("*").alias("n_errors"), array(*shifts).alias("shifts")
    ).fillna({"lvl": ALL_LEVELS})


def recalibrate(points: DataFrame, shifts: DataFrame, prior_errors: int) -> DataFrame:
    """Shift each point's quantiles if its model has earlier errors, then sort them and clip them at zero.

    Each level's shift is shrunk towards the pooled shift, with weights ``n_errors`` and ``prior_errors`` respectively.
    ``shifts`` is broadcast: it has at most one row for each model, level and observed day.
    """
    pooled = shifts.where(col("lvl") == ALL_LEVELS).select(
        *_RUN_KEY, col("shifts").alias("pooled")
    )
    joined = points.join(broadcast(shifts), [*_RUN_KEY, "lvl"], "left").join(
        broadcast(pooled), _RUN_KEY, "left"
    )
    weight = col("n_errors") / (col("n_errors") + prior_errors)
    shrunk_shifts = coalesce(
        zip_with(
            "shifts", "pooled", lambda shift, prior: prior + weight * (shift - prior)
        ),
        "pooled",
    )
    shifted = zip_with(
        "values", shrunk_shifts, lambda value, shift: value + shift * col("wt")
    )
    corrected = joined.withColumn(
        "values", clip_and_sort_quantiles(coalesce(shifted, "values"))
    ).fillna({"n_errors": 0})
    quantiles = quantile_columns(col("values"))
    return corrected.select(
        "model",
        *POINT_KEY,
        "n_errors",
        isnotnull("pooled").alias("is_shifted"),
        *quantiles,
    )
