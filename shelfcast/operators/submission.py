"""The wide-format quantile submission: one row per series, quantile and split, and one column per forecast step.

Rows include ``series_id``, ``quantile`` and ``split`` alongside the full ``id``, for validation and sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    forall,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from shelfcast.errors import CheckError
from shelfcast.functions.days import (
    slice_days,
    collect_runs,
    day_range,
    expand_runs,
    first_sale_day,
    value_on_day,
    total,
)
from shelfcast.functions.numeric import finite_or_null, is_finite
from shelfcast.functions.quantiles import QUANTILES, Quantile, gaussian_quantile
from shelfcast.operators.dataset import EVALUATION, FORECAST_SPLITS, VALIDATION
from shelfcast.operators.forecasts import RUN_KEY
from shelfcast.operators.hierarchy import SERIES_KEY
from shelfcast.operators.joins import shuffle_join
from shelfcast.operators.ordering import top_per_group
from shelfcast.settings import Settings

# Supported sort orders within a file's validation and evaluation blocks.
ORDER_BY_LEVEL = ("lvl", "series_id", "quantile")
ORDER_BY_ID = ("id", "lvl")

_ID_PARTS = ("series_id", "quantile", "split")


def step_columns(horizon: int) -> list[str]:
    return [f"f{h}" for h in range(1, horizon + 1)]


def build_gaussian_rows(
    moments: DataFrame,
    horizon: int,
    extra_cols: Sequence[str] = (),
    both_blocks: bool = False,
    quantiles: Sequence[Quantile] = QUANTILES,
) -> DataFrame:
    """Build submission rows of clipped normal quantiles from the ``means`` and ``variances`` arrays.

    The evaluation block uses the arrays' second horizon if ``both_blocks`` is set, and otherwise repeats the first.
    """
    sigmas = transform(
        "variances",
        lambda variance: when(finite_or_null(variance) >= 0, sqrt(variance)),
    )
    cleaned = moments.select(
        *extra_cols,
        *SERIES_KEY,
        transform("means", finite_or_null).alias("means"),
        sigmas.alias("sigmas"),
    )
    values = zip_with(
        "means", "sigmas", lambda mean, sigma: gaussian_quantile(mean, sigma, col("z"))
    )
    exploded = _explode_splits(
        _explode_quantiles(cleaned, quantiles).withColumn("values", values)
    )
    if both_blocks:
        exploded = exploded.withColumn(
            "values", F.slice("values", col("block") * horizon + 1, horizon)
        )
    return _to_wide_format(exploded, horizon, extra_cols)


def pack_runs(steps: DataFrame, scales: DataFrame) -> DataFrame:
    """Collect per-step ``values`` into a ``steps`` array per run and series, with ``wt`` (null for unknown series)."""
    packed = steps.groupBy(*RUN_KEY).agg(collect_runs("h", "values").alias("steps"))
    return shuffle_join(
        packed, scales.select(*SERIES_KEY, "wt"), SERIES_KEY, "left"
    ).withColumn("steps", expand_runs("steps"))


def build_rescaled_rows(runs: DataFrame, horizon: int) -> DataFrame:
    """Build rows in sales units for known series from :func:`pack_runs`. Steps past the horizon form the second split."""
    exploded = _explode_quantiles(_explode_splits(runs.where(col("wt").isNotNull())))
    values = transform(
        day_range(1, horizon), lambda h: _prediction_at_step(h, horizon) * col("wt")
    )
    return _to_wide_format(
        exploded.withColumn("values", values), horizon, ["origin_day"]
    )


def build_prediction_rows(
    series: DataFrame, predictions: DataFrame, settings: Settings
) -> DataFrame:
    """Build submission rows for every series from predicted ``values`` by ``day``.

    Missing predictions fall back to the series' mean units between its first sale and the start of the split.
    """
    packed = predictions.groupBy(*SERIES_KEY).agg(
        collect_runs(col("day") - settings.train_end, "values").alias("steps")
    )

    def compute_mean_units(last_day: int) -> Column:
        active_units = slice_days("units", col("first_sale"), last_day)
        return coalesce(
            try_divide(total(active_units), array_size(active_units)), lit(0.0)
        )

    fallbacks = series.withColumn("first_sale", first_sale_day("units")).select(
        *SERIES_KEY,
        array(
            compute_mean_units(settings.train_end),
            compute_mean_units(settings.observed_end),
        ).alias("fallbacks"),
    )
    joined = shuffle_join(fallbacks, packed, SERIES_KEY, "left").withColumn(
        "steps", expand_runs("steps")
    )
    horizon = settings.horizon
    fallback = col("fallbacks")[col("block")]
    values = transform(
        day_range(1, horizon),
        lambda h: coalesce(_prediction_at_step(h, horizon), fallback),
    )
    return _to_wide_format(
        _explode_quantiles(_explode_splits(joined), settings.quantiles).withColumn(
            "values", values
        ),
        horizon,
    )


def _explode_quantiles(
    df: DataFrame, quantiles: Sequence[Quantile] = QUANTILES
) -> DataFrame:
    quantile_structs = (
        struct(
            lit(index).alias("index"),
            lit(quantile.label).alias("quantile"),
            lit(quantile.z).alias("z"),
        )
        for index, quantile in enumerate(quantiles)
    )
    return df.select("*", inline(array(*quantile_structs)))


def _explode_splits(df: DataFrame) -> DataFrame:
    return df.select(
        "*", posexplode(lit(list(FORECAST_SPLITS))).alias("block", "split")
    )


def _prediction_at_step(h: Column, horizon: int) -> Column:
    return get(value_on_day("steps", col("block") * horizon + h), col("index"))


def _to_wide_format(
    df: DataFrame, horizon: int, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build each row's submission ``id`` and expand its ``values`` array into one column per step."""
    steps = (
        value_on_day("values", h).alias(name)
        for h, name in enumerate(step_columns(horizon), start=1)
    )
    renamed = df.withColumnRenamed("id", "series_id")
    return renamed.select(
        *extra_cols, "lvl", concat_ws("_", *_ID_PARTS).alias("id"), *_ID_PARTS, *steps
    )


def drop_id_parts(df: DataFrame) -> DataFrame:
    """Drop the component columns of ``id``."""
    return df.drop(*_ID_PARTS)


def extract_validation_points(df: DataFrame, horizon: int) -> DataFrame:
    """Reshape the validation block to one row per series and step, with its nine quantiles in ``values``."""
    quantile_row = struct("quantile", array(*step_columns(horizon)).alias("steps"))
    series = (
        df.where(col("split") == VALIDATION)
        .groupBy("lvl", col("series_id").alias("id"))
        .agg(sort_array(collect_list(quantile_row)).alias("rows"))
    )
    values = transform("rows", lambda row: value_on_day(row["steps"], col("h")))
    return series.withColumn("h", explode(day_range(1, horizon))).select(
        *SERIES_KEY, "h", values.alias("values")
    )


def file_order(sort_cols: Sequence[str]) -> list[Column]:
    """Return sort keys that put the validation block before the evaluation block, each ordered by ``sort_cols``."""
    return [col("split") == EVALUATION, *map(col, sort_cols)]


def format_submission(
    df: DataFrame,
    horizon: int,
    sort_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the submission columns ``id``, ``F1``, ``F2`` and so on, range-partitioned in file order."""
    steps = (col(name).alias(name.upper()) for name in step_columns(horizon))
    return df.orderBy(*extra_cols, *file_order(sort_cols)).select(
        *extra_cols, "id", *steps
    )


def audit_columns(df: DataFrame, horizon: int, group_cols: Sequence[str]) -> DataFrame:
    """Report the null count, negative count and range of each step column. Nulls fail the non-negativity check."""
    value = col("value")
    unpivoted = df.select(
        *group_cols, posexplode(array(*step_columns(horizon))).alias("index", "value")
    )
    stats = unpivoted.groupBy(*group_cols, (col("index") + 1).alias("h")).agg(
        count("*").alias("n_rows"),
        count_if(value.isNull()).alias("n_missing"),
        count_if(value < 0).alias("n_negative"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    return stats.withColumn(
        "all_non_negative", col("n_missing") + col("n_negative") == 0
    )


def require_complete(
    df: DataFrame,
    n_series: int,
    horizon: int,
    allow_negative: bool = False,
    n_quantiles: int = len(QUANTILES),
) -> None:
    """Raise :class:`CheckError` unless all ``n_series`` series have the expected row count and only valid values."""
    values = array(*step_columns(horizon))
    n_expected_rows = n_quantiles * len(FORECAST_SPLITS)
    is_valid = forall(values, is_finite) & (
        lit(allow_negative) | (array_min(values) >= 0)
    )
    series_counts = df.groupBy("lvl", "series_id").agg(
        count("*").alias("n_rows"), count_if(~is_valid).alias("n_unsound")
    )
    n_found, n_incomplete, n_invalid = series_counts.agg(
        count("*"),
        count_if(col("n_rows") != n_expected_rows),
        count_if(col("n_unsound") > 0),
    ).first()
    if n_found != n_series or n_incomplete or n_invalid:
        raise CheckError(
            f"the quantile file has {n_found} of {n_series} series; {n_incomplete} do not have "
            f"{n_expected_rows} rows and {n_invalid} have missing or forbidden values"
        )


def preview_files(
    df: DataFrame, group_col: str, sort_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the first and last ``n`` rows of each file with their ``position``, without a full sort."""
    sort_keys = file_order(sort_cols)
    head = top_per_group(df, [group_col], sort_keys, n, "from_start")
    tail = top_per_group(
        df, [group_col], [column.desc() for column in sort_keys], n, "from_end"
    )
    row_counts = df.groupBy(group_col).agg(count("*").alias("n_rows"))
    head_and_tail = shuffle_join(
        head.unionByName(tail, allowMissingColumns=True), row_counts, [group_col]
    )
    with_position = head_and_tail.withColumn(
        "position", coalesce("from_start", col("n_rows") + 1 - col("from_end"))
    )
    deduplicated = with_position.where(
        col("from_start").isNotNull() | (col("position") > n)
    )
    return deduplicated.select(
        group_col,
        "position",
        "n_rows",
        *(name for name in df.columns if name != group_col),
    )
