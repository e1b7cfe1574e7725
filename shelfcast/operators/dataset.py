"""The dataset for the global model, trained on all series: a scaled target, seasonal lags and encoded events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    transform,
    try_divide,
    when,
)

from shelfcast.functions.days import (
    day_range,
    first_sale_day,
    mean_abs_change,
    value_on_day,
)
from shelfcast.functions.text import id_tokens, token_digest
from shelfcast.operators.aggregates import mean_abs_changes, sum_blocks
from shelfcast.operators.hierarchy import (
    PAIR_KEY,
    PAIR_LEVEL,
    SERIES_KEY,
    HistorySize,
    estimate_history_tasks,
    explode_levels,
)
from shelfcast.settings import Settings

TRAIN = "train"
VALIDATION = "validation"
EVALUATION = "evaluation"
FORECAST_SPLITS = (VALIDATION, EVALUATION)

_NON_FEATURE_COLUMNS = (
    *SERIES_KEY,
    "day",
    "split",
    "units",
    "wt",
    "scaled",
    "token_digests",
)


def split_for_day(day: Column, settings: Settings) -> Column:
    """Return the split that a day belongs to."""
    return (
        when(day <= settings.train_end, TRAIN)
        .when(day <= settings.observed_end, VALIDATION)
        .otherwise(EVALUATION)
    )


def step_in_split(day: Column, settings: Settings) -> Column:
    """Return the 1-based step of a forecast day within its split."""
    return (day - settings.train_end - 1) % settings.horizon + 1


def filter_splits(dataset: DataFrame, *splits: str) -> DataFrame:
    """Filter the dataset to the given splits."""
    return dataset.where(col("split").isin(*splits))


def feature_names(dataset: DataFrame) -> list[str]:
    """Return the dataset's feature columns in model input order."""
    return [name for name in dataset.columns if name not in _NON_FEATURE_COLUMNS]


def with_scale(series: DataFrame, last_day: int) -> DataFrame:
    """Add ``wt``, the scale that makes series of any volume comparable."""
    return series.withColumn("wt", mean_abs_change("units", last_day))


def pair_scales(spans: DataFrame, last_day: int, size: HistorySize) -> DataFrame:
    """Compute the ``wt`` of :func:`with_scale` per item and store, from history spans that start after an ``offset``.

    This takes one shuffle. Rows are pre-aggregated only if an item is skewed, so that no item overloads a task.
    """
    keys = [*SERIES_KEY, *PAIR_KEY]
    members = explode_levels(spans, [PAIR_LEVEL])
    if not size.crowded:
        members = members.repartition(
            max(2, estimate_history_tasks(spans.sparkSession, size.n_rows, last_day)),
            *SERIES_KEY,
        )
    blocks = sum_blocks(members, keys, ["units"], last_day, offset="offset")
    return mean_abs_changes(blocks, keys, "units", last_day).withColumnRenamed(
        "units", "wt"
    )


def with_first_row(series: DataFrame, settings: Settings) -> DataFrame:
    """Add ``wt``, ``first_sale`` and ``first_row``, the first day on which every seasonal lag is known.

    Lags never reference days before the first sale or the start day. ``first_row`` is null for a series
    that never sold or has no positive scale to divide by.
    """
    first_sale = col("first_sale")
    first_row = greatest(first_sale, lit(settings.start_day)) + max(
        settings.seasonal_lags
    )
    scale_end = (
        settings.train_end if settings.scale_on_training_days else settings.observed_end
    )
    profiled = with_scale(series, scale_end).withColumn(
        "first_sale", first_sale_day("units")
    )
    return profiled.withColumn(
        "first_row", when(first_sale.isNotNull() & (col("wt") > 0), first_row)
    )


def build_scaled_lag_rows(
    series: DataFrame,
    calendar_features: DataFrame,
    settings: Settings,
    first_day: int = 1,
) -> DataFrame:
    """Build one row per series and day from the later of ``first_row`` and ``first_day``. Future targets are null.

    The id tokens are hashed here, once per series rather than once per row.
    """
    day, wt = col("day"), col("wt")
    lags = {
        f"lag{lag}": try_divide(value_on_day("units", day - lag), wt)
        for lag in sorted(settings.seasonal_lags)
    }
    start = when(col("first_row") < first_day, first_day).otherwise(col("first_row"))
    rows = (
        with_first_row(series, settings)
        .withColumn("token_digests", transform(id_tokens("id"), token_digest))
        .withColumn("day", explode(day_range(start, settings.forecast_end)))
        .withColumns(
            {
                "split": split_for_day(day, settings),
                "units": value_on_day("units", day),
                **lags,
            }
        )
        .withColumn("scaled", try_divide("units", wt))
    )
    encoded_columns = [
        name
        for name in calendar_features.columns
        if name not in ("day", "day_of_year_s")
    ]
    return rows.join(broadcast(calendar_features), "day").select(
        *_NON_FEATURE_COLUMNS, *encoded_columns, *lags, "day_of_year_s"
    )


def profile_splits(dataset: DataFrame) -> DataFrame:
    """Compute counts, day bounds, scale range and target statistics per level and split."""
    per_series = dataset.groupBy(*SERIES_KEY, "split").agg(
        count("*").alias("n_rows"),
        count("scaled").alias("n_known"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("wt").alias("wt"),
        F.sum("scaled").alias("sum_scaled"),
        F.max("scaled").alias("max_scaled"),
    )
    return per_series.groupBy("lvl", "split").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_series"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.min("wt").alias("min_wt"),
        F.max("wt").alias("max_wt"),
        (F.sum("n_rows") - F.sum("n_known")).alias("n_missing"),
        try_divide(F.sum("sum_scaled"), F.sum("n_known")).alias("mean_scaled"),
        F.max("max_scaled").alias("max_scaled"),
    )
