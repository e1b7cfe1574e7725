"""Profiling of each series' sales history before model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    md5,
    try_divide,
    when,
)

from shelfcast.cluster import checkpoint
from shelfcast.functions.days import (
    slice_days,
    day_range,
    first_sale_day,
    last_sale_day,
    mean_abs_change,
    value_on_day,
    total,
)
from shelfcast.operators.calendar import EVENT_SLOTS, Calendar
from shelfcast.operators.dataset import with_first_row, with_scale
from shelfcast.operators.features import with_labels
from shelfcast.operators.hierarchy import SERIES_KEY
from shelfcast.operators.ordering import number_rows, top_per_group
from shelfcast.settings import Settings


def scale_profile(series: DataFrame, settings: Settings) -> DataFrame:
    """Compute each series' selling period, volume and scale. ``wt_train`` excludes the validation days."""
    active_units = slice_days("units", col("first_sale_day"), settings.observed_end)
    return series.withColumn("first_sale_day", first_sale_day("units")).select(
        *SERIES_KEY,
        "n_members",
        "first_sale_day",
        last_sale_day("units").alias("last_sale_day"),
        total("units").alias("total_units"),
        coalesce(
            array_size(F.filter(active_units, lambda units: units == 0)), lit(0)
        ).alias("zero_days"),
        mean_abs_change("units", settings.observed_end).alias("wt"),
        mean_abs_change("units", settings.train_end).alias("wt_train"),
    )


def assess_eligibility(series: DataFrame, settings: Settings) -> DataFrame:
    """Classify each series' eligibility for each model type and count the rows it contributes."""
    labels = col("labels")
    first_row = col("first_row")
    per_series = with_labels(series, settings.train_end, settings.recent_lags).select(
        *SERIES_KEY,
        "units",
        coalesce(array_size(labels), lit(0)).alias("n_labels"),
        when(labels.isNull(), "zero")
        .when(array_size(labels) == 0, "short")
        .when(array_min(labels) == array_max(labels), "flat")
        .otherwise("model")
        .alias("series_model"),
    )

    def count_rows_between(first_day: int, last_day: int) -> Column:
        return when(
            first_row <= last_day, last_day - greatest(first_row, lit(first_day)) + 1
        ).otherwise(0)

    n_validation = count_rows_between(settings.train_end + 1, settings.observed_end)
    return with_first_row(per_series, settings).select(
        *SERIES_KEY,
        "n_labels",
        "series_model",
        count_rows_between(1, settings.train_end).alias("n_train"),
        n_validation.alias("n_validation"),
        count_rows_between(settings.observed_end + 1, settings.forecast_end).alias(
            "n_evaluation"
        ),
        when(col("first_sale").isNull(), "never_sold")
        .when(col("wt") == 0, "zero_scale")
        .when(n_validation < settings.horizon, "too_recent")
        .otherwise("model")
        .alias("network_model"),
    )


def event_lift(series: DataFrame, calendar: Calendar, last_day: int) -> DataFrame:
    """Compute lift per series and event: mean units on the event's days divided by the mean on non-event days."""
    event_names = array_distinct(array_compact(array(*EVENT_SLOTS)))
    events = calendar.days.select("day", explode_outer(event_names).alias("event_name"))
    means = (
        series.withColumn("first_sale", first_sale_day("units"))
        .withColumn("day", explode(day_range(col("first_sale"), last_day)))
        .select(*SERIES_KEY, "day", value_on_day("units", col("day")).alias("units"))
        .join(broadcast(events), "day")
        .groupBy(*SERIES_KEY, "event_name")
        .agg(
            count("*").cast("int").alias("event_days"),
            (F.sum("units") / count("*")).alias("event_mean"),
        )
    )
    is_baseline = col("event_name").isNull()
    baseline_mean = F.max(when(is_baseline, col("event_mean"))).over(
        Window.partitionBy(*SERIES_KEY)
    )
    event_means = means.withColumn("plain_mean", baseline_mean).where(~is_baseline)
    return event_means.withColumn("lift", try_divide("event_mean", "plain_mean"))


def sample_by_level(catalog: DataFrame, n_per_level: int) -> DataFrame:
    """Sample up to ``n_per_level`` series from each level by ID hash, adding inverse probability weights."""
    sampled = top_per_group(
        catalog.select(*SERIES_KEY),
        ["lvl"],
        [md5("id"), col("id")],
        n_per_level,
        "draw",
    )
    level_sizes = catalog.groupBy("lvl").agg(count("*").alias("level_size"))
    weight = col("level_size") / least("level_size", lit(n_per_level))
    return sampled.join(broadcast(level_sizes), "lvl").withColumn("weight", weight)


def build_active_panel(series: DataFrame, settings: Settings) -> DataFrame:
    """Build a globally sorted, downcast daily panel, from the later of each series' first sale and the start day.

    The series are sorted before being exploded, so the sort handles one row per series instead of one per day.
    """
    sorted_series = checkpoint(series.select(*SERIES_KEY, "units").orderBy("id", "lvl"))
    first_sale = col("first_sale")
    first_day = when(first_sale < settings.start_day, settings.start_day).otherwise(
        first_sale
    )
    panel = (
        with_scale(sorted_series, settings.observed_end)
        .withColumn("first_sale", first_sale_day("units"))
        .withColumn("day", explode(day_range(first_day, settings.forecast_end)))
        .select(
            *SERIES_KEY,
            col("day").cast("smallint"),
            value_on_day("units", col("day")).cast("float").alias("units"),
            col("wt").cast("float"),
        )
    )
    return number_rows(panel, "position")
