"""Intermittent demand: demand pattern classification and stockout detection from zero-sales days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    transform,
    when,
)

from shelfcast.functions.days import day_range, value_on_day, total
from shelfcast.operators.features import with_labels
from shelfcast.operators.hierarchy import SERIES_KEY

# Classification cutoffs for the average demand interval (ADI, days per sale) and for the squared coefficient of
# variation of demand sizes (Syntetos, Boylan and Croston, 2005).
_SPORADIC_FROM, _UNEVEN_FROM = 1.32, 0.49


def with_sales(series: DataFrame, last_day: int) -> DataFrame:
    """Add ``active``, the units from the first sale through ``last_day``, and ``sales``, its positive values."""
    return with_labels(series, last_day, 0).withColumn(
        "sales", F.filter("active", lambda units: units > 0)
    )


def classify_demand_patterns(series: DataFrame, last_day: int) -> DataFrame:
    """Classify each series' demand ``pattern`` through ``last_day`` by sale frequency and demand size variability."""
    n_sales = array_size("sales")
    sum_of_squares = total(transform("sales", lambda units: F.pow(units, 2)), "double")
    demand_stats = with_sales(series, last_day).select(
        *SERIES_KEY,
        coalesce(n_sales, lit(0)).alias("selling_days"),
        (array_size("active") / n_sales).alias("days_per_sale"),
        (n_sales * sum_of_squares / F.pow(total("sales"), 2) - 1).alias(
            "size_variation"
        ),
    )
    is_sporadic = col("days_per_sale") >= _SPORADIC_FROM
    is_variable = col("size_variation") >= _UNEVEN_FROM
    pattern = (
        when(col("selling_days") == 0, "never_sold")
        .when(is_sporadic & is_variable, "lumpy")
        .when(is_sporadic, "intermittent")
        .when(is_variable, "erratic")
        .otherwise("smooth")
    )
    return demand_stats.withColumn("pattern", pattern)


def detect_stockouts(
    series: DataFrame, last_day: int, max_false_alarms: float
) -> DataFrame:
    """Find runs of zero-sales days expected to occur by chance fewer than ``max_false_alarms`` times in a series.

    The probability of each zero-sales day in a run is estimated from the series' other days since its first sale,
    as their share of zero-sales days. Add-one (Laplace) smoothing ensures that it is never 0.
    """
    profiled = with_sales(series, last_day).select(
        *SERIES_KEY,
        array_size("active").alias("n_active"),
        total("sales").alias("sold"),
        F.filter(
            day_range(1, last_day), lambda day: value_on_day("units", day) > 0
        ).alias("sale_days"),
    )
    next_sale = coalesce(get("sale_days", col("index") + 1), lit(last_day + 1))
    run_length = next_sale - col("sale_day") - 1
    n_sales = array_size("sale_days")
    n_other_days = col("n_active") - run_length
    expected_runs = n_sales * F.pow(
        (n_other_days - n_sales + 1) / (n_other_days + 2), run_length
    )
    # With an inner explode, Spark would infer a filter on the sale days and compute them a second time.
    exploded = profiled.select(
        "*", posexplode_outer("sale_days").alias("index", "sale_day")
    )
    return exploded.where((run_length > 0) & (expected_runs < max_false_alarms)).select(
        *SERIES_KEY,
        (col("sale_day") + 1).alias("first_day"),
        (next_sale - 1).alias("last_day"),
        (next_sale > last_day).alias("is_open"),
        (col("sold") / n_other_days * run_length).alias("lost_units"),
    )
