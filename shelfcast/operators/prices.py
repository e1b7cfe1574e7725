"""Operators that aggregate weekly shelf prices by series, expand them to daily prices and join them to sales."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    when,
    zip_with,
)

from shelfcast.cluster import compute_task_count
from shelfcast.functions.days import (
    slice_days,
    collect_runs,
    day_range,
    expand_runs,
    first_sale_day,
    value_on_day,
    total,
)
from shelfcast.functions.numeric import is_finite, int_array_literal
from shelfcast.functions.text import state_of_store
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.hierarchy import (
    LEVELS,
    PAIR_KEY,
    PAIR_LEVEL,
    SERIES_KEY,
    STATE_ITEM_LEVEL,
    explode_groupings,
    roll_up,
)
from shelfcast.operators.joins import shuffle_join

# Only these levels have a price; higher levels would average across different products.
PRICED_LEVELS = (STATE_ITEM_LEVEL, PAIR_LEVEL)
# Hierarchy keys available on a price row.
PRICED_KEYS = ("state_id", "store_id", "item_id")
PRICE_KEY = ("store_id", "item_id", "wm_yr_wk")
STATE_PRICE_KEY = ("state_id", "item_id", "wm_yr_wk")

# Price rows per aggregation task. Most rows form their own group, and the task holds every group in memory.
_PRICES_PER_TASK = 1_000_000
_LEAST_PRICES_PER_TASK = 50_000


def with_state(prices: DataFrame) -> DataFrame:
    """Add ``state_id``, derived from ``store_id`` because price rows have no state column."""
    return prices.withColumn("state_id", state_of_store("store_id"))


def _filter_finite_prices(prices: DataFrame) -> DataFrame:
    return with_state(prices.where(is_finite("sell_price")))


def store_prices(prices: DataFrame) -> DataFrame:
    """Return the mean finite price for each store, item and week."""
    return (
        _filter_finite_prices(prices)
        .groupBy(*PRICE_KEY)
        .agg(avg("sell_price").alias("sell_price"))
    )


def apply_price_corrections(prices: DataFrame, corrections: DataFrame) -> DataFrame:
    """Aggregate as in :func:`store_prices` and upsert ``corrections``, which must have one row per key."""
    combined = _filter_finite_prices(prices).unionByName(
        corrections.withColumnRenamed("sell_price", "corrected"), True
    )
    return combined.groupBy(*PRICE_KEY).agg(
        coalesce(F.max("corrected"), avg("sell_price")).alias("sell_price")
    )


def state_prices(merged: DataFrame) -> DataFrame:
    """Average store prices by state, item and week, with counts of stores and of prices set by incoming lines."""
    grouped = with_state(merged).groupBy(*STATE_PRICE_KEY)
    return grouped.agg(
        avg("sell_price").alias("sell_price"),
        count("*").alias("n_stores"),
        count("line_id").alias("n_corrected"),
    )


def series_prices(
    prices: DataFrame, groupings: Mapping[int, Sequence[str]] | None = None
) -> DataFrame:
    """Return the mean finite price per series and priced week. ``groupings`` defaults to the priced levels."""
    groupings = (
        {level: LEVELS[level] for level in PRICED_LEVELS}
        if groupings is None
        else groupings
    )
    # Prices repeat across weeks and compress well, so storage and shuffle sizes are a poor proxy for row count.
    n_tasks = compute_task_count(
        prices.sparkSession,
        prices.count() * len(groupings),
        _PRICES_PER_TASK,
        _LEAST_PRICES_PER_TASK,
    )
    group_keys = [*SERIES_KEY, "wm_yr_wk"]
    # Colocate an item's weeks so they compress well. Series above item level are also partitioned by week.
    partition_keys = (
        SERIES_KEY
        if all("item_id" in keys for keys in groupings.values())
        else group_keys
    )
    grouped = (
        explode_groupings(_filter_finite_prices(prices), groupings)
        .repartition(max(2, n_tasks), *partition_keys)
        .groupBy(*group_keys)
    )
    return grouped.agg(
        avg("sell_price").alias("sell_price"), count("*").alias("n_prices")
    )


def pivot_prices_by_state(prices: DataFrame, states: Sequence[str]) -> DataFrame:
    """Pivot each item's weekly mean price into a ``price_<state>`` column for each of the given states."""
    columns = (
        avg(when(col("state_id") == state, col("sell_price"))).alias(
            f"price_{state.lower()}"
        )
        for state in states
    )
    return (
        _filter_finite_prices(prices)
        .where(col("state_id").isin(*states))
        .groupBy("item_id", "wm_yr_wk")
        .agg(*columns)
    )


def with_daily_prices(
    rows: DataFrame,
    weekly_prices: DataFrame,
    calendar: Calendar,
    on: Sequence[str] = SERIES_KEY,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add the daily ``prices`` array, with nulls for unpriced weeks. Prices are not forward-filled.

    ``weekly_prices`` has one row per key and week. It is collected into arrays first, so the join handles one row
    per series instead of one per day.
    """
    return _with_prices(
        rows,
        weekly_prices,
        calendar,
        on,
        collect_runs("first_day", "sell_price", col("n_days")),
        n_tasks,
    )


def _with_prices(
    rows: DataFrame,
    weekly_prices: DataFrame,
    calendar: Calendar,
    on: Sequence[str],
    runs: Column,
    n_tasks: int | None = None,
) -> DataFrame:
    weekly_prices = (
        weekly_prices.repartition(n_tasks, *on) if n_tasks else weekly_prices
    )
    price_runs = (
        weekly_prices.join(broadcast(calendar.week_spans()), "wm_yr_wk")
        .groupBy(*on)
        .agg(runs.alias("prices"))
    )
    priced = shuffle_join(rows, price_runs, on, "left", n_tasks)
    return priced.withColumn("prices", coalesce(expand_runs("prices"), array()))


def with_daily_revenue(
    spans: DataFrame, prices: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add a daily ``revenue`` array to each history span: units times price, or null where either is missing."""
    span_prices = F.slice("prices", col("offset") + 1, array_size("units"))
    priced = with_daily_prices(spans, store_prices(prices), calendar, PAIR_KEY)
    return priced.withColumn(
        "revenue", zip_with("units", span_prices, lambda units, price: units * price)
    )


def weekly_revenue(
    history: DataFrame, prices: DataFrame, calendar: Calendar, last_day: int
) -> DataFrame:
    """Compute units, unpriced units and revenue for each series and week through ``last_day``."""
    weeks = [week for week in calendar.weeks if week.first_day <= last_day]
    week_starts = int_array_literal(week.first_day for week in weeks)
    week_ends = int_array_literal(min(week.last_day, last_day) for week in weeks)
    week_keys = int_array_literal((week.key for week in weeks), "bigint")

    priced = _with_prices(
        history,
        store_prices(prices),
        calendar,
        PAIR_KEY,
        collect_runs("week", "sell_price"),
    )
    weekly_units = zip_with(
        week_starts,
        week_ends,
        lambda start, end: total(slice_days("units", start, end)),
    )
    weekly_sales = priced.withColumn("units", weekly_units).withColumns(
        {
            "unpriced_units": zip_with(
                "units", "prices", lambda units, price: when(price.isNull(), units)
            ),
            "revenue": zip_with("units", "prices", lambda units, price: units * price),
        }
    )
    measures = ("units", "unpriced_units", "revenue")
    series = roll_up(weekly_sales, len(weeks), measures)
    rows = series.select(
        *SERIES_KEY, inline(arrays_zip(week_keys.alias("wm_yr_wk"), *measures))
    )
    return rows.withColumn("revenue", F.round("revenue", 6))


def find_price_gaps(
    priced: DataFrame, calendar: Calendar, train_end: int, last_day: int
) -> DataFrame:
    """Find runs of consecutive unpriced days, from each series' first sale through ``last_day``."""
    day = col("day")
    unpriced_days = (
        priced.withColumn("first_sale", first_sale_day("units"))
        .withColumn("day", explode(day_range(col("first_sale"), last_day)))
        .where(value_on_day("prices", day).isNull())
        .select(*SERIES_KEY, "day", value_on_day("units", day).alias("units"))
        .join(broadcast(calendar.days.select("day", "wm_yr_wk")), "day")
    )
    unpriced_weeks = unpriced_days.groupBy(*SERIES_KEY, "wm_yr_wk").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("units").alias("units"),
    )
    # Gaps and islands: the day number minus the running count of unpriced days is constant within a run.
    running_count = F.sum(col("last_day") - col("first_day") + 1).over(
        Window.partitionBy(*SERIES_KEY).orderBy("first_day")
    )
    return (
        unpriced_weeks.withColumn("run", col("last_day") - running_count)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            count("*").cast("int").alias("n_weeks"),
            coalesce(F.sum("units"), lit(0)).alias("units_sold"),
            (F.max("last_day") > train_end).alias("in_horizon"),
        )
        .drop("run")
    )
