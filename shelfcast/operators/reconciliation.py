"""Hierarchical forecast reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zip_with,
)

from shelfcast.cluster import materialize
from shelfcast.errors import InputError
from shelfcast.functions.days import day_range, value_on_day, total, trailing_days
from shelfcast.functions.numeric import (
    finite_or_null,
    is_finite,
    snap_to_zero,
    int_array_literal,
)
from shelfcast.operators.aggregates import sum_arrays
from shelfcast.operators.crossing import solve_crossed_hierarchy
from shelfcast.operators.forecasts import POINT_KEY, RUN_KEY, get_finite_means
from shelfcast.operators.hierarchy import (
    ITEM_LEVEL,
    PAIR_LEVEL,
    SERIES_KEY,
    STATE_ITEM_LEVEL,
    explode_levels,
    series_id,
)
from shelfcast.operators.joins import salted_join, shuffle_join

_ITEM_KEY = ("origin_day", "h", "item_id")
_BRANCH_KEY = (*_ITEM_KEY, "state")

# Reconciled means smaller than this are treated as floating-point error and set to zero.
_ZERO_TOLERANCE = 1e-7
_MAX_CROSSING_RUNS = 1000


def reconcile_bottom_up(
    moments: DataFrame, history_keys: DataFrame, horizon: int
) -> DataFrame:
    """Sum valid item-store means and variances up to every series, assuming independent errors.

    A pair counts once in each series that any of its history rows belongs to.
    """
    grouped_by_pair = explode_levels(history_keys).groupBy(
        series_id(PAIR_LEVEL).alias("pair")
    )
    memberships = grouped_by_pair.agg(collect_set(struct(*SERIES_KEY)).alias("above"))
    member_counts = (
        memberships.select(inline("above"))
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("n_members"))
    )
    forecasts = (
        moments.where(col("lvl") == PAIR_LEVEL)
        .drop("lvl")
        .withColumnRenamed("id", "pair")
    )
    members = shuffle_join(forecasts, memberships, ["pair"])
    valid_mask = zip_with(
        "means",
        "variances",
        lambda mean, variance: when(
            is_finite(mean) & (finite_or_null(variance) >= 0), 1
        ),
    )
    masked = members.withColumn("n_forecast", valid_mask).withColumns(
        {
            name: zip_with(f"{name}s", "n_forecast", lambda value, mask: value * mask)
            for name in ("mean", "variance")
        }
    )
    measures = ("mean", "variance", "n_forecast")
    summed = sum_arrays(
        masked.select("*", inline("above")), RUN_KEY, measures, horizon
    ).drop("n_members")
    steps = shuffle_join(summed, member_counts, SERIES_KEY).select(
        *RUN_KEY, "n_members", posexplode(arrays_zip(*measures)).alias("index", "step")
    )
    return steps.where(col("step.n_forecast") > 0).select(
        *RUN_KEY,
        (col("index") + 1).alias("h"),
        F.round("step.mean", 6).alias("mean"),
        F.round("step.variance", 6).alias("variance"),
        "step.n_forecast",
        "n_members",
    )


def reconcile_top_down(
    means: DataFrame,
    pairs: DataFrame,
    origins: Sequence[int],
    horizon: int,
    window_days: int,
) -> DataFrame:
    """Allocate each item's finite means to its item-store series, ``pairs``, by their ``share`` of recent sales.

    Shares are computed over the ``window_days`` ending at the origin. Negative net sales are clipped to zero, and an
    item with no sales is split evenly.
    """
    recent_sales = greatest(
        total(trailing_days("units", col("origin_day"), window_days)), lit(0)
    )
    runs = pairs.withColumn("origin_day", explode(int_array_literal(origins)))
    store_sales = materialize(
        runs.select(
            *RUN_KEY, series_id(ITEM_LEVEL).alias("item"), recent_sales.alias("sold")
        )
    )

    join_keys = ["origin_day", "item"]
    item_means = means.where(col("lvl") == ITEM_LEVEL).select(
        "origin_day", col("id").alias("item"), "means"
    )
    item_totals = store_sales.groupBy(*join_keys).agg(
        F.sum("sold").alias("item_sold"), count("*").alias("n_stores")
    )
    items = shuffle_join(item_totals, item_means.dropDuplicates(join_keys), join_keys)

    share = coalesce(try_divide("sold", "item_sold"), 1 / col("n_stores"))
    steps = salted_join(store_sales, items, join_keys, "id").withColumn(
        "h", explode(day_range(1, horizon))
    )
    mean = value_on_day("means", col("h"))
    return steps.where(is_finite(mean)).select(
        *POINT_KEY, share.alias("share"), (share * mean).alias("mean")
    )


def reconcile_least_squares(
    means: DataFrame, history_keys: DataFrame, horizon: int
) -> DataFrame:
    """Make the finite means of known series coherent while minimising the sum of squared adjustments.

    Each run and step is solved independently. A run with means only at or below the item level forms a tree per item
    and has a closed-form solution. Higher levels are crossed rather than nested, so their adjustments take a few
    passes over those trees; see :mod:`shelfcast.operators.crossing`.
    """
    state = struct("state_id")
    catalog = (
        explode_levels(history_keys)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_members"),
            F.min("item_id").alias("item_id"),
            F.min(state).alias("state"),
            (
                (col("lvl") == ITEM_LEVEL)
                | (col("lvl") > ITEM_LEVEL) & (F.min(state) == F.max(state))
            ).alias("nests"),
        )
    )
    base_means = materialize(
        shuffle_join(get_finite_means(means, horizon), catalog, SERIES_KEY)
    )
    crossed_runs = (
        base_means.where(~col("nests"))
        .select("origin_day")
        .distinct()
        .limit(_MAX_CROSSING_RUNS + 1)
    )
    crossed_origins = [row.origin_day for row in crossed_runs.collect()]
    if len(crossed_origins) > _MAX_CROSSING_RUNS:
        raise InputError(
            f"reconcile at most {_MAX_CROSSING_RUNS} runs with means above the items at a time"
        )
    is_crossed = col("origin_day").isin(crossed_origins)
    reconciled = _solve_item_trees(base_means.where(~is_crossed))
    if crossed_origins:
        multi_state_pairs = catalog.where(
            (col("lvl") == PAIR_LEVEL) & ~col("nests")
        ).select("id")
        crossed_solution = solve_crossed_hierarchy(
            base_means, history_keys, multi_state_pairs, crossed_origins, horizon
        )
        reconciled = reconciled.select(crossed_solution.columns).unionByName(
            crossed_solution
        )
    return reconciled.select(
        *POINT_KEY,
        col("mean").alias("base_mean"),
        snap_to_zero(col("solution"), _ZERO_TOLERANCE).alias("reconciled_mean"),
    )


def _solve_item_trees(base_means: DataFrame) -> DataFrame:
    """Reconcile each item's store, state and total means with one bottom-up and one top-down pass.

    The bottom-up pass computes the least-squares ``estimate`` of each subtree's sum and its ``slack``: the change
    in that sum per unit of the Lagrange multiplier. The top-down pass distributes the difference between a parent
    and its children in proportion to their slack. A parent with a member that no mean covers does not adjust its
    children, since that member absorbs the whole difference.
    """

    def value_at_level(level: int, column: str) -> Column:
        return when(col("lvl") == level, col(column))

    state_mean = col("own")
    store_sum = col("stores")
    n_stores = col("n_stores")
    is_state_covered = col("own_members") == col("store_members")
    branch_totals = base_means.groupBy(*_BRANCH_KEY).agg(
        F.sum(value_at_level(PAIR_LEVEL, "mean")).alias("stores"),
        count(value_at_level(PAIR_LEVEL, "mean")).alias("n_stores"),
        F.sum(value_at_level(PAIR_LEVEL, "n_members")).alias("store_members"),
        F.max(value_at_level(STATE_ITEM_LEVEL, "mean")).alias("own"),
        F.max(value_at_level(STATE_ITEM_LEVEL, "n_members")).alias("own_members"),
        F.max(value_at_level(ITEM_LEVEL, "mean")).alias("item"),
        F.max(value_at_level(ITEM_LEVEL, "n_members")).alias("item_members"),
    )
    estimate = when(
        is_state_covered, (store_sum + n_stores * state_mean) / (n_stores + 1)
    ).otherwise(coalesce(state_mean, store_sum))
    slack = (
        when(is_state_covered, n_stores / (n_stores + 1))
        .when(state_mean.isNull(), n_stores)
        .otherwise(1.0)
    )
    branches = materialize(
        branch_totals.withColumns({"estimate": estimate, "slack": slack})
    )

    is_item_covered = F.max("item_members") == F.sum(
        coalesce("own_members", "store_members")
    )
    item_adjustment = when(
        is_item_covered, (F.max("item") - F.sum("estimate")) / (F.sum("slack") + 1)
    ).otherwise(0.0)
    items = branches.groupBy(*_ITEM_KEY).agg(item_adjustment.alias("item_pull"))

    state_sum = col("estimate") + col("slack") * col("item_pull")
    store_adjustment = (
        when(is_state_covered, (state_sum - store_sum) / n_stores)
        .when(state_mean.isNull(), col("item_pull"))
        .otherwise(0.0)
    )
    adjustments = shuffle_join(branches, items, _ITEM_KEY).select(
        *_BRANCH_KEY,
        "item_pull",
        state_sum.alias("state_sum"),
        store_adjustment.alias("store_pull"),
    )
    solution = coalesce(
        value_at_level(ITEM_LEVEL, "mean") - col("item_pull"),
        value_at_level(STATE_ITEM_LEVEL, "state_sum"),
        value_at_level(PAIR_LEVEL, "mean") + col("store_pull"),
    )
    return shuffle_join(base_means, adjustments, _BRANCH_KEY).withColumn(
        "solution", solution
    )
