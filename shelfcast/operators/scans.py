"""Daily aggregation of point-of-sale scans. Operators that need no history support both streaming and batch input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from shelfcast.cluster import materialize, compute_task_count
from shelfcast.functions.days import collect_runs, day_range, expand_runs, value_on_day
from shelfcast.operators.aggregates import deduplicate_within_batches, deduplicate
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.hierarchy import PAIR_KEY, explode_days
from shelfcast.operators.joins import lookup_join, shuffle_join

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8 percent.
_SKETCH_BITS = 14
# Rows (scans or pair-days) that one task aggregates in memory. They compress too well to size tasks by bytes.
_ROWS_PER_TASK = 500_000
_LEAST_ROWS_PER_TASK = 50_000


def _with_day_and_reject_reason(scans: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``day`` and a rejection ``reason``, which is null for valid scans."""
    reason = when(col("units").isNull(), "null_units").when(
        col("day").isNull(), "no_day"
    )
    return scans.withColumn("day", calendar.day_of("sold_at")).withColumn(
        "reason", reason
    )


def get_valid_scans(
    scans: DataFrame, calendar: Calendar, columns: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Return deduplicated scans that have units and a day, selecting ``scan_id``, ``day``, ``units`` and ``columns``.

    Redelivered scans are exact duplicates, so unused columns can be pruned before deduplication.
    """
    valid_scans = _with_day_and_reject_reason(scans, calendar).where(
        col("units").isNotNull() & col("day").isNotNull()
    )
    projected = valid_scans.select("scan_id", *columns, "day", "units")
    # Deduplicate streams by id alone to keep the state small. In batch, hashing whole rows is faster.
    return (
        deduplicate(projected, ["scan_id"])
        if scans.isStreaming
        else projected.distinct()
    )


def get_invalid_scans(scans: DataFrame, calendar: Calendar) -> DataFrame:
    """Return deduplicated scans that are missing units or a day, with the rejection ``reason``."""
    return deduplicate(
        _with_day_and_reject_reason(scans, calendar).where(col("reason").isNotNull()),
        ["scan_id"],
    )


def daily_totals(valid_scans: DataFrame, keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Aggregate net units and scan counts per key and day."""
    return valid_scans.groupBy(*keys, "day").agg(
        F.sum("units").alias("units"), count("*").alias("n_scans")
    )


def window_totals(
    scans: DataFrame, calendar: Calendar, first_day: int, last_day: int
) -> DataFrame:
    """Aggregate batch scans into daily totals per item and store, from ``first_day`` through ``last_day``.

    The key is salted with a hash of ``scan_id`` modulo the task count. This colocates duplicates for deduplication
    and partial aggregation while spreading skewed days across tasks. The result is partitioned by pair.
    """
    n_tasks = compute_task_count(
        scans.sparkSession, scans.count(), _ROWS_PER_TASK, _LEAST_ROWS_PER_TASK
    )
    in_window = scans.where(calendar.day_of("sold_at").between(first_day, last_day))
    projected = in_window.select("scan_id", *PAIR_KEY, "sold_at", "units")
    salted = deduplicate_within_batches(projected, projected.columns).withColumn(
        "_lot", pmod(xxhash64("scan_id"), lit(n_tasks))
    )
    salted_keys = [*PAIR_KEY, "_lot"]
    partial_totals = daily_totals(
        get_valid_scans(
            salted.repartition(n_tasks, *salted_keys), calendar, salted_keys
        ),
        salted_keys,
    )
    grouped = partial_totals.repartition(n_tasks, *PAIR_KEY).groupBy(*PAIR_KEY, "day")
    return grouped.agg(F.sum("units").alias("units"), F.sum("n_scans").alias("n_scans"))


def find_scans_outside_panel(
    scans: DataFrame,
    calendar: Calendar,
    pairs: DataFrame,
    first_day: int,
    last_day: int,
) -> DataFrame:
    """Return deduplicated scans excluded from the panel of ``pairs`` over the day range, with the ``reason``.

    Pairs that appear only in the scan feed are computed first, which avoids shuffling the feed when there are few.
    """
    all_pairs = scans.select(*PAIR_KEY, lit(False).alias("known")).unionByName(
        pairs.withColumn("known", lit(True))
    )
    unknown_pairs = (
        all_pairs.groupBy(*PAIR_KEY)
        .agg(bool_or("known").alias("known"))
        .where(~col("known"))
        .select(*PAIR_KEY)
    )
    reason = coalesce(
        "reason", when(~col("day").between(first_day, last_day), "outside_window")
    )
    flagged = _with_day_and_reject_reason(scans, calendar).withColumn("reason", reason)
    unmatched_scans = lookup_join(
        flagged.where(isnull("reason")), materialize(unknown_pairs), PAIR_KEY, "scan_id"
    )
    return (
        flagged.dropna(subset="reason")
        .unionByName(unmatched_scans.fillna({"reason": "unknown_pair"}))
        .distinct()
    )


def with_scanned_days(rows: DataFrame, totals: DataFrame, first_day: int) -> DataFrame:
    """Add ``scanned``, an array of the pair's daily ``units`` and ``n_scans`` from ``first_day``; null if no scans."""
    runs = collect_runs(col("day") - first_day + 1, struct("units", "n_scans"))
    packed = totals.groupBy(*PAIR_KEY).agg(runs.alias("scanned"))
    return shuffle_join(rows, packed, PAIR_KEY, "left").withColumn(
        "scanned", expand_runs("scanned")
    )


def build_dense_panel(
    pairs: DataFrame,
    totals: DataFrame,
    first_day: int,
    observed_end: int,
    last_day: int,
) -> DataFrame:
    """Build one row per pair and day. Observed days without scans are zero-filled; later days are null."""
    day = col("day")
    day_totals = value_on_day("scanned", day - first_day + 1)
    measures = (
        when(day <= observed_end, coalesce(day_totals[name], lit(0))).alias(name)
        for name in ("units", "n_scans")
    )
    pair_days = with_scanned_days(pairs, totals, first_day).withColumn(
        "day", explode(day_range(first_day, last_day))
    )
    return pair_days.select(*PAIR_KEY, "day", *measures)


def find_history_mismatches(
    history: DataFrame, totals: DataFrame, first_day: int, n_rows: int
) -> DataFrame:
    """Return the pair-days where ``history``, which starts at ``first_day``, does not match the scan totals.

    Tasks are sized by ``n_rows``, an upper bound on the number of pair-days in either input.
    """
    n_tasks = compute_task_count(
        history.sparkSession, n_rows, _ROWS_PER_TASK, _LEAST_ROWS_PER_TASK
    )
    daily_history = explode_days(
        history.select(*PAIR_KEY, "units"), first_day=first_day
    ).withColumn("known", lit(True))
    combined = daily_history.unionByName(
        totals.withColumnRenamed("units", "scan_units"), allowMissingColumns=True
    )
    grouped = combined.repartition(n_tasks, *PAIR_KEY, "day").groupBy(*PAIR_KEY, "day")
    comparison = grouped.agg(
        F.sum("units").cast("int").alias("history_units"),
        F.sum("scan_units").alias("scan_units"),
        bool_or("known").alias("known"),
    )
    history_units = col("history_units")
    scan_units = col("scan_units")
    status = (
        when(col("known").isNull(), "unknown_pair")
        .when(history_units.isNull(), "null_cell")
        .when(scan_units.isNull() & (history_units != 0), "no_scans")
        .when(scan_units != history_units, "differs")
    )
    flagged = comparison.select(
        *PAIR_KEY,
        "day",
        history_units,
        coalesce(scan_units, lit(0)).alias("scan_units"),
        status.alias("status"),
    )
    return flagged.where(col("status").isNotNull())


def estimate_active_counts(scans: DataFrame, calendar: Calendar) -> DataFrame:
    """Estimate weekly distinct counts of pairs and items with sales, per state and across all states.

    Tasks shuffle fixed-size HyperLogLog sketches instead of keys, and duplicate scans do not affect a sketch.
    """
    sales = scans.where(col("units") > 0).withColumn("day", calendar.day_of("sold_at"))
    hashed_keys = {
        "active_pairs": xxhash64(*PAIR_KEY),
        "active_items": xxhash64("item_id"),
    }
    state_sketches = (
        sales.join(broadcast(calendar.days.select("day", "wm_yr_wk")), "day")
        .groupBy("state_id", "wm_yr_wk")
        .agg(
            *(
                hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in hashed_keys.items()
            )
        )
    )
    state = when(col("scope") == "state", col("state_id")).otherwise("all")
    scoped = state_sketches.withColumn(
        "scope", explode(lit(["state", "all"]))
    ).withColumn("state_id", state)
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hashed_keys
    )
    return (
        scoped.where(col("state_id").isNotNull())
        .groupBy("scope", "state_id", "wm_yr_wk")
        .agg(*estimates)
    )


def lag_windows(
    totals: DataFrame, n_lags: int, stored_windows: DataFrame | None = None
) -> DataFrame:
    """Build lag features from each pair's units on its latest scan day and the preceding days.

    ``totals`` holds daily totals, plus the pair's overall count in a row with a null day. They override the
    same days in ``stored_windows``. A pair has at most one row per calendar day.
    """
    lag_names = [f"lag{lag}" for lag in range(1, n_lags + 1)]
    pair_days = totals.withColumn("is_new", lit(True))
    if stored_windows is not None:
        stored_days = stored_windows.select(
            *PAIR_KEY, "last_day", posexplode(array(*lag_names)).alias("age", "units")
        )
        stored_days = stored_days.select(
            *PAIR_KEY, (col("last_day") - col("age")).alias("day"), "units"
        )
        pair_days = pair_days.unionByName(
            stored_days.withColumn("is_new", lit(False)), allowMissingColumns=True
        )
    age = col("last_day") - col("day")
    lags = (
        coalesce(max_by("units", when(age == offset, col("is_new"))), lit(0)).alias(
            name
        )
        for offset, name in enumerate(lag_names)
    )
    with_last_day = pair_days.withColumn(
        "last_day", F.max("day").over(Window.partitionBy(*PAIR_KEY))
    )
    return with_last_day.groupBy(*PAIR_KEY, "last_day").agg(
        *lags, F.max("n_scans").alias("n_scans")
    )
