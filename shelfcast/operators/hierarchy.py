"""The 12-level product and geography hierarchy, and roll-ups over it."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    collect_set,
    count,
    desc,
    elt,
    explode,
    expr,
    grouping,
    isnotnull,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.cluster import compute_task_count
from shelfcast.functions.days import day_range, value_on_day
from shelfcast.functions.numeric import int_array_literal
from shelfcast.operators.aggregates import (
    BLOCK_OFFSET,
    concat_blocks,
    sum_arrays,
    sum_blocks,
)

# The keys of each level, in the order in which they appear in its series ids.
LEVELS: dict[int, tuple[str, ...]] = {
    1: (),
    2: ("state_id",),
    3: ("store_id",),
    4: ("cat_id",),
    5: ("dept_id",),
    6: ("state_id", "cat_id"),
    7: ("state_id", "dept_id"),
    8: ("store_id", "cat_id"),
    9: ("store_id", "dept_id"),
    10: ("item_id",),
    11: ("state_id", "item_id"),
    12: ("item_id", "store_id"),
}
TOTAL_LEVEL = 1
ITEM_LEVEL = 10
STATE_ITEM_LEVEL = 11
PAIR_LEVEL = 12

# A cell is a department of a store. Every series above the items is made of whole cells.
CELL_KEYS = ("state_id", "store_id", "cat_id", "dept_id")
KEYS = (*CELL_KEYS, "item_id")
PAIR_KEY = LEVELS[PAIR_LEVEL]
SERIES_KEY = ("lvl", "id")

# Skew threshold: an item with more history rows than this is too large for one task.
ROWS_PER_ITEM = 10_000
# Track only the N largest skewed items. Any other item holds less than 1/N of the rows.
_MAX_SKEWED_ITEMS = 2000
_MIN_ROWS_PER_TASK = 50
# A task holds the sums of its items' series in memory, at about 60 bytes per daily count in the history.
_COUNTS_PER_TASK = 4_000_000


class HistorySize(NamedTuple):
    n_rows: int
    # The ids of the largest skewed items, which have too many rows for one task.
    crowded: list[str]


def series_id(level: int) -> Column:
    """Build a row's series id at one level: ``Total_X``, ``<key>_X`` or ``<key>_<key>``. Null if a key is null."""
    return _concat_keys(LEVELS[level])


def _concat_keys(keys: Sequence[str]) -> Column:
    parts = keys if len(keys) > 1 else [*(keys or ["'Total'"]), "'X'"]
    return expr("concat({})".format(", '_', ".join(parts)))


def explode_levels(rows: DataFrame, levels: Collection[int] = LEVELS) -> DataFrame:
    """Explode each row into one row per series it belongs to, adding ``lvl`` and ``id``.

    A row with a null key is excluded from the levels that use that key.
    """
    return explode_groupings(rows, {level: LEVELS[level] for level in levels})


def explode_groupings(
    rows: DataFrame, groupings: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Like :func:`explode_levels`, but with custom grouping keys for each level number."""
    level_numbers = range(1, max(groupings, default=1) + 1)
    ids = (
        (
            _concat_keys(groupings[level])
            if level in groupings
            else lit(None).cast("string")
        )
        for level in level_numbers
    )
    members = rows.withColumn("lvl", explode(int_array_literal(groupings)))
    return members.withColumn("id", elt("lvl", *ids)).where(col("id").isNotNull())


def level_key(key: str) -> Column:
    """Return the key column at the levels that use it, and null at the others."""
    levels_with_key = int_array_literal(
        level for level, keys in LEVELS.items() if key in keys
    )
    return when(array_contains(levels_with_key, col("lvl")), col(key))


def series_catalog(history: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per series, with the requested ``keys`` and its history row count, ``n_members``."""
    grouped = explode_levels(history).groupBy(
        *SERIES_KEY, *(level_key(key).alias(key) for key in keys)
    )
    return grouped.agg(count("*").alias("n_members"))


def pair_catalog(history: DataFrame) -> DataFrame:
    """Return one row per item and store, taking its five keys from the pair's history row with the lowest ``id``."""
    other_keys = F.min(
        struct("id", *(key for key in KEYS if key not in PAIR_KEY))
    ).alias("others")
    return (
        history.groupBy(*PAIR_KEY)
        .agg(other_keys)
        .select(*PAIR_KEY, "others.*")
        .drop("id")
    )


def find_items_with_id_collisions(history_keys: DataFrame) -> DataFrame:
    """Find the items with a series id that collides with another item's, e.g. for keys ``A_B, C`` and ``A, B_C``."""
    members = explode_levels(history_keys, [STATE_ITEM_LEVEL, PAIR_LEVEL])
    collisions = (
        members.groupBy(*SERIES_KEY)
        .agg(collect_set("item_id").alias("items"))
        .where(array_size("items") > 1)
    )
    return collisions.select(explode("items").alias("item_id")).distinct()


def measure_history(
    history_keys: DataFrame, skew_threshold: int = ROWS_PER_ITEM
) -> HistorySize:
    """Count the history rows and find the items with more than ``skew_threshold`` rows, in one pass over the keys."""
    counts = history_keys.rollup("item_id").agg(
        count("*").alias("n"), (grouping("item_id") == 1).alias("whole")
    )
    total_and_skewed = counts.where(
        col("whole") | (isnotnull("item_id") & (col("n") > skew_threshold))
    )
    top_counts = (
        total_and_skewed.orderBy(desc("whole"), desc("n"), "item_id")
        .limit(1 + _MAX_SKEWED_ITEMS)
        .collect()
    )
    return HistorySize(
        top_counts[0].n if top_counts else 0, [row.item_id for row in top_counts[1:]]
    )


def estimate_history_tasks(spark: SparkSession, n_rows: int, n_days: int) -> int:
    """Estimate the number of tasks needed to aggregate ``n_rows`` by ``n_days`` of history in memory."""
    return compute_task_count(
        spark,
        n_rows,
        max(1, min(ROWS_PER_ITEM, _COUNTS_PER_TASK // n_days)),
        _MIN_ROWS_PER_TASK,
    )


def roll_up_history(
    spans: DataFrame, n_days: int, size: HistorySize, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`roll_up` of ``units`` in two steps, from history spans that start after an ``offset``.

    The rows are shuffled once, by item, and each task fully aggregates the three levels of its items. The same shuffle
    is reused to sum the rows into cells, which are rolled up into the nine levels above the items. Skewed items are
    salted across tasks instead and treated as separate cells, so their rows are pre-aggregated before being merged.

    Tasks are sized by rows and days. Counts that are mostly 0 take few bytes in a shuffle, but as much time and memory
    to aggregate as dense ones.
    """
    item = col("item_id")
    is_salted = col("_spread")
    value_columns = ["units"]
    series_keys = [*SERIES_KEY, *keys]
    flagged = spans.withColumn("_spread", item.isNull() | item.isin(*size.crowded))
    n_tasks = estimate_history_tasks(spans.sparkSession, size.n_rows, n_days)
    partition_key = xxhash64(item, when(is_salted, spark_partition_id()))
    partitioned = flagged.withColumn("_lot", partition_key).repartition(n_tasks, "_lot")

    def explode_with_keys(rows: DataFrame) -> DataFrame:
        return explode_levels(rows).withColumns({key: level_key(key) for key in keys})

    # Both branches read all the keys, so Spark can reuse the shuffle exchange.
    item_members = explode_with_keys(
        partitioned.withColumn("item_id", when(~is_salted, item))
    ).where(col("lvl") >= ITEM_LEVEL)
    blocks = sum_blocks(
        item_members, ["_lot", *series_keys], value_columns, n_days, offset="offset"
    )
    item_series = concat_blocks(
        blocks, ["_lot", *series_keys], value_columns, n_days, together=True
    ).drop("_lot")
    cells = sum_blocks(
        partitioned.withColumn("item_id", when(is_salted, item)),
        KEYS,
        value_columns,
        n_days,
        offset="offset",
    )
    return item_series.union(
        sum_arrays(
            explode_with_keys(cells),
            series_keys,
            value_columns,
            n_days,
            offset=BLOCK_OFFSET,
        )
    )


def roll_up(
    rows: DataFrame,
    length: int,
    columns: Sequence[str] = ("units",),
    keys: Sequence[str] = (),
    by: Sequence[str] = (),
    levels: Collection[int] = LEVELS,
    offset: str | None = None,
) -> DataFrame:
    """Sum array ``columns`` into every series in one pass over the rows, treating null elements as 0.

    Returns one row per value of ``by`` and series, with the requested ``keys`` and ``n_members``. For
    ``offset``, see :func:`sum_arrays`.
    """
    members = explode_levels(rows, levels).withColumns(
        {key: level_key(key) for key in keys}
    )
    return sum_arrays(
        members, [*by, *SERIES_KEY, *keys], columns, length, offset=offset
    )


def explode_days(df: DataFrame, column: str = "units", first_day: int = 1) -> DataFrame:
    """Explode a day array that starts on ``first_day`` into one row per element, keeping nulls."""
    other_columns = [name for name in df.columns if name != column]
    exploded = df.select(*other_columns, posexplode(column).alias("day", column))
    return exploded.withColumn("day", col("day") + first_day)


def check_level_coherence(series: DataFrame, n_days: int) -> DataFrame:
    """Compare each level's daily total with the grand total. Levels without a series are reported too."""
    sale_flags = transform("units", lambda units: (units > 0).cast("int"))
    flagged_series = series.select("lvl", "units", sale_flags.alias("selling"))
    all_levels = series.sparkSession.range(1).select(
        explode(lit(list(LEVELS))).alias("lvl")
    )
    level_totals = sum_arrays(
        flagged_series.unionByName(all_levels, True),
        ["lvl"],
        ["units", "selling"],
        n_days,
    )

    daily_totals = level_totals.withColumn("day", explode(day_range(1, n_days))).select(
        "lvl",
        "day",
        (col("n_members") - 1).alias("n_series"),
        value_on_day("selling", col("day")).alias("n_selling"),
        value_on_day("units", col("day")).alias("level_units"),
    )
    grand_total = F.max(when(col("lvl") == TOTAL_LEVEL, col("level_units"))).over(
        Window.partitionBy("day")
    )
    gap = col("total_units") - col("level_units")
    return daily_totals.withColumn("total_units", grand_total).withColumns(
        {"gap": gap, "coherent": gap == 0}
    )
