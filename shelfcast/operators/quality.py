"""Data quality checks and column type profiling for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    broadcast,
    col,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    posexplode,
    when,
)

from shelfcast.functions.days import pack_integers
from shelfcast.functions.numeric import is_finite
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.hierarchy import PAIR_KEY
from shelfcast.operators.prices import PRICE_KEY

_INTEGER_LIMITS = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31, "bigint": 2**63}

INPUT_CHECKS = (
    "null_key_rows",
    "null_cells",
    "negative_cells",
    "never_sold_rows",
    "missing_price_rows",
    "non_positive_price_rows",
    "unknown_week_rows",
    "repeated_price_keys",
    "unknown_price_pairs",
    "unpriced_pairs",
    "unpriced_weeks",
)


def find_input_defects(
    history: DataFrame, prices: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the store-item pairs, price keys and weeks that fail a check, with the defect count in ``n_found``."""
    weeks = calendar.week_spans()
    priced_weeks = (
        prices.join(broadcast(weeks), "wm_yr_wk", "left_semi")
        .select("wm_yr_wk")
        .distinct()
    )
    unpriced_weeks = weeks.join(broadcast(priced_weeks), "wm_yr_wk", "left_anti")
    return (
        _find_price_defects(prices, weeks)
        .unionByName(_find_pair_defects(history, prices), allowMissingColumns=True)
        .unionByName(
            _unpivot_defect_counts(
                unpriced_weeks, ["wm_yr_wk"], {"unpriced_weeks": lit(1)}
            ),
            allowMissingColumns=True,
        )
    )


def count_defects(findings: DataFrame) -> DataFrame:
    """Count the defects per check, including checks with zero defects."""
    checks = findings.sparkSession.range(1).select(
        explode(lit(list(INPUT_CHECKS))).alias("check_name")
    )
    combined = findings.select("check_name", "n_found").unionByName(
        checks.withColumn("n_found", lit(0))
    )
    return combined.groupBy("check_name").agg(F.sum("n_found").alias("n_found"))


def _find_pair_defects(history: DataFrame, prices: DataFrame) -> DataFrame:
    defects = {
        "null_key_rows": (
            isnull("dept_id") | isnull("cat_id") | isnull("state_id")
        ).cast("int"),
        "null_cells": array_size(F.filter("units", lambda units: units.isNull())),
        "negative_cells": array_size(F.filter("units", lambda units: units < 0)),
        "never_sold_rows": when(array_max("units") > 0, 0).otherwise(1),
    }
    sales = history.select(
        *PAIR_KEY,
        lit(True).alias("is_sales"),
        *(count.alias(name) for name, count in defects.items()),
    )
    combined = sales.unionByName(
        prices.select(*PAIR_KEY, lit(False).alias("is_sales")), allowMissingColumns=True
    )
    pairs = combined.groupBy(*PAIR_KEY).agg(
        *(F.sum(name).alias(name) for name in defects),
        count_if("is_sales").alias("n_sales"),
        count_if(~col("is_sales")).alias("n_prices"),
    )
    referential_defects = {
        "unknown_price_pairs": when(col("n_sales") == 0, 1),
        "unpriced_pairs": when(col("n_prices") == 0, col("n_sales")),
    }
    return _unpivot_defect_counts(
        pairs,
        list(PAIR_KEY),
        {name: col(name) for name in defects} | referential_defects,
    )


def _find_price_defects(prices: DataFrame, weeks: DataFrame) -> DataFrame:
    key_counts = prices.groupBy(*PRICE_KEY).agg(
        F.count("*").alias("n_rows"),
        count_if(~is_finite("sell_price")).alias("n_missing"),
        count_if(is_finite("sell_price") & (col("sell_price") <= 0)).alias(
            "n_non_positive"
        ),
    )
    defects = {
        "missing_price_rows": col("n_missing"),
        "non_positive_price_rows": col("n_non_positive"),
        "unknown_week_rows": when(isnull("week"), col("n_rows")),
        "repeated_price_keys": when(col("n_rows") > 1, 1),
    }
    return _unpivot_defect_counts(
        key_counts.join(broadcast(weeks), "wm_yr_wk", "left"), list(PRICE_KEY), defects
    )


def _unpivot_defect_counts(
    df: DataFrame, keys: list[str], counts: Mapping[str, Column]
) -> DataFrame:
    wide_counts = df.select(
        *keys, *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    counts_by_check = create_map(
        *(expr for name in counts for expr in (lit(name), col(name)))
    )
    return wide_counts.select(
        explode(counts_by_check).alias("check_name", "n_found"), *keys
    ).where(col("n_found") > 0)


class ColumnProfile(NamedTuple):
    name: str
    min_value: int | None = None
    max_value: int | None = None
    null_count: int = 0

    @property
    def narrow_type(self) -> str:
        """The narrowest integer type whose range strictly contains the column's values, or ``int`` if it has none."""
        if self.min_value is None:
            return "int"
        for dtype, limit in _INTEGER_LIMITS.items():
            if -limit < self.min_value and self.max_value < limit - 1:
                return dtype
        return "bigint"


def profile_integer_columns(df: DataFrame) -> list[ColumnProfile]:
    """Compute the min, max and null count of every integer column, collecting one row per column.

    The columns are unpivoted first, which keeps the query plan small for tables with thousands of columns.
    """
    integer_columns = [name for name, dtype in df.dtypes if dtype in _INTEGER_LIMITS]
    unpivoted = df.select(
        posexplode(pack_integers(integer_columns)).alias("index", "value")
    )
    column_stats = unpivoted.groupBy("index").agg(
        F.min("value"), F.max("value"), count_if(isnull("value"))
    )
    stats_by_index = {index: stats for index, *stats in column_stats.collect()}
    return [
        ColumnProfile(name, *stats_by_index.get(index, ()))
        for index, name in enumerate(integer_columns)
    ]


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns listed in ``types``, preserving the other columns and the column order."""
    return df.selectExpr(
        *(
            f"cast(`{name}` as {types.get(name, dtype)}) as `{name}`"
            for name, dtype in df.dtypes
        )
    )
