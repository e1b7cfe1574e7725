"""Parsers for the raw lines of incoming sales and price files. Malformed lines never raise an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    forall,
    get,
    isnull,
    lit,
    transform,
    when,
)

from shelfcast.functions.text import split_csv_line, is_full_match
from shelfcast.operators.aggregates import latest_per_key
from shelfcast.operators.hierarchy import PAIR_KEY
from shelfcast.operators.joins import shuffle_join
from shelfcast.operators.prices import PRICE_KEY
from shelfcast.sources import schemas

OK = "ok"
SUPERSEDED = "superseded"
HEADER = "header"

# Deduplication order: among lines with the same key, keep the one that sorts last by these columns.
LINE_ORDER_COLUMNS = ("issued_at", "line_id")

# Nine digits always fit in an int.
_DIGITS_PATTERN = "[0-9]{1,9}"
_LINEAGE_COLUMNS = ("line_id", "file_name", "issued_at", "raw_line")


def _split_fields(lines: DataFrame, kind: str) -> DataFrame:
    return lines.where(col("kind") == kind).select(
        *_LINEAGE_COLUMNS, split_csv_line("raw_line").alias("fields")
    )


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse each price line into a ``status`` and four typed fields, which are null unless the status is ``ok``."""
    store, item, week, price = (get("fields", index) for index in range(4))
    status = (
        when(~array_size("fields").eqNullSafe(4), "field_count")
        .when(store == "store_id", HEADER)
        .when((store == "") | (item == ""), "bad_key")
        .when(~is_full_match(week, _DIGITS_PATTERN), "bad_week")
        .when(
            ~is_full_match(price, rf"{_DIGITS_PATTERN}(\.{_DIGITS_PATTERN})?"),
            "bad_price",
        )
        .otherwise(OK)
    )
    typed_columns = (
        when(col("status") == OK, field.try_cast(dtype)).alias(name)
        for field, (name, dtype) in zip(
            (store, item, week, price), schemas.TABLE_SCHEMAS[schemas.PRICES].items()
        )
    )
    return (
        _split_fields(lines, "prices")
        .withColumn("status", status)
        .select(*_LINEAGE_COLUMNS, "status", *typed_columns)
    )


def get_latest_prices(parsed: DataFrame) -> DataFrame:
    """Return the latest valid price line for each store, item and week."""
    valid_lines = parsed.where(col("status") == OK).select(
        *PRICE_KEY, "sell_price", *LINE_ORDER_COLUMNS
    )
    return latest_per_key(valid_lines, PRICE_KEY, LINE_ORDER_COLUMNS)


def merge_prices(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the existing prices, setting ``action`` to ``updated``, ``inserted`` or ``kept``."""
    joined = shuffle_join(
        existing.withColumnRenamed("sell_price", "old_price"),
        updates,
        PRICE_KEY,
        "full",
    )
    action = (
        when(isnull("line_id"), "kept")
        .when(isnull("old_price"), "inserted")
        .otherwise("updated")
    )
    price = coalesce("sell_price", "old_price")
    return joined.select(
        *PRICE_KEY, price.alias("sell_price"), action.alias("action"), "line_id"
    )


def parse_history_lines(lines: DataFrame, n_days: int) -> DataFrame:
    """Parse each sales line into a ``status`` and, for ``ok`` lines, the keys and the daily ``units`` array.

    Empty fields become null. The raw text is retained only for rejected lines.
    """
    key_fields = {
        name: get("fields", index)
        for index, name in enumerate(schemas.TABLE_SCHEMAS[schemas.HISTORY])
    }
    counts = F.slice("fields", len(key_fields) + 1, n_days)
    status = (
        when(~array_size("fields").eqNullSafe(len(key_fields) + n_days), "field_count")
        .when(key_fields["id"] == "id", HEADER)
        .when((key_fields["item_id"] == "") | (key_fields["store_id"] == ""), "bad_key")
        .when(
            ~forall(
                array_distinct(counts),
                lambda count: is_full_match(count, f"(-?{_DIGITS_PATTERN})?"),
            ),
            "bad_count",
        )
        .otherwise(OK)
    )
    is_valid = col("status") == OK
    return (
        _split_fields(lines, "history")
        .withColumn("status", status)
        .withColumn("raw_line", when(~is_valid, col("raw_line")))
        .select(
            *_LINEAGE_COLUMNS,
            "status",
            *(
                when(is_valid & (key_fields[key] != ""), key_fields[key]).alias(key)
                for key in schemas.HIERARCHY_KEYS
            ),
            when(
                is_valid,
                transform(counts, lambda count: when(count != "", count.cast("int"))),
            ).alias("units"),
        )
    )


def mark_superseded(
    parsed: DataFrame,
    keys: Sequence[str] = PAIR_KEY,
    order_by: Sequence[str] = LINE_ORDER_COLUMNS,
) -> DataFrame:
    """Mark all but the latest valid line for each key as ``superseded``.

    The latest lines are joined back on ``line_id``, so heavily duplicated keys do not skew the join.
    """
    valid_lines = parsed.where(col("status") == OK).select(*keys, *order_by)
    latest_lines = latest_per_key(valid_lines, keys, order_by).select(
        "line_id", lit(True).alias("won")
    )
    status = when((col("status") == OK) & col("won").isNull(), SUPERSEDED).otherwise(
        col("status")
    )
    return (
        shuffle_join(parsed, latest_lines, ["line_id"], "left")
        .withColumn("status", status)
        .drop("won")
    )


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, including headers, with their source file, raw text and ``reason``."""
    rejected = parsed.where(~col("status").isin(OK, SUPERSEDED))
    return rejected.select(
        *(name for name in _LINEAGE_COLUMNS if name in parsed.columns),
        col("status").alias("reason"),
    )
