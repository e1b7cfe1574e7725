"""Aggregations with no built-in Spark equivalent. All of them pre-aggregate before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lag,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
)

from shelfcast.functions.days import total_abs_change

BLOCK_OFFSET = "_start"

# Elements per block and sums per row. Including its keys, a row stays under Spark's 100-field whole-stage codegen limit.
_BLOCK_WIDTH, _SUMS_PER_ROW = 32, 64


def sum_arrays(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    length: int,
    fill: int | None = 0,
    offset: str | None = None,
) -> DataFrame:
    """Sum arrays element-wise within each group, and count the group's rows as ``n_members``.

    The arrays are summed in blocks of positions, each block being a row of plain ``sum`` columns. This is
    exact and costs one hash lookup per block instead of one per element. Each task shuffles one row per
    group and block, regardless of group size. Positions with no values are set to ``fill``.

    Input arrays may be split into chunks at multiples of the block width. ``offset`` then names the column
    that holds each chunk's zero-based start position.
    """
    return concat_blocks(
        sum_blocks(df, keys, columns, length, fill, offset), keys, columns, length
    )


def sum_blocks(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    length: int,
    fill: int | None = 0,
    offset: str | None = None,
) -> DataFrame:
    """Run the first stage of :func:`sum_arrays`, returning one row per group and block with its ``BLOCK_OFFSET``.

    The output can be re-aggregated by passing that column as ``offset``. ``n_members`` is then summed too.
    """
    width = _block_width(columns, length)
    size = array_size(columns[0]) if offset else lit(length)
    blocks = df.withColumn("_index", explode(sequence(lit(0), size - 1, lit(width))))
    start = (col("_index") + (col(offset) if offset else 0)).alias(BLOCK_OFFSET)

    def block_sums(column: str) -> Column:
        sums = (f"sum(get({column}, _index + {position}))" for position in range(width))
        filled = (
            sums if fill is None else (f"coalesce({sum_}, {fill})" for sum_ in sums)
        )
        return expr(f"array({', '.join(filled)})").alias(column)

    n_members = F.sum("n_members") if offset == BLOCK_OFFSET else count("*")
    return blocks.groupBy(*keys, start).agg(
        n_members.alias("n_members"), *map(block_sums, columns)
    )


def concat_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    length: int,
    together: bool = False,
) -> DataFrame:
    """Concatenate each group's blocks into full arrays. Shuffles unless ``together`` marks them as already co-located."""
    if _block_width(columns, length) == length:
        return blocks.drop(BLOCK_OFFSET)
    sorted_blocks = sort_array(collect_list(struct(BLOCK_OFFSET, *columns))).alias(
        "_blocks"
    )
    grouped = (blocks if together else blocks.repartition(*keys)).groupBy(*keys)
    arrays = (
        F.slice(flatten(col("_blocks")[column]), 1, length).alias(column)
        for column in columns
    )
    return grouped.agg(F.max("n_members").alias("n_members"), sorted_blocks).select(
        *keys, "n_members", *arrays
    )


def mean_abs_changes(
    blocks: DataFrame, keys: Sequence[str], column: str, length: int
) -> DataFrame:
    """Compute each group's mean absolute first difference from the :func:`sum_blocks` output for one column.

    Each block is reduced to its internal change and its boundary values, so the full array is never built.
    """
    width = _block_width([column], length)
    block_change = total_abs_change(
        column, least(lit(width), length - col(BLOCK_OFFSET))
    ).alias("within")
    block_stats = blocks.select(
        *keys,
        BLOCK_OFFSET,
        block_change,
        col(column)[0].alias("first"),
        col(column)[width - 1].alias("last"),
    )
    previous_last = coalesce(
        lag("last").over(Window.partitionBy(*keys).orderBy(BLOCK_OFFSET)), "first"
    )
    changes = block_stats.withColumn(
        "change", col("within") + F.abs(col("first") - previous_last)
    )
    return changes.groupBy(*keys).agg((F.sum("change") / (length - 1)).alias(column))


def _block_width(columns: Sequence[str], length: int) -> int:
    return min(length, _BLOCK_WIDTH, _SUMS_PER_ROW // len(columns))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with any extra aggregates over the key's rows."""
    value_columns = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_latest"), *extra_aggs
    )
    return grouped.select("*", "_latest.*").drop("_latest")


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by key, assuming that rows with equal keys are identical.

    Spark drops duplicates map-side in batch queries, but shuffles every streaming row to the task that holds its
    key. Streams are therefore deduplicated locally first, so that a frequently redelivered row does not cause skew.
    """
    return (
        deduplicate_within_batches(df, keys) if df.isStreaming else df
    ).dropDuplicates(list(keys))


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch. Needs no shuffle, and memory use is bounded by the batch size."""
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                batch.select(keys).append_column(
                    "_row", pa.array(np.arange(len(batch)))
                )
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)
