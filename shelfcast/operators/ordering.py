"""Row numbering, running aggregates and top-N queries that avoid processing a whole group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfcast.functions.numeric import int_array_literal
from shelfcast.operators.joins import shuffle_join

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33

# Maps each running aggregate to its aggregate function and a function that merges two partial results.
_RUNNING_AGGREGATES = {
    "min": (F.min, least),
    "max": (F.max, greatest),
    "sum": (
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    ),
}


def number_rows(df: DataFrame, output_column: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, in the existing partition and row order.

    Only one count per partition is collected. The input is scanned twice, so it must be checkpointed.
    """
    counts = dict(df.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (counts.get(partition, 0) for partition in range(max(counts, default=0))),
        initial=1,
    )
    offset = get(int_array_literal(offsets, "bigint"), spark_partition_id())
    return df.withColumn(
        output_column, offset + monotonically_increasing_id() % (1 << _ROW_BITS)
    )


def with_preceding_aggregates(
    df: DataFrame,
    key: str,
    order_by: str,
    aggregates: Mapping[str, tuple[str, Column]],
    block_size: int = 10_000,
) -> DataFrame:
    """Add a running ``min``, ``max`` or ``sum`` over the preceding rows with the same key.

    ``order_by`` must be an integer column that is unique within each key. Rows are split into blocks on that
    column, and each block is joined to the aggregate of all earlier blocks, so a key can have any number of rows.
    """
    df = df.withColumn("_block", floor(col(order_by) / block_size))
    row_window = (
        Window.partitionBy(key, "_block")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    prefix_aggregates, output_columns = [], {}
    for name, (kind, value) in aggregates.items():
        aggregate, combine = _RUNNING_AGGREGATES[kind]
        prefix_aggregates.append(
            aggregate(aggregate(value)).over(block_window).alias(name)
        )
        output_columns[name] = combine(col(name), aggregate(value).over(row_window))
    block_prefixes = df.groupBy(key, "_block").agg(*prefix_aggregates)
    return (
        shuffle_join(df, block_prefixes, [key, "_block"])
        .withColumns(output_columns)
        .drop("_block")
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark also applies the row number limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= n)
