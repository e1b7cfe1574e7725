"""Distributed prefix sums over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from shelfcast.cluster import materialize, compute_shuffle_partitions

ROWS_PER_RANGE = 2_000_000


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
    group_by: Sequence[str] = (),
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add an exclusive prefix sum within each group for every integer expression in ``sum_exprs``.

    Rows are range-partitioned by the group and sort keys, so a large group spans many partitions. Each partition
    computes a local prefix sum, offset by the total of the preceding partitions. ``order_by`` must have no ties, and
    group keys must not be null. The input is counted and scanned twice, so it should be materialized.
    """
    n_partitions = compute_shuffle_partitions(
        df.sparkSession, -(-df.count() // rows_per_range)
    )
    partitioned_df = df.repartitionByRange(
        n_partitions, *group_by, *order_by
    ).withColumn("_range", spark_partition_id())
    partitioned_df = materialize(partitioned_df)
    range_keys = [*group_by, "_range"]

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    offsets = [
        sum_preceding(F.sum(value), group_by, ["_range"]).alias(name)
        for name, value in sum_exprs.items()
    ]
    prefix_sums = {
        name: col(name) + sum_preceding(value, range_keys, order_by)
        for name, value in sum_exprs.items()
    }
    joined_df = partitioned_df.repartition(n_partitions, *range_keys).join(
        partitioned_df.groupBy(range_keys).agg(*offsets), range_keys
    )
    return joined_df.withColumns(prefix_sums).drop("_range")
