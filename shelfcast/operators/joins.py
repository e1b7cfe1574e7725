"""Joins between tables that both scale with the input data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

SALTS = 16
MAX_BROADCAST_ROWS = 100_000
ROWS_PER_SALT = 100_000


def shuffle_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    n_tasks: int | None = None,
) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast.

    Spark's size estimates assume that arrays have one element and that explode adds no rows, so it can
    underestimate a table of daily arrays by a factor of a thousand and broadcast it. Set ``n_tasks`` to request a
    minimum number of tasks when sizing partitions by compressed input bytes would make them too large.
    """
    if n_tasks:
        left, right = (df.repartition(n_tasks, *on) for df in (left, right))
    return left.join(right.hint("merge"), list(on), how)


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter a large table to the rows whose join key appears in ``keys_df``.

    ``keys_df`` should be cached or read from storage so that Spark has accurate size statistics. If it is small,
    the large table is then filtered during the scan, without a shuffle.
    """
    return df.join(keys_df.select(*on).distinct(), list(on), "left_semi").select(
        df.columns
    )


def upsert_rows(target: DataFrame, updates: DataFrame, on: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key, keeping the columns of ``target``."""
    return shuffle_join(target, updates, on, "left_anti").unionByName(
        updates.select(target.columns)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    n_salts: Column | int = SALTS,
) -> DataFrame:
    """Join a potentially skewed fact table to a narrow lookup table with few rows per key.

    Each key's fact rows are distributed over ``n_salts`` buckets, a count that may vary by key. The salt hashes
    ``salt_by`` with the source partition ID, so even exact duplicates can be separated. Both sides are reshuffled,
    which lets adaptive query execution split any partitions that are still too large.
    """
    salted_facts = facts.withColumn(
        "_salt", pmod(F.hash(salt_by, spark_partition_id()), lit(n_salts))
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    return shuffle_join(salted_facts, replicated_lookup, [*on, "_salt"], how).drop(
        "_salt"
    )


def hot_key_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a :func:`salted_join` with each key's salt count based on its row count. Most keys need only one salt.

    The fact table is scanned twice. Salt counts are broadcast only for the ``MAX_BROADCAST_ROWS`` hottest keys.
    """
    salt_counts = facts.groupBy(*on).agg(
        ceil(count("*") / rows_per_salt).cast("int").alias("_salts")
    )
    hot_keys = broadcast(
        salt_counts.where(col("_salts") > 1)
        .orderBy(desc("_salts"), *on)
        .limit(MAX_BROADCAST_ROWS)
    )
    join_inputs = (df.join(hot_keys, list(on), "left") for df in (facts, lookup))
    return salted_join(*join_inputs, on, salt_by, how, coalesce("_salts", lit(1))).drop(
        "_salts"
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], salt_by: str
) -> DataFrame:
    """Join facts to a narrow lookup table, broadcasting it if its row count allows and salting the join otherwise."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return facts.join(broadcast(lookup), list(on))
    return salted_join(facts, lookup, on, salt_by)
