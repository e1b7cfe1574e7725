"""Merge-on-read tables that support upserts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, desc, expr, lit, row_number
from pyspark.sql.types import StructType

from shelfcast.operators.joins import semi_join
from shelfcast.sources.tables import Table, get_partition

# When a bucket has more than this many change sets of the same generation, they are compacted into one.
MAX_CHANGE_SETS = 8
# Readers must finish within this many commits, after which the files they are reading may be expired.
RETAINED_VERSIONS = 16

_BUCKET = "_bucket"
_METADATA_COLUMNS = ("_version", "_deleted", _BUCKET)


class KeyedTable:
    """A table with one row per key, stored as a ``base`` snapshot plus changes that are merged on read.

    An upsert writes only the changed rows. Conflicting changes to a key are resolved by highest ``precedence``, then
    by latest write. Upserts are therefore idempotent and, when a precedence is set, also independent of the order
    in which they are applied.

    ``bucket`` is a SQL expression over the key with a bounded number of integer values, such as a week. The table is
    partitioned by it, and a batch reads and merges only the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        precedence: Sequence[str] = (),
        bucket: str | None = None,
    ) -> None:
        """Open the table. If ``key`` is omitted, an existing table's stored configuration is used."""
        self.base = Table(spark, f"{path}/base")
        self._changes = Table(spark, f"{path}/changes")
        properties = self._changes.properties
        self.key = list(key) or properties.get("key")
        self._precedence = list(precedence) if key else properties.get("precedence")
        self._bucket = properties.get("bucket") if self._changes.version else bucket

    @property
    def stamp(self) -> str | None:
        """The stamp (idempotency token) of the last upsert."""
        return self._changes.stamp

    def start_from(
        self,
        stamp: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Build and write the base snapshot, unless it was already committed with the same stamp."""
        self.base.ensure(
            stamp,
            lambda: self._bucketed(build_fn()),
            [*partition_by, *self._partitioning],
        )
        return self

    def create(self, schema: StructType) -> KeyedTable:
        """Initialise the change log if needed, so the table can be read before the first upsert."""
        if not self._changes.version:
            changes_schema = (
                StructType(list(schema))
                .add("_version", "integer")
                .add("_deleted", "boolean")
            )
            self._changes.clear(changes_schema, self._properties())
        return self

    def upsert(
        self, df: DataFrame, stamp: str | None = None, delete: Column | bool = False
    ) -> KeyedTable:
        """Upsert ``df``, which must have one row per key. Keys of rows matching ``delete`` are deleted instead."""
        self._changes.exchange(
            [], self._marked(df, delete), self._partitioning, stamp, self._properties()
        )
        # Tiered compaction rewrites each row only a logarithmic number of times over the table's lifetime.
        while parts_to_compact := self._crowded_parts():
            compacted_df = self._bucketed(
                self._winners(self._changes.read(parts_to_compact), parts_to_compact)
            )
            self._changes.exchange(
                parts_to_compact,
                compacted_df,
                self._partitioning,
                stamp,
                self._properties(),
            )
        self._changes.expire(RETAINED_VERSIONS)
        return self

    def derive(self, df: DataFrame, stamp: str | None = None) -> KeyedTable:
        """Replace all changes with ``df``, derived from the current base. A new base version invalidates them."""
        properties = self._properties() | {"derived_from": self.base.version}
        self._changes.exchange(
            self._changes.parts,
            self._marked(df, False),
            self._partitioning,
            stamp,
            properties,
        )
        return self

    def read(self) -> DataFrame:
        return self._merged(lambda df: df, None)

    def read_matching(self, keys_df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Read rows matching ``keys_df`` on the key, or on a subset of it (``on``) that determines the bucket."""
        return self._merged(
            lambda df: semi_join(df, keys_df, on or self.key), self._buckets_of(keys_df)
        )

    def starting_rows(self, near: DataFrame | None = None) -> DataFrame:
        """Read the base snapshot, optionally pruned to the buckets that occur in ``near``."""
        return self._starting(None if near is None else self._buckets_of(near))

    def changed(self) -> DataFrame:
        """Return the current rows for the keys that have been upserted."""
        parts = self._valid_parts(None)
        return self._current(self._changes.read(parts), parts)

    @property
    def _partitioning(self) -> list[str]:
        return [_BUCKET] if self._bucket else []

    def _properties(self) -> dict:
        return {"key": self.key, "precedence": self._precedence, "bucket": self._bucket}

    def _marked(self, df: DataFrame, delete: Column | bool) -> DataFrame:
        return self._bucketed(
            df.withColumns(
                {"_version": lit(self._changes.version), "_deleted": lit(delete)}
            )
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        """Add the bucket column and rebalance on it to avoid small files. Adaptive execution splits large buckets."""
        if not self._bucket:
            return df
        return df.withColumn(_BUCKET, expr(self._bucket).cast("int")).hint(
            "rebalance", _BUCKET
        )

    def _buckets_of(self, df: DataFrame) -> list[int] | None:
        return (
            df.agg(collect_set(expr(self._bucket))).first()[0] if self._bucket else None
        )

    def _crowded_parts(self) -> list[str]:
        """Return the parts to compact, from the lowest generation in which a bucket exceeds ``MAX_CHANGE_SETS``."""
        tiers = {
            part: (self._changes.generation(part), get_partition(part))
            for part in self._changes.parts
        }
        oversized_tiers = {
            tier
            for tier, n_parts in Counter(tiers.values()).items()
            if n_parts > MAX_CHANGE_SETS
        }
        min_generation = min(
            (generation for generation, _ in oversized_tiers), default=None
        )
        return [
            part
            for part, tier in tiers.items()
            if tier in oversized_tiers and tier[0] == min_generation
        ]

    def _valid_parts(self, buckets: list[int] | None) -> list[str]:
        if (
            self._changes.properties.get("derived_from", self.base.version)
            != self.base.version
        ):
            return []
        partitions = {f"{_BUCKET}={bucket}" for bucket in buckets or ()}
        return [
            part
            for part in self._changes.parts
            if buckets is None or get_partition(part) in partitions
        ]

    def _starting(self, buckets: list[int] | None) -> DataFrame:
        base_df = self.base.read()
        if buckets is not None and _BUCKET in base_df.columns:
            base_df = base_df.where(col(_BUCKET).isin(buckets))
        return base_df.drop(_BUCKET)

    def _merged(
        self, filter_fn: Callable[[DataFrame], DataFrame], buckets: list[int] | None
    ) -> DataFrame:
        if not self._changes.version:
            return filter_fn(self._starting(buckets))
        parts = self._valid_parts(buckets)
        changes_df = self._changes.read(parts)
        current_df = self._current(filter_fn(changes_df), parts)
        if not self.base.version:
            return current_df
        unchanged_df = filter_fn(self._starting(buckets)).join(
            changes_df.select(self.key), self.key, "left_anti"
        )
        return current_df.unionByName(unchanged_df, allowMissingColumns=True)

    def _current(self, changes_df: DataFrame, parts: list[str]) -> DataFrame:
        return (
            self._winners(changes_df, parts)
            .where(~col("_deleted"))
            .drop(*_METADATA_COLUMNS)
        )

    def _winners(self, changes_df: DataFrame, parts: list[str]) -> DataFrame:
        """Deduplicate changes by key. A key has at most one row per part of its bucket, which bounds the window."""
        if len(set(map(get_partition, parts))) == len(parts):
            return changes_df
        ordering = [desc(name) for name in (*self._precedence, "_version")]
        ranked_df = changes_df.withColumn(
            "_place", row_number().over(Window.partitionBy(self.key).orderBy(ordering))
        )
        return ranked_df.where(col("_place") == 1).drop("_place")
