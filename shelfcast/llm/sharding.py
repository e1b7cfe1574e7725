"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Rows are sorted by group and assigned offsets by a prefix sum of their sizes. Binary search finds the minimum capacity
at which a greedy pass needs no more than the given number of shards. A greedy pass only looks up the boundaries of the
group at one offset per shard, so only the pages of groups around those offsets are fetched. Until its page is fetched,
an offset is assumed to be a valid cut point. This can only underestimate the capacity, so once all cut points are
confirmed to be group boundaries, the capacity is optimal.

All row-level processing uses built-in DataFrame operations.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    sequence,
    sha2,
    unhex,
    when,
)

from shelfcast.cluster import materialize
from shelfcast.errors import InputError
from shelfcast.functions.numeric import int_array_literal
from shelfcast.llm import corpus
from shelfcast.llm.prefix_sums import with_prefix_sums

# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 8
GROUPS_PER_PAGE = 16

# Every group has a size of at least 1, so this also bounds the number of groups per page.
_MAX_PAGE_SIZE = 1 << 20


def record_size() -> Column:
    """Return a document's UTF-8 byte length (0 for a null text) plus ``RECORD_OVERHEAD_BYTES``."""
    return octet_length(corpus.text()).cast("long") + RECORD_OVERHEAD_BYTES


def text_digest() -> Column:
    """Return a SHA-256 key that groups identical texts and sorts pseudo-randomly. Null is treated as empty."""
    return unhex(sha2(corpus.text(), 256))


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    size: Column,
    group: Column,
    groups_per_page: int = GROUPS_PER_PAGE,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` within it. Rows in a ``group`` stay together, ordered by ``doc_id``.

    Among the cut points that minimize the largest shard, those that best balance the other shards are chosen. A shard
    is empty only if there are too few groups. Null is treated as a regular group, and duplicate rows get distinct
    slots. A size that is null or below 1 raises ``InputError``. A row or group larger than an even share is never
    split, and sets the size of the largest shard. Only ids, sizes and groups are sorted; the other columns are
    shuffled once.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    keys = [corpus.doc_id(), size.cast("long").alias("size"), group.alias("group")]
    rows = corpus.with_row_id(rows.select(corpus.pack_row(), *keys))
    if not rows.where(isnull("size") | (col("size") < 1)).isEmpty():
        raise InputError("every row needs a size of at least 1")
    sums = {"offset": col("size"), "rank": lit(1)}
    offsets = materialize(
        with_prefix_sums(rows.drop("row"), ["group", "doc_id", "row_id"], sums)
    )

    bounds = [
        F.min("offset").alias("start"),
        F.max(col("offset") + col("size")).alias("stop"),
    ]
    groups = materialize(offsets.groupBy("group").agg(*bounds).drop("group"))
    cuts = _fetch_cuts(groups, n_shards, groups_per_page)
    ranks = dict(
        offsets.where(col("offset").isin(cuts)).select("offset", "rank").collect()
    )

    first_rank = int_array_literal((ranks.get(cut, 0) for cut in cuts), "bigint")[
        col("shard")
    ]
    assigned = rows.select("row", "row_id").join(
        offsets.withColumn("shard", _shard_for_offset("offset", cuts)), "row_id"
    )
    return corpus.unpack_rows(
        assigned, shard=col("shard"), slot=col("rank") - first_rank
    )


def write_shards(documents: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write documents to a new directory, partitioned by shard and sorted by slot, keeping identical texts together."""
    assigned = assign_shards(documents, n_shards, record_size(), text_digest())
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(output_dir, partitionBy="shard")


class GroupLayout:
    """A partial view of contiguous group ranges. Offsets outside the known groups are assumed to be valid cuts."""

    def __init__(self, total: int, known_groups: Iterable[tuple[int, int]]) -> None:
        self.total = total
        self._known = sorted(known_groups)
        # Offsets assumed to be valid cut points but not yet verified.
        self.presumed: set[int] = set()

    def cuts_around(self, offset: int) -> tuple[int, int]:
        """Return the last possible cut point at or before ``offset``, and the first at or after it."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self._known, (offset, self.total)) - 1
        if index >= 0 and offset <= self._known[index][1]:
            return (
                (offset, offset) if offset in self._known[index] else self._known[index]
            )
        if 0 < offset < self.total:
            self.presumed.add(offset)
        return offset, offset

    def fits(self, capacity: int, n_shards: int) -> bool:
        """Return whether all groups fit when packed greedily into ``n_shards`` shards of the given capacity."""
        offset = 0
        for _ in range(n_shards):
            offset, _ = self.cuts_around(offset + capacity)
        return offset == self.total

    def minimax_cuts(self, n_shards: int) -> list[int]:
        """Return each shard's start offset. Afterwards, ``presumed`` holds only the offsets these cuts depend on."""
        capacity = bisect_left(
            range(self.total + 1),
            True,
            key=lambda capacity: self.fits(capacity, n_shards),
        )
        self.presumed.clear()
        # earliest[n] is the first cut point from which n shards can hold the remaining groups.
        earliest = [self.total]
        for _ in range(1, n_shards):
            earliest.append(self.cuts_around(earliest[-1] - capacity)[1])
        # latest[n] is the last cut point that leaves a group for each of n shards.
        latest = [self.total]
        for _ in range(1, n_shards):
            latest.append(self.cuts_around(latest[-1] - 1)[0])

        cuts = [0]
        for n_remaining in range(n_shards - 1, 0, -1):
            start = cuts[-1]
            target = start + (self.total - start) // (n_remaining + 1)
            before, after = self.cuts_around(target)
            candidate = min(
                before if target - before <= after - target else after,
                latest[n_remaining],
            )
            candidate = max(
                candidate, self.cuts_around(start + 1)[1], earliest[n_remaining]
            )
            cuts.append(
                candidate
                if candidate <= start + capacity
                else self.cuts_around(start + capacity)[0]
            )
        return cuts


def _fetch_cuts(groups: DataFrame, n_shards: int, groups_per_page: int) -> list[int]:
    """Compute the cut points, fetching the pages at and adjacent to each unverified offset until all are verified."""
    n_groups, total = groups.agg(count("*"), coalesce(F.max("stop"), lit(0))).first()
    page_size = min(groups_per_page * max(1, total // max(n_groups, 1)), _MAX_PAGE_SIZE)
    group_pages = sequence(
        expr(f"start div {page_size}"), expr(f"stop div {page_size}")
    )
    paged = groups.withColumn("page", explode(group_pages))
    known_groups: set[tuple[int, int]] = set()
    while True:
        layout = GroupLayout(total, known_groups)
        cuts = layout.minimax_cuts(n_shards)
        if not layout.presumed:
            return cuts
        pages = {
            offset // page_size + step
            for offset in layout.presumed
            for step in (-1, 0, 1)
        }
        known_groups.update(
            row[:2]
            for row in paged.where(
                expr(f"page in ({', '.join(map(str, pages))})")
            ).collect()
        )


def _shard_for_offset(column: str, cuts: Sequence[int], first_shard: int = 0) -> Column:
    """Build a binary search expression for the last shard that starts at or before the offset in ``column``."""
    if len(cuts) == 1:
        return lit(first_shard)
    mid = len(cuts) // 2
    lower = _shard_for_offset(column, cuts[:mid], first_shard)
    upper = _shard_for_offset(column, cuts[mid:], first_shard + mid)
    return when(col(column) < cuts[mid], lower).otherwise(upper)
