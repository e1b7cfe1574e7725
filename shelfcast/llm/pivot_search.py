"""Exact top-k inner product search using a pivot table (LAESA; Micó, Oncina and Vidal, 1994).

All vectors share one set of pivots and are sorted into blocks by their nearest pivots. A block's minimum and maximum
distances to each pivot give an upper bound on all of its scores; see :mod:`shelfcast.llm.pivot_table`.

Each query searches blocks in descending order of upper bound, over a few rounds of increasing size. Its score
threshold starts at its k-th best score in the bounded sample used to choose the pivots, and is tightened after each
round. The query is routed only to blocks whose upper bound meets the threshold, and only vectors that meet it are
returned. Within a block, per-vector bounds are used in the same way. Neither side is broadcast or has to fit on one
machine. Pruning depends on the data: most blocks are skipped for clustered vectors, and none for uniformly distributed
high-dimensional vectors.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    pmod,
    sequence,
    xxhash64,
)

from shelfcast.cluster import materialize, create_small_df, compute_task_count
from shelfcast.llm import corpus
from shelfcast.llm.batches import chunk_by_bytes, mix64, make_batch_builder
from shelfcast.llm.pivot_table import (
    THRESHOLD_TOLERANCE,
    PivotTable,
    block_upper_bounds,
    choose_pivots,
    compute_pivot_distances,
)
from shelfcast.llm.vectors import (
    drop_null_vectors,
    to_matrix,
    raise_if_clipped,
    pad_or_truncate,
)
from shelfcast.operators.ordering import top_per_group

# Number of nearest pivots in a vector's sort key.
_SORTING_PIVOTS = 3
# Each search round multiplies the number of vectors covered by this factor.
_WAVE_GROWTH = 32
_BLOCKS_PER_TASK = 64
_PAIRS_PER_TASK = 200_000_000
_UPPER_BOUNDS_PER_BATCH = 1 << 22
_MESSAGE_BYTES = 16 << 20
_MAX_SAMPLE_VALUES = 1 << 22

_BLOCK_SCHEMA = "block long, n_vectors long, nearest array<double>, farthest array<double>, content binary"
_MESSAGE_SCHEMA = "block long, n_queries long, content binary"
_MATCH_SCHEMA = "row_id long, query_id long, vec_id long, score long, clipped byte"


@dataclass(frozen=True)
class SearchSettings:
    """Performance tuning options. None of them affects the results."""

    n_pivots: int = 32
    # Number of vectors sampled to choose the pivots and initialize each query's score threshold.
    sample_size: int = 2048
    vectors_per_block: int = 4096
    # A block that receives more queries than this is replicated across tasks.
    queries_per_meeting: int = 16_384
    # Number of block summaries broadcast at a time. A larger index is searched page by page.
    blocks_per_page: int = 16_384

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("all search settings must be at least 1")


class _Page(NamedTuple):
    """A page of block summaries: ids, sizes, and minimum and maximum pivot distances (one row per pivot)."""

    blocks: np.ndarray
    sizes: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer-valued ``vector``, e.g. from :func:`shelfcast.llm.vectors.quantize`.
    Rows where either is null are ignored. Shorter vectors are zero-padded. Ranks start at 1, and ties go to the smaller
    id. With ``skip_own_id``, rows with the query's id are excluded. Duplicate rows are separate candidates, and
    duplicate queries are ranked independently. Vectors of any magnitude are scored exactly; an error is raised only if
    a returned score would overflow 64 bits.
    """
    return PivotIndex(vectors, settings).search(queries, k, skip_own_id)


class PivotIndex:
    """A reusable index of materialized vector blocks. ``n_visits`` counts the queries routed to blocks."""

    def __init__(
        self, vectors: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> None:
        self._spark = vectors.sparkSession
        self._settings = settings
        self.n_visits = 0
        valid_df = corpus.with_row_id(_filter_valid_vectors(vectors))
        self.n_vectors, n_dims = valid_df.agg(
            count("*"), F.max(array_size("vector"))
        ).first()
        sample_size = min(settings.sample_size, 1 + _MAX_SAMPLE_VALUES // (n_dims or 1))
        sample = valid_df.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
        matrix = to_matrix(sample["vector"])
        self._pivots = choose_pivots(matrix, settings.n_pivots)
        self._sample = PivotTable(
            sample["vec_id"].to_numpy(),
            matrix,
            compute_pivot_distances(self._pivots, matrix),
        )
        self.blocks = materialize(self._in_blocks(valid_df))

    def search(self, queries: DataFrame, k: int, skip_own_id: bool = True) -> DataFrame:
        """See :func:`top_inner_products`."""
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        prepared_df = corpus.with_row_id(
            self._with_first_floors(_filter_valid_vectors(queries), k, skip_own_id)
        )
        top_k_df = None
        for page in self._pages():
            for round_bounds in pairwise(
                _wave_bounds(page.sizes.sum(), k, self._settings.vectors_per_block)
            ):
                if top_k_df is None:
                    matches_df = self._visit(
                        prepared_df, page, round_bounds, k, skip_own_id
                    )
                else:
                    top_k_df = materialize(top_k_df)
                    matches_df = self._visit(
                        _update_score_thresholds(prepared_df, top_k_df, k),
                        page,
                        round_bounds,
                        k,
                        skip_own_id,
                    )
                    matches_df = matches_df.unionByName(top_k_df.drop("rank"))
                top_k_df = top_per_group(
                    matches_df,
                    ["row_id"],
                    [desc("clipped"), desc("score"), "vec_id"],
                    k,
                    "rank",
                )
        if top_k_df is None:
            top_k_df = create_small_df(self._spark, [], f"{_MATCH_SCHEMA}, rank int")
        return top_k_df.select(
            "query_id", "rank", "vec_id", raise_if_clipped("score", "clipped")
        )

    def _with_first_floors(
        self, queries: DataFrame, k: int, skip_own_id: bool
    ) -> DataFrame:
        """Add ``floor``, an initial score threshold that ``k`` vectors are known to meet.

        Without a threshold, every block would return its local top-k.
        """
        sample_broadcast = self._spark.sparkContext.broadcast(tuple(self._sample))
        pivots = self._pivots

        def compute_thresholds(ids: pa.Array, vectors: pa.Array) -> pa.Array:
            sample = PivotTable(*sample_broadcast.value)
            matrix = pad_or_truncate(to_matrix(vectors), sample.vectors.shape[1])
            excluded_ids = ids.to_numpy()
            return pa.array(
                sample.floors(
                    matrix,
                    compute_pivot_distances(pivots, matrix),
                    excluded_ids if skip_own_id else None,
                    k,
                )
            )

        return queries.withColumn(
            "floor", arrow_udf(compute_thresholds, "double")("vec_id", "vector")
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        """Sort vectors by their nearest pivots and pack them into size-limited blocks that share a nearest pivot."""
        pivots = self._pivots
        block_size = self._settings.vectors_per_block
        build_batch = make_batch_builder(_BLOCK_SCHEMA)

        def compute_sort_keys(vectors: pa.Array) -> pa.Array:
            distances = compute_pivot_distances(pivots[1:], to_matrix(vectors))
            nearest_pivots = np.argsort(distances, axis=0)[:_SORTING_PIVOTS]
            region = np.ravel_multi_index(
                tuple(nearest_pivots), [len(pivots)] * len(nearest_pivots)
            )
            fields = [nearest_pivots[0], region, distances.min(axis=0).astype(float)]
            return pa.StructArray.from_arrays(fields, ["pivot", "region", "distance"])

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_idx, block_rows in enumerate(
                _batch_by_pivot(batches, block_size),
                start=TaskContext.get().partitionId() << 32,
            ):
                matrix = to_matrix(block_rows["vector"])
                distances = compute_pivot_distances(pivots, matrix)
                content = pickle.dumps(
                    (block_rows["vec_id"].to_numpy(), matrix, distances)
                )
                # Hash the block ids so that every page is a sample of the whole index.
                (block_id,) = mix64(np.array([block_idx], np.uint64)).view(np.int64)
                distance_bounds = (
                    distances.min(axis=1).tolist(),
                    distances.max(axis=1).tolist(),
                )
                yield build_batch(
                    [(block_id, len(block_rows), *distance_bounds, content)]
                )

        sort_key = arrow_udf(
            compute_sort_keys, "struct<pivot: long, region: long, distance: double>"
        )("vector").alias("place")
        keyed_df = df.select("*", sort_key).select(*df.columns, "place.*")
        sort_cols = ["region", "distance", "row_id"]
        n_tasks = compute_task_count(
            self._spark, self.n_vectors, _BLOCKS_PER_TASK * block_size, block_size
        )
        return (
            keyed_df.repartitionByRange(n_tasks, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(build_blocks, _BLOCK_SCHEMA)
        )

    def _pages(self) -> Iterator[_Page]:
        summaries_df = self.blocks.drop("content")
        n_remaining = self.n_vectors
        while n_remaining:
            table = (
                summaries_df.orderBy("block")
                .limit(self._settings.blocks_per_page)
                .toArrow()
            )
            distance_bounds = (
                np.stack(table[name].to_numpy(), axis=1)
                for name in ("nearest", "farthest")
            )
            page = _Page(
                table["block"].to_numpy(),
                table["n_vectors"].to_numpy(),
                *distance_bounds,
            )
            yield page
            summaries_df = self.blocks.drop("content").where(
                col("block") > int(page.blocks.max())
            )
            n_remaining -= page.sizes.sum()

    def _parcels(
        self, queries: DataFrame, page: _Page, round_bounds: tuple[int, int]
    ) -> DataFrame:
        """Build the messages that route queries to blocks for one search round.

        A block is in a query's round if the total size of blocks with higher upper bounds is within ``round_bounds``.
        """
        page_broadcast = self._spark.sparkContext.broadcast(tuple(page))
        pivots = self._pivots
        build_batch = make_batch_builder(_MESSAGE_SCHEMA)
        chunk_size = max(
            1,
            min(
                _UPPER_BOUNDS_PER_BATCH // len(page.blocks),
                self._settings.queries_per_meeting,
            ),
        )

        def build_messages(chunk: pa.RecordBatch) -> Iterator[tuple]:
            block_ids, sizes, min_distances, max_distances = page_broadcast.value
            row_ids, ids, thresholds = (
                chunk[name].to_numpy() for name in ("row_id", "vec_id", "floor")
            )
            matrix = to_matrix(chunk["vector"])
            upper_bounds = block_upper_bounds(
                compute_pivot_distances(pivots, matrix).astype(float),
                min_distances,
                max_distances,
            )
            order = np.argsort(-upper_bounds, kind="stable")
            offsets = np.empty(upper_bounds.shape, np.int64)
            np.put_along_axis(
                offsets, order, sizes[order].cumsum(axis=1) - sizes[order], axis=1
            )
            should_route = (
                (offsets >= round_bounds[0])
                & (offsets < round_bounds[1])
                & (upper_bounds >= thresholds[:, None])
            )
            for block_idx in np.flatnonzero(should_route.any(axis=0)):
                query_idx = np.flatnonzero(should_route[:, block_idx])
                yield block_ids[block_idx], len(query_idx), pickle.dumps(
                    (
                        row_ids[query_idx],
                        ids[query_idx],
                        thresholds[query_idx],
                        matrix[query_idx],
                    )
                )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch.slice(start, chunk_size)
                for batch in batches
                for start in range(0, len(batch), chunk_size)
            ):
                yield from map(
                    build_batch,
                    chunk_by_bytes(
                        build_messages(chunk),
                        lambda message: len(message[2]),
                        _MESSAGE_BYTES,
                    ),
                )

        return queries.mapInArrow(route_queries, _MESSAGE_SCHEMA)

    def _visit(
        self,
        queries: DataFrame,
        page: _Page,
        round_bounds: tuple[int, int],
        k: int,
        skip_own_id: bool,
    ) -> DataFrame:
        """Run one search round by cogrouping query messages with their target blocks. No other block is shuffled."""
        pivots = self._pivots

        def search_block(messages: pa.Table, blocks: pa.Table) -> pa.Table:
            if not len(messages):
                return empty_result
            table = PivotTable(*pickle.loads(blocks["content"][0].as_buffer()))
            *columns, matrices = zip(
                *(pickle.loads(content.as_buffer()) for content in messages["content"])
            )
            row_ids, ids, thresholds = map(np.concatenate, columns)
            # Truncation is safe: components beyond the block's dimensions would be multiplied by zero.
            matrix = _stack_matrices(
                [pad_or_truncate(matrix, table.vectors.shape[1]) for matrix in matrices]
            )
            matches, _ = table.search(
                matrix,
                compute_pivot_distances(pivots, matrix),
                thresholds,
                ids if skip_own_id else None,
                k,
            )
            return pa.table(
                [row_ids[matches.queries], ids[matches.queries], *matches[1:]],
                empty_result.schema,
            )

        empty_result = pa.table(make_batch_builder(_MATCH_SCHEMA)([]))
        messages_df = materialize(self._parcels(queries, page, round_bounds))
        plan_df, n_tasks = self._meetings(
            dict(messages_df.groupBy("block").sum("n_queries").collect()), page
        )
        first_key = col("first")
        n_replicas = col("count")
        cogroup_inputs = (
            messages_df,
            first_key + pmod(xxhash64("content"), n_replicas),
        ), (self.blocks, explode("meetings"))
        grouped_messages, grouped_blocks = (
            df.join(
                broadcast(
                    plan_df.withColumn(
                        "meetings", sequence(first_key, first_key + n_replicas - 1)
                    )
                ),
                "block",
            )
            .select("content", salted_key.alias("meeting"))
            .withColumn("task", (col("meeting") % n_tasks).cast("int"))
            .repartitionById(n_tasks, "task")
            .groupBy("task", "meeting")
            for df, salted_key in cogroup_inputs
        )
        return grouped_messages.cogroup(grouped_blocks).applyInArrow(
            search_block, _MATCH_SCHEMA
        )

    def _meetings(
        self, query_counts: dict[int, int], page: _Page
    ) -> tuple[DataFrame, int]:
        """Return the salting plan for the cogroup and the number of tasks.

        Each target block gets ``count`` consecutive keys starting at ``first``. Keys are assigned to tasks round-robin.
        """
        self.n_visits += sum(query_counts.values())
        sizes = dict(zip(page.blocks.tolist(), page.sizes.tolist()))
        block_ids = sorted(
            query_counts, key=lambda block_id: query_counts[block_id] * sizes[block_id]
        )
        replica_counts = [
            math.ceil(query_counts[block_id] / self._settings.queries_per_meeting)
            for block_id in block_ids
        ]
        rows = zip(block_ids, accumulate(replica_counts, initial=0), replica_counts)
        n_pairs = sum(
            query_counts[block_id] * sizes[block_id] for block_id in block_ids
        )
        n_tasks = compute_task_count(
            self._spark, n_pairs, _PAIRS_PER_TASK, _PAIRS_PER_TASK // 200
        )
        return (
            create_small_df(self._spark, rows, "block long, first long, count long"),
            n_tasks,
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return drop_null_vectors(df).where(isnotnull("vec_id"))


def _stack_matrices(matrices: list[np.ndarray]) -> np.ndarray:
    """Stack matrices vertically. Mixed integer and float inputs use object dtype to avoid rounding large integers."""
    dtype_kinds = {matrix.dtype.kind for matrix in matrices}
    return np.concatenate(matrices, dtype=object if len(dtype_kinds) > 1 else None)


def _batch_by_pivot(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of at most ``size`` rows with the same nearest pivot."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        boundaries = [
            *np.flatnonzero(np.diff(rows["pivot"].to_numpy(), prepend=-1)),
            len(rows),
        ]
        offsets = [
            offset
            for start, stop in pairwise(boundaries)
            for offset in range(start, stop, size)
        ]
        yield from (rows[start:stop] for start, stop in pairwise(offsets))
        pending = [rows[offsets[-1] :]]
    yield from pending


def _wave_bounds(n_vectors: int, k: int, vectors_per_block: int) -> list[int]:
    """Return the search round boundaries as cumulative vector counts.

    The first round covers at least one full block, which is where most thresholds are tightened.
    """
    bounds = [0, max(2 * k, vectors_per_block)]
    while bounds[-1] < n_vectors:
        bounds.append(_WAVE_GROWTH * bounds[-1])
    return bounds


def _update_score_thresholds(
    queries: DataFrame, top_k_df: DataFrame, k: int
) -> DataFrame:
    """Raise each query's threshold (``floor``) to its k-th best score so far, rounded down as a double."""
    score = col("score").cast("double")
    kth_match_df = top_k_df.where((col("rank") == k) & (col("clipped") >= 0))
    thresholds_df = kth_match_df.select(
        "row_id", (score - F.abs(score) * THRESHOLD_TOLERANCE).alias("reached")
    )
    return (
        queries.join(thresholds_df, "row_id", "left")
        .withColumn("floor", greatest("floor", "reached"))
        .drop("reached")
    )
