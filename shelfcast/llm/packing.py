"""Pack documents into training sequences with best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer than a sequence are
split, and each piece is assigned to the open sequence with the least free space that fits it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.cluster import compute_shuffle_partitions
from shelfcast.errors import InputError
from shelfcast.llm import corpus
from shelfcast.llm.batches import to_binary_array, rebatch_by_bytes, lengths_to_offsets
from shelfcast.llm.prefix_sums import with_prefix_sums
from shelfcast.llm.tokenization import BATCH_BYTES, BroadcastEncoder

PIECES_PER_BATCH = 100_000


def split_into_pieces(
    documents: DataFrame, vocabulary_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of ``capacity`` tokens, remainder first.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields one piece containing only ``end_id``. Every row produces its own
    pieces, including rows with null or duplicate ids. Texts larger than a batch are still encoded whole.
    """
    encoder = BroadcastEncoder(documents.sparkSession, vocabulary_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
            )
            starts = np.maximum(
                0, doc_lengths[doc_idx] - (piece_counts[doc_idx] - piece_idx) * capacity
            )
            boundaries = np.append(offsets[doc_idx] + starts, len(ids))
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": starts,
            }
            yield pa.record_batch(
                columns
                | {
                    "length": np.diff(boundaries),
                    "ids": to_binary_array(ids, boundaries),
                }
            )

    texts_df = documents.select(corpus.doc_id(), corpus.text_bytes())
    return texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_lot: int = PIECES_PER_BATCH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` so that no sequence's total ``length`` exceeds ``capacity``.

    Pieces are ranked by descending length and distributed round-robin into batches of at most ``pieces_per_lot``. Each
    batch therefore has the same length distribution as the corpus, and packing batches independently costs only a few
    extra sequences per batch. Ties are broken by content hash, so results are deterministic. Duplicate rows are packed
    separately. Raises ``InputError`` if any length is null or not between 1 and ``capacity``.
    """
    row_hash = xxhash64(
        *(pieces[f"`{name}`"] for name, dtype in pieces.dtypes if "map<" not in dtype)
    )
    df = corpus.with_row_id(
        pieces.select(
            corpus.pack_row(), col("length").cast("long"), row_hash.alias("draw")
        )
    )
    n_pieces, n_valid = df.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise InputError(
            f"{n_pieces - n_valid} piece(s) have no length between 1 and {capacity}"
        )
    n_batches = max(1, math.ceil(n_pieces / pieces_per_lot))

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("rank")
        bin_ids, offsets = best_fit(batch["length"].to_numpy().tolist(), capacity)
        sequence_ids = np.array(bin_ids) * n_batches + batch["lot"][0].as_py()
        return pa.table(
            {"row_id": batch["row_id"], "sequence_id": sequence_ids, "offset": offsets}
        )

    ranked_df = with_prefix_sums(
        df.drop("row"), [desc("length"), "draw", "row_id"], {"rank": lit(1)}
    )
    n_partitions = compute_shuffle_partitions(pieces.sparkSession, n_batches)
    batched_df = ranked_df.select(
        "row_id", "length", "rank", (col("rank") % n_batches).cast("int").alias("lot")
    )
    by_batch = batched_df.repartitionById(min(n_batches, n_partitions), "lot").groupBy(
        "lot"
    )
    assignments_df = by_batch.applyInArrow(
        pack_batch, "row_id long, sequence_id long, offset long"
    ).repartition(n_partitions, "row_id")
    # With one task per batch, each task's assignments fit in a hash table, so a shuffle hash join avoids sorting the
    # pieces along with their token ids.
    packed_df = df.repartition(n_partitions, "row_id").join(
        assignments_df.hint("shuffle_hash"), "row_id"
    )
    return corpus.unpack_rows(
        packed_df, sequence_id=col("sequence_id"), offset=col("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the output of :func:`pack_pieces` into training sequences, one row per ``sequence_id``.

    Each row has the sequence's ``length`` and ``ids``, plus the ordered ``doc_ids`` and ``offsets`` of its pieces,
    which can be used to mask cross-document attention. Null document ids keep their position. Sequences are not padded.
    A sequence has no more pieces than tokens, so group sizes are bounded.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    ).alias("ids")
    boundary_cols = [
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    ]
    return sequences_df.select("sequence_id", "length", ids, *boundary_cols)


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the bin with the least free space that fits it. Return bin ids and offsets."""
    open_bins = _OpenBins(capacity)
    bin_ids, offsets, n_bins = [], [], 0
    for length in lengths:
        bin_id, free_space = open_bins.take_tightest(length) or (n_bins, capacity)
        n_bins += bin_id == n_bins
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
    return bin_ids, offsets


class _OpenBins:
    """A segment tree of open bins, indexed by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for ``length`` and return its id and free space, or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._first_leaf
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        max_free_space = free_space if self._bins[free_space] else 0
        while node and self._most_room[node] != max_free_space:
            self._most_room[node] = max_free_space
            max_free_space = max(max_free_space, self._most_room[node ^ 1])
            node //= 2
