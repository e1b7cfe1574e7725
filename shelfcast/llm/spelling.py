"""Group rare spelling variants under frequent words at edit distance 1.

The deletions and replacements of each word are probed against Bloom filters of the vocabulary; see
:mod:`shelfcast.llm.edits` and :mod:`shelfcast.llm.bloom`. Out of hundreds of edits, only the few that pass the filters
are built as strings and shuffled, and a join with the vocabulary removes the false positives. Insertions and
replacements with an earlier letter are covered by the other word's inverse edit, so every pair is found exactly once.

A word's neighbour count is bounded by its number of edits, so there are no hot keys. Each broadcast is limited to
``filter_bytes``: larger filters are probed in multiple passes, with the same false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from shelfcast.cluster import materialize, run_concurrently
from shelfcast.llm import bloom, corpus
from shelfcast.llm.batches import rebatch_by_bytes
from shelfcast.llm.edits import WordBatch

# Regex character class ranges for the ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
FILTER_BYTES = 64 << 20

_BATCH_BYTES = 1 << 18
_LANES = [f"lane{lane}" for lane in range(bloom.N_LANES)]


def word_occurrences(
    documents: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Texts are never truncated, and null texts produce no words. Every row is processed regardless of its id.
    """
    matches = regexp_extract_all(corpus.text(), lit(f"[{letters}]{{{min_length},}}"), 0)
    raw_word = col("run")
    # translate() is slow, so skip it for the majority of words that are already lowercase.
    word = when(raw_word == lower(raw_word), raw_word).otherwise(
        translate(raw_word, ascii_uppercase, ascii_lowercase)
    )
    return documents.select(corpus.doc_id(), explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = 1, min_count: int = 1
) -> DataFrame:
    """Return each distinct ``word`` that meets the length and count thresholds, with its count ``n``.

    Counts are partially aggregated before the shuffle.
    """
    word_counts = (
        occurrences.where(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return word_counts.where(col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame, min_ratio: float, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Add ``form``, ``root``, ``n_near`` and ``form_n`` to a vocabulary of ``word`` and count ``n``.

    Two words are neighbours if they differ by one inserted, deleted or replaced code point. A word's ``form`` is its
    most frequent neighbour, with ties broken by code point order, provided that the neighbour's count ``form_n`` is at
    least ``min_ratio`` times ``n``; otherwise both are null. The ``root`` is the last word in the chain of forms.

    Counts of duplicate words are summed. Rows with a null word or without a positive count are dropped, as are extra
    columns. Word length is unlimited, and empty input produces an empty result.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"least_ratio must be above 1, or forms could lead in a circle; got {min_ratio}"
        )
    valid_rows = vocabulary.where(isnotnull("word") & (col("n") > 0))
    words = materialize(
        valid_rows.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    )

    def make_edge(word_col: str, neighbour_col: str, count_col: str) -> Column:
        sort_key = struct(
            (-col(count_col)).alias("rarity"), col(neighbour_col).alias("word")
        )
        return struct(col(word_col).alias("word"), sort_key.alias("near"))

    symmetric_edges = inline(
        array(make_edge("word", "other", "other_n"), make_edge("other", "word", "n"))
    )
    neighbours = (
        find_near_pairs(words, filter_bytes).select(symmetric_edges).groupBy("word")
    )
    word_stats = words.join(
        neighbours.agg(count("*").alias("n_near"), F.min("near").alias("best")),
        "word",
        "left",
    )
    best = when(-col("best.rarity") >= col("n") * min_ratio, col("best"))
    columns = {
        "n_near": zeroifnull("n_near"),
        "form": best["word"],
        "form_n": -best["rarity"],
    }
    word_forms = materialize(word_stats.withColumns(columns).drop("best"))
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left").withColumn(
        "root", coalesce("root", "word")
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def find_near_pairs(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``words`` must be deduplicated and materialized.
    """
    other_words = words.select(col("word").alias("other"), col("n").alias("other_n"))
    return (
        find_candidate_edits(words, filter_bytes)
        .join(other_words, "other")
        .select("word", "n", "other", "other_n")
    )


def find_candidate_edits(
    words: DataFrame, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Return ``word``, ``n`` and the edited string ``other`` for every edit that passes the Bloom filters."""
    letters = words.select(explode(split("word", "")).alias("letter"))
    alphabet, shard_sizes = run_concurrently(
        words.sparkSession,
        lambda: "".join(sorted(row.letter for row in letters.distinct().collect())),
        lambda: dict(words.groupBy(_length_shard()).count().collect()),
    )
    shards = bloom.Shards.sized_for(shard_sizes)
    blocks_per_pass = max(1, filter_bytes // bloom.BLOCK_BYTES)
    block_ranges = (
        range(shards.n_blocks)[start : start + blocks_per_pass]
        for start in range(0, shards.n_blocks, blocks_per_pass)
    )
    return reduce(
        DataFrame.union,
        (
            _probe_bloom_blocks(words, alphabet, shards, blocks)
            for blocks in block_ranges
        ),
    )


def _length_shard() -> Column:
    return least(length("word"), lit(bloom.LAST_SHARD))


def _iter_word_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, WordBatch]]:
    return (
        (batch, WordBatch(batch["text"].to_pylist()))
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES)
    )


def _build_bloom_blocks(
    words: DataFrame, shards: bloom.Shards, blocks: range
) -> np.ndarray:
    """Build the given Bloom filter blocks from the vocabulary and return their lanes."""

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, word_batch in _iter_word_batches(batches):
            masks = {
                name: bloom.lane_masks(word_batch.hashes, lane)
                for lane, name in enumerate(_LANES)
            }
            yield pa.record_batch(
                {
                    "block": shards.blocks_of(word_batch.lengths, word_batch.hashes),
                    **masks,
                }
            )

    shard_words = words.where(_length_shard().between(*shards.holding(blocks))).select(
        col("word").alias("text")
    )
    masks = shard_words.mapInArrow(
        compute_masks, ", ".join(f"{name} long" for name in ["block", *_LANES])
    )
    masks_in_range = masks.where(col("block").between(blocks[0], blocks[-1]))
    merged = masks_in_range.groupBy("block").agg(*map(bit_or, _LANES)).toArrow()
    lanes = np.zeros((len(blocks), bloom.N_LANES), np.int64)
    lanes[merged["block"].to_numpy() - blocks[0]] = np.column_stack(merged.columns[1:])
    return lanes


def _probe_bloom_blocks(
    words: DataFrame, alphabet: str, shards: bloom.Shards, blocks: range
) -> DataFrame:
    """Return the edits that hash to the given Bloom filter blocks and pass the membership test."""
    broadcast_filter = words.sparkSession.sparkContext.broadcast(
        _build_bloom_blocks(words, shards, blocks)
    )

    def probe_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, word_batch in _iter_word_batches(batches):
            for edits in chain(
                [word_batch.deletions()], word_batch.replacements(alphabet)
            ):
                block_indices = (
                    shards.blocks_of(edits.lengths, edits.hashes) - blocks[0]
                )
                hits = edits.positions[
                    bloom.probe_filter(
                        broadcast_filter.value, block_indices, edits.hashes
                    )
                ]
                hit_batch = batch.take(word_batch.owner[hits]).append_column(
                    "place", pa.array(word_batch.place[hits])
                )
                yield hit_batch.append_column(
                    "letter", pa.repeat(edits.letter, len(hits))
                )

    first_shard, last_shard = shards.holding(blocks)
    source_words = words.where(
        _length_shard().between(first_shard, last_shard + 1)
    ).select(col("word").alias("text"), "n")
    candidates = source_words.mapInArrow(
        probe_edits, "text string, n long, place long, letter string"
    )
    edited_word = overlay("text", "letter", col("place").cast("int") + 1, 1)
    return candidates.select(col("text").alias("word"), "n", edited_word.alias("other"))


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a ``form``, using pointer doubling.

    Counts grow geometrically along a chain, so chains are short and the loop converges in a few iterations.
    """
    pointers = word_forms.where(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    while True:
        joined = pointers.join(pointers.toDF("root", "further"), "root", "left")
        updated = materialize(
            joined.select("word", coalesce("further", "root").alias("root"), "further")
        )
        pointers = updated.drop("further")
        if updated.where(isnotnull("further")).isEmpty():
            return pointers
