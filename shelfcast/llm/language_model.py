"""Score documents with a distributed n-gram language model trained on the corpus.

The model is unpruned and never has to fit on one machine. Documents are stored in blocks of a few megabytes. Each block
sends the counts of its distinct n-grams and receives their counts from the rest of the corpus; see
:mod:`shelfcast.llm.count_exchange`. That is enough to build and traverse the part of the backoff automaton reachable
from the block's text. Counts are partially aggregated during the exchange, so frequent n-grams do not cause task skew.

N-grams are shuffled as fingerprints, one n-gram length at a time, to bound scratch space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from shelfcast.cluster import materialize, compute_shuffle_partitions
from shelfcast.llm import corpus
from shelfcast.llm.backoff_automaton import BackoffAutomaton, Ngrams
from shelfcast.llm.batches import rebatch_by_bytes, lengths_to_offsets
from shelfcast.llm.butterfly import FAN_OUT, ButterflyNetwork
from shelfcast.llm.count_exchange import (
    REQUEST_SCHEMA,
    decode_remote_counts,
    exchange_counts,
    compress_integers,
    build_requests,
    decompress_integers,
)

_BLOCK_SCHEMA = "doc_ids array<long>, held_out array<boolean>, train_tokens long, words binary, tokens binary"
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class NgramSettings:
    order: int = 3
    # Smoothing strength: a context seen this many times gets the same weight as its backoff context. The best value
    # grows with corpus size: about 30 for 2 MB of text and 200 for 20 MB. See :func:`compare_strengths`.
    strength: float = 200.0
    # Fingerprint width. Colliding phrases share their counts. The collision probability per lookup is the number of
    # distinct phrases / 2 ** phrase_bits: with 56 bits, 1e-8 for 3 GB of text and 1e-4 for 30 TB. With 128 bits,
    # collisions are unlikely in any corpus, but shuffle size more than doubles. Word hashes use 64 bits, or 128 if
    # phrase_bits exceeds 64.
    phrase_bits: int = 56
    # Bytes of text that a task processes at once. Bounds memory use and does not affect scores.
    block_bytes: int = 6 << 20
    # Maximum number of messages that a block sends. Does not affect scores.
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if (
            min(self.order, self.strength, self.block_bytes) <= 0
            or not 1 <= self.phrase_bits <= 128
        ):
            raise ValueError(
                "order, strength and block_bytes must be positive, and phrase_bits between 1 and 128"
            )


def score_documents(
    documents: DataFrame,
    held_out: Column | bool = False,
    settings: NgramSettings = NgramSettings(),
) -> DataFrame:
    """Train on all documents that are not ``held_out`` and score every document.

    Each text is tokenized into ASCII-lowercased words followed by an end token; null or empty texts have only the end
    token. Every row is counted and scored, including rows with null or duplicate ids. A text larger than a block is
    scored whole in an oversized block.

    Returns ``doc_id``, ``held_out`` (null is treated as false), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (training set size) and two log10 probabilities: ``base_score`` from an add-one smoothed unigram
    model with a single out-of-vocabulary bucket, and ``score`` from the n-gram model. Both are 0 if there is no
    training text.
    """

    def score_block(block: _CountedBlock) -> pa.Table:
        word_counts = block.counts[block.ngrams.words]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": block.held_out,
                "n_tokens": block.lengths,
                "n_known": block.per_document(
                    (word_counts > 0)[block.tokens], np.int64
                ),
                "train_tokens": np.full(len(block.lengths), block.train_tokens),
                "base_score": block.per_document(
                    np.log10((word_counts + 1) / block.word_total)[block.tokens]
                ),
                "score": block.scores(settings.strength),
            }
        )

    return _map_blocks(documents, held_out, settings, score_block, _SCORE_SCHEMA)


def compare_strengths(
    documents: DataFrame,
    held_out: Column,
    strengths: Sequence[float],
    settings: NgramSettings = NgramSettings(),
) -> DataFrame:
    """Return the ``per_token`` log10 probability of the ``held_out`` documents for each ``strength``. Higher is better.

    N-grams are counted once for all strengths. Hold out a validation split of the training data, not the test set.
    """

    def sum_scores(block: _CountedBlock) -> pa.Table:
        scores = [
            block.scores(strength)[block.held_out].sum() for strength in strengths
        ]
        n_tokens = np.full(len(strengths), block.lengths[block.held_out].sum())
        return pa.table(
            {
                "strength": np.array(strengths, float),
                "score": scores,
                "n_tokens": n_tokens,
            }
        )

    totals_df = _map_blocks(
        documents,
        held_out,
        settings,
        sum_scores,
        "strength double, score double, n_tokens long",
    )
    return totals_df.groupBy("strength").agg(
        try_divide(F.sum("score"), F.sum("n_tokens")).alias("per_token")
    )


class _CountedBlock:
    """A block's documents and n-grams, with the n-grams' ``counts`` over the entire training set."""

    def __init__(
        self,
        block: pa.StructScalar,
        responses: pa.Table,
        settings: NgramSettings,
        train_tokens: int,
        n_words: int,
    ) -> None:
        self.doc_ids = block["doc_ids"].values
        self.held_out = block["held_out"].values.to_numpy(zero_copy_only=False)
        self.tokens, self.lengths, self.ngrams = _read_block(block, settings.order)
        self.counts = self.ngrams.counts
        self.train_tokens = train_tokens
        self.word_total = train_tokens + n_words + 1
        hashes = _fingerprints(block, self.ngrams, settings.phrase_bits)
        for length in range(1, settings.order + 1):
            ngram_ids = _sort_by_hash(hashes, self.ngrams.of_length(length))
            self.counts[ngram_ids] += decode_remote_counts(
                responses.filter(pc.equal(responses["length"], length))
            )

    def per_document(self, values: np.ndarray, dtype: type = float) -> np.ndarray:
        return np.add.reduceat(
            values, lengths_to_offsets(self.lengths)[:-1], dtype=dtype
        )

    def scores(self, strength: float) -> np.ndarray:
        automaton = BackoffAutomaton(
            self.ngrams, self.counts, self.word_total, strength
        )
        return self.per_document(automaton.traverse(self.tokens))


def _map_blocks(
    documents: DataFrame,
    held_out: Column | bool,
    settings: NgramSettings,
    block_fn: Callable[[_CountedBlock], pa.Table],
    schema: str,
) -> DataFrame:
    is_held_out = coalesce(lit(held_out), lit(False)).alias("held_out")
    texts_df = documents.select(corpus.doc_id(), is_held_out, corpus.text())
    blocks_df = texts_df.mapInArrow(
        partial(_blocks, block_bytes=settings.block_bytes), _BLOCK_SCHEMA
    )
    blocks_df = materialize(
        blocks_df.withColumn("block", monotonically_increasing_id())
    )
    n_blocks, train_tokens = blocks_df.agg(
        count("*"), coalesce(F.sum("train_tokens"), lit(0))
    ).first()
    n_partitions = compute_shuffle_partitions(documents.sparkSession, n_blocks)
    network = ButterflyNetwork.over(max(n_blocks, n_partitions), settings.fan_out)

    def exchange_ngram_counts(length: int) -> tuple[DataFrame, int]:
        request_fn = partial(
            _build_count_requests,
            length=length,
            phrase_bits=settings.phrase_bits,
            network=network,
        )
        responses_df, n_seen = exchange_counts(
            blocks_df.mapInArrow(request_fn, REQUEST_SCHEMA), network
        )
        return (
            responses_df.select(
                col("sender").alias("block"),
                "node",
                "counts",
                lit(length).alias("length"),
            ),
            n_seen,
        )

    response_dfs, (n_words, *_) = zip(
        *map(exchange_ngram_counts, range(1, settings.order + 1))
    )

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return block_fn(
            _CountedBlock(
                block.to_struct_array()[0], responses, settings, train_tokens, n_words
            )
        )

    cogroup_inputs = (blocks_df, reduce(DataFrame.unionByName, response_dfs))
    block_groups, response_groups = (
        df.repartition(n_partitions, "block").groupBy("block") for df in cogroup_inputs
    )
    return block_groups.cogroup(response_groups).applyInArrow(process_block, schema)


def _blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into dictionary-encoded blocks.

    Word ids are assigned by descending frequency for better compression. The end token is the empty string.
    """
    for batch in rebatch_by_bytes(batches, block_bytes):
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(batch["text"].cast(pa.string())), "", " "
        )
        token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        frequency_order = np.argsort(-np.bincount(codes), kind="stable")
        vocabulary = (
            encoded.dictionary.cast(pa.binary())
            .take(frequency_order)
            .to_numpy(zero_copy_only=False)
        )
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "held_out": pa.ListArray.from_arrays(
                    [0, len(batch)], batch["held_out"]
                ),
                "train_tokens": [
                    int(token_lists.value_lengths().to_numpy()[is_train].sum())
                ],
                "words": [zstandard.compress(b" ".join(vocabulary))],
                "tokens": [compress_integers(np.argsort(frequency_order)[codes])],
            }
        )


def _read_block(
    block: pa.StructScalar, order: int
) -> tuple[np.ndarray, np.ndarray, Ngrams]:
    """Decode a block into its tokens, per-document token counts, and n-grams with their local training counts."""
    tokens = decompress_integers(block["tokens"].as_py()).astype(np.int32)
    lengths = np.diff(np.flatnonzero(tokens == tokens[-1]), prepend=-1)
    is_train = ~block["held_out"].values.to_numpy(zero_copy_only=False)
    return tokens, lengths, Ngrams(tokens, np.repeat(is_train, lengths), order)


def _build_count_requests(
    batches: Iterator[pa.RecordBatch],
    length: int,
    phrase_bits: int,
    network: ButterflyNetwork,
) -> Iterator[pa.RecordBatch]:
    """Yield requests with the fingerprints and local counts of each block's n-grams of the given length."""
    for batch in batches:
        for block in batch.to_struct_array():
            _, _, ngrams = _read_block(block, length)
            hashes = _fingerprints(block, ngrams, phrase_bits)
            ngram_ids = _sort_by_hash(hashes, ngrams.of_length(length))
            hashes = hashes.take(ngram_ids, axis=0)
            counts = ngrams.counts[ngram_ids]
            if len(ngram_ids):
                yield from build_requests(
                    block["block"].as_py(), hashes, counts, network
                ).to_batches()


def _fingerprints(
    block: pa.StructScalar, ngrams: Ngrams, phrase_bits: int
) -> np.ndarray:
    vocabulary = zstandard.decompress(block["words"].as_py()).split(b" ")
    hash_fn = xxhash.xxh3_64_digest if phrase_bits <= 64 else xxhash.xxh3_128_digest
    word_hashes = np.frombuffer(b"".join(map(hash_fn, vocabulary)), "<u8").reshape(
        len(vocabulary), -1
    )
    return ngrams.fingerprints(word_hashes, phrase_bits)


def _sort_by_hash(hashes: np.ndarray, id_range: slice) -> np.ndarray:
    """Return the n-gram ids in ``id_range``, sorted by the leading 32 bits of their fingerprints."""
    sort_keys = hashes[id_range, 0] >> 32 << 32 | np.arange(
        id_range.start, id_range.stop, dtype=np.uint64
    )
    return np.sort(sort_keys).astype(np.uint32)
