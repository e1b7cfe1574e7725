"""Near-duplicate detection by SimHash fingerprints of word shingles (Charikar, 2002)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct

from shelfcast.cluster import materialize
from shelfcast.llm import corpus
from shelfcast.llm.batches import iter_text_chunks
from shelfcast.llm.components import find_component_roots
from shelfcast.llm.corpus import CONTENT_KEY
from shelfcast.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_links
from shelfcast.operators.joins import hot_key_join

HASH_SEED = 42

# Chunk size, small enough that a chunk's word count cannot overflow a 16-bit counter.
_BYTES_AT_ONCE = 1 << 16
_WHITE_SPACE = re.compile(rb"\s")


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute a signed SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Shingles are space-joined words with A-Z lowercased, and every occurrence counts. A text with fewer than
    ``shingle_size`` words forms a single shingle. A text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_size):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles for each size-limited chunk of the text."""
    words, n_words = [], 0
    for chunk in iter_text_chunks(text, _WHITE_SPACE, _BYTES_AT_ONCE):
        new_words = chunk.lower().split()
        words, n_words = words[
            max(0, len(words) - size + 1) :
        ] + new_words, n_words + len(new_words)
        yield map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
        )
    if 0 < n_words < size:
        yield iter([b" ".join(words)])


def find_near_duplicates(
    documents: DataFrame, shingle_size: int, distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``distance``, and connections are transitive. Null
    and empty texts have fingerprint 0 and are matched normally. Duplicate rows belong to the same component. A row
    with a null id can still connect other rows; a component containing only such rows has a null id. Long texts are
    hashed in chunks and never truncated.
    """
    fingerprints, members, representatives = _find_components(
        documents, shingle_size, distance
    )
    labels = hot_key_join(members, representatives, ["root"], "fingerprint").select(
        "fingerprint", "leader"
    )
    labelled = hot_key_join(
        fingerprints.select("doc_id", "fingerprint"), labels, ["fingerprint"], "doc_id"
    )
    return labelled.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int, distance: int
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component, choosing the minimum id.

    All columns are preserved. Duplicate rows are pruned before the only shuffle of the texts, so a heavily
    duplicated row does not cause skew.
    """
    _, _, representatives = _find_components(documents, shingle_size, distance)
    deduplicated = corpus.deduplicate_by_key(
        documents.select(*corpus.content_key(), corpus.pack_row()), CONTENT_KEY
    )
    # Use an inner join because the optimizer would push a semi join below the deduplication.
    return corpus.unpack_rows(
        deduplicated.join(representatives.select("leader.*"), list(CONTENT_KEY))
    )


def _find_components(
    documents: DataFrame, shingle_size: int, distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row fingerprints, each distinct fingerprint's component ``root``, and each root's representative.

    The representative is stored in the ``leader`` column.
    """
    if shingle_size < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_size}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    fingerprint_col = arrow_udf(compute_fingerprints, "long")(
        corpus.text_bytes()
    ).alias("fingerprint")
    fingerprints = materialize(
        documents.select(corpus.doc_id(), *corpus.content_key(), fingerprint_col)
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", *CONTENT_KEY)
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_component_roots(
        find_hamming_links(distinct.select("fingerprint"), distance)
    ).toDF("fingerprint", "root")
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    members = materialize(members)
    return (
        fingerprints,
        members.drop("first"),
        members.groupBy("root").agg(F.min("first").alias("leader")),
    )
