"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

The stream is split across numbered files, each a sequence of segments of complete documents. A segment contains its
``blocks`` (see :mod:`shelfcast.llm.pfor`), the ``block_starts`` index, the ids and lengths of its documents, and
``first``, its token offset within the file. Segments are stored as uncompressed Parquet rows, so Spark can commit the
files safely on any storage and readers can skip to a specific segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from shelfcast.cluster import compute_task_count
from shelfcast.llm import corpus, pfor
from shelfcast.llm.batches import to_binary_array, rebatch_by_bytes, lengths_to_offsets
from shelfcast.llm.tokenization import BATCH_BYTES, ID_TYPE, BroadcastEncoder

TEXT_BYTES_PER_FILE = 32 << 20

_SEGMENT_SCHEMA = (
    "file int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "block_starts array<int>, blocks binary"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary_path: str,
    end_id: int,
    percentile: float = 90,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> TokenFiles:
    """Tokenize all documents, append ``end_id`` to each, and write them to a new folder in ``doc_id`` order.

    Each block is packed at the bit width that fits ``percentile`` percent of its values. A null or empty text encodes
    to just ``end_id``. Null ids sort last; rows with duplicate ids are all written, ordered by text hash. A text that
    exceeds the batch size is written unsplit and ends its segment.
    """
    spark = documents.sparkSession
    encoder = BroadcastEncoder(spark, vocabulary_path)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"], end_id)
            blocks, block_starts = pfor.encode(ids, percentile)
            yield pa.record_batch(
                {
                    "file": batch["file"][:1],
                    "first": [token_offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [np.diff(offsets)],
                    "block_starts": [block_starts.astype(np.int32)],
                    "blocks": [blocks.tobytes()],
                }
            )
            token_offset += len(ids)

    n_files = compute_task_count(
        spark,
        corpus.total_bytes(documents),
        text_bytes_per_file,
        least_per_task=BATCH_BYTES,
    )
    sort_keys = [asc_nulls_last("doc_id"), "draw"]
    texts = documents.select(
        corpus.doc_id(), corpus.text_bytes(), xxhash64(corpus.text()).alias("draw")
    )
    sorted_texts = texts.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with_file_ids = sorted_texts.select(
        "doc_id", "text", spark_partition_id().alias("file")
    )
    writer = with_file_ids.mapInArrow(encode_segments, _SEGMENT_SCHEMA).write.option(
        "parquet.enable.dictionary", False
    )
    writer.option("parquet.page.size.row.check.min", 1).parquet(
        folder, compression="none"
    )
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for :func:`write_token_files` output. Token ids are returned as little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(folder)
        # Safe to collect: there is one row per file, and the file count is capped by the per-stage task limit.
        token_counts = dict(
            self._segments.groupBy("file").agg(F.sum("n_tokens")).collect()
        )
        self._file_starts = lengths_to_offsets(
            np.array(
                [
                    token_counts.get(file_id, 0)
                    for file_id in range(max(token_counts, default=0) + 1)
                ]
            )
        )

    @property
    def n_tokens(self) -> int:
        return int(self._file_starts[-1])

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream and token ``ids``."""
        file_starts = self._file_starts

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment, segment_start in _iter_segments_with_offsets(
                batches, file_starts
            ):
                offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())
                ids = to_binary_array(_decode(segment, 0, offsets[-1]), offsets)
                yield pa.record_batch(
                    {
                        "doc_id": segment["doc_ids"].values,
                        "start": segment_start + offsets[:-1],
                        "ids": ids,
                    }
                )

        return self._segments.mapInArrow(
            decode_documents, "doc_id long, start long, ids binary"
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as chunks of ``ids``, each with its own ``start`` offset.

        Only files that overlap the range are read, and only blocks that overlap it are decoded.
        """
        file_starts = self._file_starts

        def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment, segment_start in _iter_segments_with_offsets(
                batches, file_starts
            ):
                low = max(start - segment_start, 0)
                high = min(stop - segment_start, segment["n_tokens"].as_py())
                if low < high:
                    yield pa.record_batch(
                        {
                            "start": [segment_start + low],
                            "ids": [_decode(segment, low, high).tobytes()],
                        }
                    )

        file_range = np.searchsorted(file_starts, [start, stop - 1], side="right") - 1
        return self._segments.where(
            col("file").between(*file_range.tolist())
        ).mapInArrow(decode_range, "start long, ids binary")


def _iter_segments_with_offsets(
    batches: Iterator[pa.RecordBatch], file_starts: np.ndarray
) -> Iterator[tuple[pa.StructScalar, int]]:
    """Yield each segment with the stream offset of its first token."""
    for batch in batches:
        for segment in batch.to_struct_array():
            yield segment, int(file_starts[segment["file"].as_py()]) + segment[
                "first"
            ].as_py()


def _decode(segment: pa.StructScalar, low: int, high: int) -> np.ndarray:
    """Decode the token ids at positions ``[low, high)`` of a segment."""
    block_starts = segment["block_starts"].values.to_numpy()[
        low // pfor.BLOCK_SIZE : -(-high // pfor.BLOCK_SIZE)
    ]
    ids = pfor.decode(
        np.frombuffer(segment["blocks"].as_buffer(), np.uint8), block_starts
    )
    return ids[low % pfor.BLOCK_SIZE :][: high - low].astype(ID_TYPE, copy=False)
