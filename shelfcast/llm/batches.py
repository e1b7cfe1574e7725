"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 64

Item = TypeVar("Item")


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``text`` size. Each batch ends with the row that brings it to ``max_bytes`` or more."""
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], max_bytes
    if buffer:
        yield pa.concat_batches(buffer)
    release_unused_memory()


def release_unused_memory() -> None:
    """Release unused Arrow pool memory. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunk_by_bytes(
    items: Iterable[Item], size: Callable[[Item], int], max_bytes: int
) -> Iterator[list[Item]]:
    """Group items into chunks by size. Each chunk ends with the item that brings it to ``max_bytes`` or more."""
    chunk, remaining_bytes = [], max_bytes
    for item in items:
        chunk.append(item)
        remaining_bytes -= size(item) + _ROW_BYTES
        if remaining_bytes <= 0:
            yield chunk
            chunk, remaining_bytes = [], max_bytes
    if chunk:
        yield chunk


def iter_text_chunks(
    text: bytes, separator: re.Pattern[bytes], min_bytes: int
) -> Iterator[bytes]:
    """Split a text into chunks, each ending just before the first separator after ``min_bytes`` bytes."""
    start = 0
    while start < len(text):
        match = separator.search(text, start + min_bytes)
        stop = match.start() if match else len(text)
        yield text[start:stop]
        start = stop


def make_batch_builder(schema: str) -> Callable[[Iterable[Sequence]], pa.RecordBatch]:
    """Return a function that executors can use to convert rows to a record batch with the given DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda rows: pa.RecordBatch.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per slice of ``data`` between consecutive element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
