"""Sample the suffixes of a text using minimizers, so that identical windows select the same anchor.

A window is a substring of ``length`` bytes within one text. Its anchor is its minimizer (Roberts et al., 2004): among
the positions where a full key fits inside the window, the first whose next eight bytes have the smallest hash. The
anchor depends only on the window's bytes. Adjacent windows usually share an anchor, and together form a segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.llm.batches import to_binary_array, mix64

MIN_WINDOW_LENGTH = 8

_WINDOWS_AT_ONCE = 1 << 17
_WINDOW_BYTES_PER_BATCH = 32 << 20
# 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Each segment's text index and its start, anchor and stop byte offsets in the concatenated texts."""

    texts: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    stops: np.ndarray

    def where(self, mask: np.ndarray) -> Segments:
        return Segments(*(column[mask] for column in self))

    def united(self) -> Segments:
        """Merge overlapping or adjacent segments within each text, keeping the first segment's anchor."""
        is_boundary = np.ones(len(self.starts) + 1, bool)
        is_boundary[1:-1] = (self.texts[1:] != self.texts[:-1]) | (
            self.starts[1:] > self.stops[:-1]
        )
        return self.where(is_boundary[:-1])._replace(stops=self.stops[is_boundary[1:]])


def key_length(length: int) -> int:
    """Return the size of the key shared by an anchor's windows: about a third of a window, in multiples of 8 bytes."""
    return 8 * max(1, length // 24)


def iter_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[Segments]:
    """Yield bounded batches of segments that together cover every window of the texts exactly once."""
    n_candidates = length - key_length(length) + 1
    batch_size = min(_WINDOWS_AT_ONCE, 1 + _WINDOW_BYTES_PER_BATCH // length)
    for batch_start in range(0, len(data) - length + 1, batch_size):
        n_windows = min(batch_size, len(data) - length + 1 - batch_start)
        words = _uint64_view(data)[
            batch_start : batch_start + n_windows + n_candidates - 1
        ]
        ranks = words * _HASH_MULTIPLIER >> 32 << 32 | np.arange(
            len(words), dtype=np.uint64
        )
        minimizers = _sliding_minimum(ranks, n_candidates).astype(np.uint32)

        # Also split segments where windows start to cross a text boundary, and at the start of each text.
        breaks = np.concatenate([offsets - length + 1, offsets]) - batch_start
        is_break = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
        is_break[breaks[(breaks > 0) & (breaks < n_windows)]] = True
        bounds = np.flatnonzero(is_break)
        starts = bounds[:-1] + batch_start
        stops = bounds[1:] + batch_start + length - 1
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = stops <= offsets[text_indices + 1]
        anchors = minimizers[bounds[:-1]].astype(np.int64) + batch_start
        yield Segments(text_indices, starts, anchors, stops).where(in_bounds)


def deduplicate_segments(
    data: np.ndarray, segments: Segments, length: int
) -> tuple[Segments, Segments]:
    """Deduplicate segments by content, returning the first occurrences and the merged ranges of all repeated segments.

    A run of one character or a short pattern produces a segment at nearly every byte, but few distinct ones.
    """
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    sizes = (
        (segments.stops - segments.starts).astype("<u4").view(np.uint8).reshape(-1, 4)
    )
    # A segment is shorter than two windows, so its first window, last window and size uniquely identify its content.
    records = np.hstack(
        [windows[segments.starts], windows[segments.stops - length], sizes]
    )
    dedup_keys = to_binary_array(
        records.ravel(), np.arange(len(records) + 1) * records.shape[1]
    )
    codes = dedup_keys.dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return (
        segments.where(is_first),
        segments.where(np.bincount(codes)[codes] > 1).united(),
    )


def key_hashes(data: np.ndarray, anchors: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the key at each anchor."""
    hashes = np.zeros(len(anchors), np.uint64)
    for offset in range(0, key_length(length), 8):
        hashes = mix64(hashes + _uint64_view(data)[anchors + offset] + _HASH_MULTIPLIER)
    return hashes.view(np.int64)


def _uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a uint64 view in which element ``i`` is the eight bytes starting at offset ``i``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
