"""Blocked Bloom filters (Putze, Sanders and Singler, 2007) for words, sharded by word length.

A word sets one bit in each of the eight 64-bit lanes of one block, so a probe touches a single cache line. Longer
words have more possible edits, each a potential false positive, so their shards get more bits per word.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from shelfcast.llm.batches import mix64, lengths_to_offsets

N_LANES = 8
BLOCK_BYTES = 8 * N_LANES
# All words of at least this length share the last shard.
LAST_SHARD = 64

# Each word is allocated this many bits, plus one per letter.
_BASE_BITS = 8


class Shards(NamedTuple):
    """Global block offsets of the shards: the shard for word length ``n`` spans ``starts[n]`` to ``starts[n + 1]``."""

    starts: np.ndarray

    @classmethod
    def sized_for(cls, word_counts: Mapping[int, int]) -> Shards:
        """Size each shard for its word count. An empty shard still gets one block."""
        bits = np.array(
            [
                word_counts.get(shard, 0) * (_BASE_BITS + shard)
                for shard in range(LAST_SHARD + 1)
            ]
        )
        return cls(lengths_to_offsets(bits // (8 * BLOCK_BYTES) + 1))

    @property
    def n_blocks(self) -> int:
        return int(self.starts[-1])

    def holding(self, blocks: range) -> tuple[int, int]:
        """Return the first and last shards that overlap the given block range."""
        first, last = (
            np.searchsorted(self.starts, [blocks[0], blocks[-1]], side="right") - 1
        )
        return int(first), int(last)

    def blocks_of(self, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        shards = np.minimum(lengths, LAST_SHARD)
        sizes = np.diff(self.starts).astype(np.uint64)
        return self.starts[shards] + ((mix64(hashes) >> 32) * sizes[shards] >> 32).view(
            np.int64
        )


def lane_masks(hashes: np.ndarray, lane: int) -> np.ndarray:
    """Return the single-bit mask that each word sets in the given lane of its block."""
    return (np.uint64(1) << (hashes >> 6 * lane & 63)).view(np.int64)


def probe_filter(
    lanes: np.ndarray, blocks: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the indices of the probes whose bits are all set in ``lanes``, which has one row per block.

    Probes with an out-of-range block index never match.
    """
    candidates = np.flatnonzero((blocks >= 0) & (blocks < len(lanes)))
    for lane in range(N_LANES):
        candidates = candidates[
            lanes[blocks[candidates], lane] & lane_masks(hashes[candidates], lane) != 0
        ]
    return candidates
