"""Hash words and all their single-character edits without building the edited strings.

A word's hash is the sum of one pseudorandom term per (position, character) pair. An edit changes one term or shifts the
following terms by one position, so its hash can be computed from prefix sums in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shelfcast.llm.batches import mix64, lengths_to_offsets

_CODE_POINT_BITS = 21


class Edits(NamedTuple):
    """A batch of edits that each replace one code point with ``letter``, or delete it if ``letter`` is empty."""

    letter: str
    # Indices of the edited code points in the concatenated words.
    positions: np.ndarray
    # Length and hash of each edited word.
    lengths: np.ndarray
    hashes: np.ndarray


class WordBatch:
    """Concatenated words. For each code point, ``owner`` is its word's index and ``place`` its offset in that word."""

    def __init__(self, words: Sequence[str]) -> None:
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self._offsets = lengths_to_offsets(self.lengths)
        self.owner = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(self._codes)) - self._offsets[self.owner]
        self._running = _prefix_sums(_hash_terms(self.place, self._codes))
        self.hashes = np.diff(self._running[self._offsets])

    def deletions(self) -> Edits:
        """Return each word's distinct single-character deletions. Only the first of a repeated run is deleted."""
        positions = np.flatnonzero(
            (self.place == 0) | (self._codes != np.roll(self._codes, 1))
        )
        word_indices = self.owner[positions]
        shifted_sums = _prefix_sums(_hash_terms(self.place - 1, self._codes))
        prefix_hashes = (
            self._running[positions] - self._running[self._offsets[word_indices]]
        )
        suffix_hashes = (
            shifted_sums[self._offsets[word_indices + 1]] - shifted_sums[positions + 1]
        )
        return Edits(
            "", positions, self.lengths[word_indices] - 1, prefix_hashes + suffix_hashes
        )

    def replacements(self, alphabet: str) -> Iterator[Edits]:
        """For each letter in ``alphabet``, yield the edits that substitute it for a character with a lower code point."""
        positions = np.argsort(self._codes, kind="stable")
        code_points = self._codes[positions]
        word_indices = self.owner[positions]
        char_offsets = self.place[positions]
        partial_hashes = self.hashes[word_indices] - _hash_terms(
            char_offsets, code_points
        )
        lengths = self.lengths[word_indices]
        all_offsets = np.arange(self.lengths.max(initial=0))
        for letter in alphabet:
            n = np.searchsorted(code_points, ord(letter))
            new_terms = _hash_terms(all_offsets, np.uint32(ord(letter)))
            yield Edits(
                letter,
                positions[:n],
                lengths[:n],
                partial_hashes[:n] + new_terms[char_offsets[:n]],
            )


def _hash_terms(
    char_offsets: np.ndarray, code_points: np.ndarray | np.uint32
) -> np.ndarray:
    return mix64((char_offsets + 1).astype(np.uint64) << _CODE_POINT_BITS | code_points)


def _prefix_sums(terms: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), terms.cumsum()])
