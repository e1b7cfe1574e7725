"""N-gram index and weighted backoff automaton for a token sequence (Allauzen, Mohri and Roark, 2003).

Tokens are zero-based word ids. Every document ends with an end-of-document token, which also serves as the start
token of the next. N-grams never extend back past that token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from shelfcast.llm.batches import mix64

_ROOT = 0
_NONE = -1
_LANE_TOKENS = 128


class Ngrams:
    """Distinct n-grams up to ``order``, indexed by increasing length: 0 is the empty n-gram, ``w + 1`` is word ``w``.

    For each n-gram, ``word`` is its last word, ``history`` is the n-gram without its last word, ``suffix`` is the
    n-gram without its first word, and ``counts`` is the number of occurrences ending at a token in ``count_mask``.
    """

    def __init__(self, tokens: np.ndarray, count_mask: np.ndarray, order: int) -> None:
        self.order = order
        self.end_word = int(tokens[-1])
        self.n_words = int(tokens.max()) + 1
        is_doc_start = np.roll(tokens, 1) == self.end_word
        self._firsts = [1, self.n_words + 1]
        roots = np.full(self.n_words + 1, _ROOT, np.int32)
        ngram_ids = tokens.astype(np.int32) + 1
        word_counts = np.bincount(ngram_ids[count_mask], minlength=len(roots))
        levels = [
            (np.arange(-1, self.n_words, dtype=np.int32), roots, roots, word_counts)
        ]
        for length in range(2, order + 1):
            history = np.roll(ngram_ids, 1)
            if length > 2:
                history[is_doc_start] = _NONE
            positions = np.flatnonzero(history != _NONE)
            codes, uniques = pd.factorize(
                history[positions].astype(np.int64) * self.n_words + tokens[positions]
            )
            example_pos = np.empty(len(uniques), np.int64)
            example_pos[codes] = positions
            counts = np.bincount(codes[count_mask[positions]], minlength=len(uniques))
            levels.append(
                (
                    tokens[example_pos].astype(np.int32),
                    history[example_pos],
                    ngram_ids[example_pos],
                    counts,
                )
            )
            ngram_ids = np.full(len(tokens), _NONE, np.int32)
            ngram_ids[positions] = codes + self._firsts[-1]
            self._firsts.append(self._firsts[-1] + len(uniques))
        self.word, self.history, self.suffix, self.counts = map(
            np.concatenate, zip(*levels)
        )

    @property
    def words(self) -> slice:
        return self.of_length(1)

    def of_length(self, length: int) -> slice:
        return slice(self._firsts[length - 1], self._firsts[length])

    def phrases_by_length(self) -> Iterator[slice]:
        """Return one slice of n-gram ids for each length from 2 through ``order``."""
        return map(self.of_length, range(2, self.order + 1))

    def fingerprints(self, word_hashes: np.ndarray, phrase_bits: int) -> np.ndarray:
        """Compute a hash of each n-gram's words that is stable across token sequences.

        Each hash is a row of 64-bit integers. Hashes of multi-word n-grams are truncated to ``phrase_bits`` bits.
        """
        hashes = np.zeros((len(self.word), word_hashes.shape[1]), np.uint64)
        hashes[self.words] = word_hashes
        for level in self.phrases_by_length():
            history = hashes.take(self.history[level], axis=0)
            last_word = word_hashes.take(self.word[level], axis=0)
            hashes[level] = mix64(mix64(history) + last_word)
        hashes[self.words.stop :, -1] &= ~np.uint64((1 << -phrase_bits % 64) - 1)
        return hashes


class BackoffAutomaton:
    """A weighted automaton whose states are the histories seen in training and whose arcs are the observed n-grams.

    Unigrams use add-one smoothing, ``(c + 1) / word_total``. The counts for a history ``h`` are smoothed towards
    its suffix ``s``: ``P(w | h) = (c(hw) + strength * P(w | s)) / (c(h) + strength)``. A word with no arc follows
    the failure arc from ``h`` to ``s``, which has weight ``strength / (c(h) + strength)``.
    The root has an arc for every word, including out-of-vocabulary words.
    """

    def __init__(
        self, ngrams: Ngrams, counts: np.ndarray, word_total: int, strength: float
    ) -> None:
        probability = (counts + 1) / word_total
        is_state = (counts > 0) & (ngrams.order > 1)
        target = np.where(is_state, np.arange(len(counts), dtype=np.int32), _ROOT)
        for length, level in enumerate(ngrams.phrases_by_length(), start=2):
            suffix = ngrams.suffix[level]
            history_counts = counts[ngrams.history[level]]
            probability[level] = (counts[level] + strength * probability[suffix]) / (
                history_counts + strength
            )
            is_history = (
                is_state[level]
                & (ngrams.word[level] != ngrams.end_word)
                & (length < ngrams.order)
            )
            target[level] = np.where(is_history, target[level], target[suffix])

        is_arc = counts > 0
        is_arc[ngrams.words] = True
        self._n_words = ngrams.n_words
        self._memory = ngrams.order - 1
        self._end_word = ngrams.end_word
        self._arcs = pd.Index(
            self._arc_key(ngrams.history[is_arc], ngrams.word[is_arc])
        )
        self._arc_weight = np.log10(probability[is_arc])
        self._arc_target = target[is_arc]
        self._failure_weight = np.log10(strength / (counts + strength))
        self._failure_target = ngrams.suffix

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in one stateful left-to-right pass.

        The sequence is split into lanes that advance in lockstep. A state depends only on the last ``order - 1``
        tokens, so each lane recovers its initial state by first reading that many preceding tokens.
        """
        padded = np.pad(
            tokens,
            (self._memory, -len(tokens) % _LANE_TOKENS),
            constant_values=self._end_word,
        )
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT, np.int32)
        weights = [
            self._advance(states, padded[lane_starts + step])
            for step in range(self._memory + _LANE_TOKENS)
        ]
        return np.stack(weights[self._memory :], axis=1).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place by one word, following failure arcs as needed, and return the summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                self._arc_key(states[pending], words[pending])
            )
            has_arc = arcs != _NONE
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self._arc_weight[arcs]
            states[matched] = self._arc_target[arcs]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure_target[states[pending]]
        return weights

    def _arc_key(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_words + words
