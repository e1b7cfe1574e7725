"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from shelfcast.errors import InputError
from shelfcast.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    release_unused_memory,
)

# Token ids are represented as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Target amount of text per encoding batch.
BATCH_BYTES = 2 << 20

_MAX_VOCABULARY_BYTES = 64 << 20
# Enough for about a million words and their token ids.
_MAX_CACHE_BYTES = 32 << 20
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "tokens": pa.binary()})
_MAX_CACHE_CHUNKS = 256
_WORDS_PER_LINE = 32
_WORDS_PER_CALL = 4096
_WORDS_PER_BATCH = 1 << 20
_PUNCTUATION = b".,;:!?"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Together, these texts cover every type of word boundary that the encoder splits on.
_PROBE_TEXTS = [
    "It's one, two;  three:\n\nÉté 1234! So?! a.b,c x \n y\tz\xa0 w ́ ΟΣ. 東京\n ",
    " two one\nEnd.",
]


class Tokens(NamedTuple):
    """Flattened token ids of a batch of texts, with each token's code point span and each text's token offset."""

    ids: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


class _WordBoundaryError(Exception):
    """Raised when a token crosses a word boundary."""


class Encoder:
    """Tokenizer wrapper that produces the same ids but caches the tokens of each word.

    Like the tokenizer, it first splits each text on added tokens. Each remaining segment is split independently, and
    only where word-based tokenizers already end a token. It falls back to encoding whole texts if the added tokens
    are context-dependent, if splitting changes the ids of the probe texts, or as soon as a token is found to cross a
    word boundary.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        cache_bytes: int = _MAX_CACHE_BYTES,
        with_spans: bool = False,
    ) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._memo_bytes = cache_bytes
        self._n_fields = 3 if with_spans else 1
        added_tokens = sorted(
            tokenizer.get_added_tokens_decoder().values(),
            key=lambda token: -len(token.content.encode()),
        )
        self._added = (
            re.compile(
                b"|".join(re.escape(token.content.encode()) for token in added_tokens)
            )
            if added_tokens
            else None
        )
        self._start_afresh(
            by_word=all(
                _is_standalone_token(token, tokenizer) for token in added_tokens
            )
        )
        probe_texts = [
            *_PROBE_TEXTS,
            *(f"a\n\n{token.content}b {token.content} c" for token in added_tokens[:1]),
        ]
        expected_ids = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
            for text in probe_texts
        ]
        ids_match = expected_ids == [
            self.encode(pa.array([text]), 0)[0].tolist() for text in probe_texts
        ]
        self._start_afresh(by_word=ids_match and self.by_word)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the offsets of the texts."""
        data, offsets = flatten_bytes(texts)
        tokens, boundaries, token_counts = self._by_words(data, offsets)
        text_offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(boundaries, offsets)
        ]
        return np.insert(
            tokens[:, 0], text_offsets[1:], end_id
        ), text_offsets + np.arange(len(text_offsets))

    def encode_with_spans(self, texts: pa.Array) -> Tokens:
        """Return token ids and spans for valid UTF-8 texts. Requires an encoder created with ``with_spans=True``."""
        data, offsets = flatten_bytes(texts)
        tokens, boundaries, token_counts = self._by_words(data, offsets)
        continuation_offsets = np.flatnonzero(data >> 6 == 0b10)
        word_starts = np.repeat(
            (boundaries - np.searchsorted(continuation_offsets, boundaries))[:-1],
            token_counts,
        )
        text_offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(boundaries, offsets)
        ]
        return Tokens(
            tokens[:, 0].copy(),
            word_starts + tokens[:, 1],
            word_starts + tokens[:, 2],
            text_offsets,
        )

    def _start_afresh(self, by_word: bool) -> None:
        self.by_word, self._memo, self._room = (
            by_word,
            _CACHE_SCHEMA.empty_table(),
            self._memo_bytes,
        )

    def _by_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize by word and return one row per token, the word boundary byte offsets and per-word token counts."""
        boundaries = (
            _find_word_boundaries(data, offsets, self._added)
            if self.by_word
            else offsets
        )
        tokens, token_counts = [], []
        for start in range(0, len(boundaries), _WORDS_PER_BATCH):
            words = to_binary_array(
                data, boundaries[start : start + _WORDS_PER_BATCH + 1]
            ).dictionary_encode()
            try:
                word_tokens = self._recall(words.dictionary)
            except _WordBoundaryError:
                self._start_afresh(by_word=False)
                return self._by_words(data, offsets)
            fields, word_offsets = flatten_bytes(
                word_tokens.cast(pa.large_binary()).take(words.indices)
            )
            tokens.append(fields.view(ID_TYPE).reshape(-1, self._n_fields))
            token_counts.append(
                np.diff(word_offsets).astype(np.int32)
                // (ID_TYPE.itemsize * self._n_fields)
            )
        return np.concatenate(tokens), boundaries, np.concatenate(token_counts)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the tokens of distinct words in the cache, tokenizing any misses.

        Frequent words tend to appear early, so a full cache stops accepting entries instead of evicting.
        """
        hit_indices = pc.index_in(self._memo["word"], words)
        cached_tokens = self._memo["tokens"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        new_words = words.take(miss_indices)
        word_bytes = new_words.to_numpy(zero_copy_only=False).tolist()
        new_tokens = [
            self._ask(word_bytes[i : i + _WORDS_PER_CALL])
            for i in range(0, len(word_bytes), _WORDS_PER_CALL)
        ]
        if new_tokens and self._room > 0:
            new_entries = pa.table(
                [new_words, pa.concat_arrays(new_tokens)], _CACHE_SCHEMA
            )
            self._memo, self._room = (
                pa.concat_tables([self._memo, new_entries]),
                self._room - new_entries.nbytes,
            )
        if self._memo["word"].num_chunks > _MAX_CACHE_CHUNKS:
            self._memo = self._memo.combine_chunks()
        tokens = pa.chunked_array(
            [*cached_tokens.chunks, *new_tokens], pa.binary()
        ).combine_chunks()
        return tokens.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _ask(self, words: list[bytes]) -> pa.Array:
        """Run the tokenizer on each word. Words with leading whitespace are concatenated into lines for speed."""
        prefixes = np.array(words, "S2").view(np.uint8).reshape(-1, 2)
        is_line_start = ~_is_word_start(prefixes[:, 0], prefixes[:, 1])
        is_line_start[:: _WORDS_PER_LINE if self.by_word else 1] = True
        texts = [word.decode(errors="replace") for word in words]
        line_starts = np.flatnonzero(is_line_start).tolist()
        lines = [
            "".join(texts[start:stop])
            for start, stop in pairwise([*line_starts, len(words)])
        ]

        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch(lines, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )
        offset_pairs = chain.from_iterable(encoding.offsets for encoding in encodings)
        spans = np.fromiter(chain.from_iterable(offset_pairs), np.int64).reshape(-1, 2)
        word_indices = np.repeat(line_starts, list(map(len, encodings)))
        if self.by_word:
            word_starts = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
            spans += word_starts[word_indices, None]
            word_indices = np.maximum(
                word_indices, np.searchsorted(word_starts, spans[:, 1]) - 1
            )
            spans -= word_starts[word_indices, None]
            if (spans < 0).any():
                raise _WordBoundaryError
        fields = (
            np.column_stack([ids, spans])[:, : self._n_fields].astype(ID_TYPE).ravel()
        )
        word_offsets = (
            np.searchsorted(word_indices, np.arange(len(words) + 1)) * self._n_fields
        )
        return to_binary_array(fields, word_offsets)


class BroadcastEncoder:
    """An :class:`Encoder` for Spark tasks. The vocabulary is broadcast, so executors do not need access to the file.

    Each of ``special_tokens`` is encoded as a single token. Any that are missing from the vocabulary are assigned the
    next available ids, in order.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary_path: str,
        special_tokens: Sequence[str] = (),
    ) -> None:
        self._special_tokens = list(special_tokens)
        self._shared = spark.sparkContext.broadcast(
            {"vocabulary": _read_vocabulary(vocabulary_path)}
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        return self._encoder(with_spans=False).encode(texts, end_id)

    def encode_with_spans(self, texts: pa.Array) -> Tokens:
        return self._encoder(with_spans=True).encode_with_spans(texts)

    def _encoder(self, with_spans: bool) -> Encoder:
        # Workers reuse their copy of a broadcast value across tasks, so an encoder stored there keeps its word cache.
        worker_state = self._shared.value
        release_unused_memory()
        if with_spans not in worker_state:
            tokenizer = Tokenizer.from_str(worker_state["vocabulary"])
            tokenizer.add_special_tokens(self._special_tokens)
            worker_state[with_spans] = Encoder(tokenizer, with_spans=with_spans)
        return worker_state[with_spans]


def read_added_tokens(vocabulary_path: str) -> list[str]:
    """Return the vocabulary's added tokens, which are encoded as single tokens wherever they appear."""
    return [
        token["content"]
        for token in json.loads(_read_vocabulary(vocabulary_path)).get(
            "added_tokens", []
        )
    ]


def _read_vocabulary(vocabulary_path: str) -> str:
    path = Path(vocabulary_path)
    if path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise InputError(f"{path} is larger than {_MAX_VOCABULARY_BYTES} bytes")
    return path.read_text(encoding="utf-8")


def _is_standalone_token(token: AddedToken, tokenizer: Tokenizer) -> bool:
    """Check that an added token matches on its raw bytes alone and cannot be formed by concatenating words."""
    is_context_dependent = (
        token.lstrip
        or token.rstrip
        or token.single_word
        or (token.normalized and tokenizer.normalizer)
    )
    return not is_context_dependent and token.content.split() == [token.content]


def _is_word_start(current_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and newlines followed by a byte that cannot start a whitespace character."""
    mask = ((current_bytes == ord(" ")) | (current_bytes == ord("\n"))) & (
        next_bytes > 0x20
    )
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        mask &= next_bytes != lead_byte
    return mask


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, added_token_pattern: re.Pattern[bytes] | None
) -> np.ndarray:
    """Return the byte offsets at which to split the data into words.

    Boundaries fall around texts and added tokens, before a word's leading space or newline, and before punctuation
    that follows an ASCII letter.
    """
    previous_bytes = data[:-2]
    current_bytes = data[1:-1]
    next_bytes = data[2:]
    is_boundary = np.zeros(len(data) + 1, bool)
    interior_mask = is_boundary[1 : len(current_bytes) + 1]
    for punctuation_byte in _PUNCTUATION:
        interior_mask |= current_bytes == punctuation_byte
    interior_mask &= (previous_bytes | 0x20) - np.uint8(ord("a")) < 26
    interior_mask |= _is_word_start(current_bytes, next_bytes)

    segment_boundaries = offsets.tolist()
    for start, stop in pairwise(offsets.tolist() if added_token_pattern else ()):
        for match in added_token_pattern.finditer(data.data, start, stop):
            is_boundary[slice(*match.span())] = False
            segment_boundaries += match.span()
    # Lookahead is not valid across a segment boundary, so do not split at the preceding byte.
    is_boundary[np.array(segment_boundaries) - 1] = False
    is_boundary[segment_boundaries] = True
    return np.flatnonzero(is_boundary)
