"""Rule-based quality filtering as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order only affects cost. Each rule is profiled on a sample, and rules
run in descending order of rejections per second (Hellerstein and Stonebraker, 1993). The rules themselves follow
Rae et al., "Scaling Language Models" (2021), excluding the English-specific ones.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnull, rand

from shelfcast.llm import corpus
from shelfcast.llm.batches import iter_text_chunks

SAMPLE_ROWS = 2000

_BYTES_AT_ONCE = 1 << 20
_LINE_FEED = re.compile(b"\n")
_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_ASCII_NON_LETTERS = bytes(
    code for code in range(128) if not chr(code).isalpha() and code not in _WHITE_SPACE
)
# Translation table that maps whitespace to a space and every other byte to "x".
_WORD_MASK_TABLE = bytes(
    ord(" " if code in _WHITE_SPACE else "x") for code in range(256)
)
# Three word codes can be packed into one 64-bit integer if there are fewer distinct words than this.
_MOST_PACKED_WORDS = 1 << 21


class Signals(dict):
    """Quality signals for one text, keyed by the names in :data:`SIGNALS`. Each is computed lazily and cached."""

    def __missing__(self, name: str) -> Any:
        self[name] = SIGNALS[name](self)
        return self[name]


def _count_characters(characters: bytes, text: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _count_words(text: bytes, ignored_chars: bytes = b"") -> int:
    word_mask = text.translate(_WORD_MASK_TABLE, ignored_chars)
    return word_mask.count(b" x") + word_mask.startswith(b"x")


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of a text. Uses a few bytes per word regardless of text length."""

    codes: np.ndarray
    distinct: pa.StringArray
    counts: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> EncodedWords:
        texts = pa.array(filter(None, [text.strip()]), pa.binary()).view(pa.string())
        encoded = pc.ascii_split_whitespace(texts).values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        return cls(codes, encoded.dictionary, np.bincount(codes))

    def count_where(self, predicate: Callable[[pa.Array], pa.BooleanArray]) -> int:
        return self.counts @ predicate(self.distinct).to_numpy(zero_copy_only=False)


def _count_lines(text: bytes) -> tuple[int, int]:
    """Return the total and distinct counts of non-blank lines."""
    n_lines, distinct = 0, []
    for chunk in iter_text_chunks(text, _LINE_FEED, _BYTES_AT_ONCE):
        lines = list(filter(bytes.strip, chunk.split(b"\n")))
        n_lines += len(lines)
        distinct.append(pa.array(list(set(lines)), pa.binary()))
    return n_lines, (
        len(pa.chunked_array(distinct).unique())
        if len(distinct) > 1
        else sum(map(len, distinct))
    )


def _count_repeated_words(words: EncodedWords) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    codes = words.codes
    n_distinct = len(words.distinct)
    trigrams = codes[:-2] * np.int64(n_distinct)
    trigrams += codes[1:-1]
    if n_distinct >= _MOST_PACKED_WORDS:
        trigrams = np.sort(trigrams).searchsorted(trigrams)
    trigrams *= n_distinct
    trigrams += codes[2:]
    starts = trigrams.argsort().astype(np.int32)
    trigrams.sort()
    is_duplicate = trigrams[1:] == trigrams[:-1]
    covered = np.zeros(len(codes), bool)
    covered[starts[1:][is_duplicate]] = covered[starts[:-1][is_duplicate]] = True
    for _ in range(2):
        covered[1:] |= covered[:-1].copy()
    return np.count_nonzero(covered)


# Words are delimited by ASCII whitespace. Lines are delimited by line feeds, and blank lines are ignored.
SIGNALS: dict[str, Callable[[Signals], Any]] = {
    "words": lambda s: EncodedWords.of(s["text"]),
    "line_counts": lambda s: _count_lines(s["text"]),
    "n_words": lambda s: _count_words(s["text"]),
    "word_chars": lambda s: len(s["text"].decode(errors="replace"))
    - _count_characters(_WHITE_SPACE, s["text"]),
    "n_symbols": lambda s: _count_characters(_SYMBOLS, s["text"]),
    "n_lines": lambda s: s["line_counts"][0],
    "n_dup_lines": lambda s: s["n_lines"] - s["line_counts"][1],
    "n_repeat_words": lambda s: _count_repeated_words(s["words"]),
    # Every non-ASCII character counts as a letter.
    "n_lettered_words": lambda s: _count_words(s["text"], _ASCII_NON_LETTERS),
    "n_capital_words": lambda s: s["words"].count_where(pc.ascii_is_upper),
    "n_top_word": lambda s: s["words"].counts.max(initial=0),
}


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Signals], bool]


MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

RULES = (
    Rule("too_short", lambda s: s["n_words"] < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda s: 100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"],
    ),
    Rule("repeated_lines", lambda s: 100 * s["n_dup_lines"] > 40 * s["n_lines"]),
    Rule("one_word_dominates", lambda s: 100 * s["n_top_word"] > 30 * s["n_words"]),
    Rule(
        "odd_word_length",
        lambda s: not 3 * s["n_words"] <= s["word_chars"] <= 12 * s["n_words"],
    ),
    Rule("symbols", lambda s: 100 * s["n_symbols"] > 10 * s["n_words"]),
    Rule("few_letters", lambda s: 100 * s["n_lettered_words"] < 70 * s["n_words"]),
    Rule("capitals", lambda s: 100 * s["n_capital_words"] > 50 * s["n_words"]),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, the counts named in ``report``, a ``kept`` flag and the ``rejected_by`` rule.

    Each row is evaluated independently on its full text; a very long text uses a small multiple of its size in memory.
    A null or empty text has no words and all its counts are 0. If several rules fail, ``rejected_by`` depends on the
    profiled rule order, but ``kept`` never does.
    """
    cascade = plan_cascade(documents, rules, report, sample_rows)

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((len(report), len(batch)), np.int64)
            reasons = []
            for row, text in enumerate(batch["text"]):
                signals = Signals(text=text.as_py())
                counts[:, row] = [signals[name] for name in report]
                reasons.append(first_rejection(cascade, signals))
            reason_column = {"rejected_by": pa.array(reasons, pa.string())}
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **dict(zip(report, counts)),
                    **reason_column,
                }
            )

    schema = ", ".join(
        ["doc_id long", *(f"{name} long" for name in report), "rejected_by string"]
    )
    evaluated = documents.select(corpus.doc_id(), corpus.text_bytes()).mapInArrow(
        evaluate_batches, schema
    )
    return evaluated.withColumn("kept", isnull("rejected_by"))


def filter_by_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` keeps, with all their columns and without a shuffle."""
    cascade = plan_cascade(documents, rules, (), sample_rows)

    def passes_rules(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                not first_rejection(cascade, Signals(text=text.as_py()))
                for text in texts
            ],
            pa.bool_(),
        )

    return documents.where(arrow_udf(passes_rules, "boolean")(corpus.text_bytes()))


def first_rejection(cascade: Sequence[Rule], signals: Signals) -> str | None:
    return next((rule.name for rule in cascade if rule.rejects(signals)), None)


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule],
    precomputed: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Order rules by cost and selectivity, profiled on up to ``sample_rows`` random documents.

    A rule's cost excludes the ``precomputed`` signals and their dependencies, which are computed anyway.
    """

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seconds = np.zeros((len(batch), len(rules)))
            rejected = np.zeros((len(batch), len(rules)), bool)
            for row, text in enumerate(batch["text"]):
                cached_signals = Signals(text=text.as_py())
                cached_signals.update(
                    {name: cached_signals[name] for name in precomputed}
                )
                for column, rule in enumerate(rules):
                    signals = Signals(cached_signals)
                    start_time = time.perf_counter()
                    rejected[row, column] = rule.rejects(signals)
                    seconds[row, column] = time.perf_counter() - start_time
            yield pa.record_batch(
                {"seconds": list(seconds), "rejected": list(rejected)}
            )

    texts = documents.select(corpus.text_bytes()).sample(
        min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    )
    profiles = texts.mapInArrow(
        profile_rules, "seconds array<double>, rejected array<boolean>"
    )
    sample = profiles.orderBy(rand(0)).limit(sample_rows).collect()
    seconds = np.array([row.seconds for row in sample], float).reshape(
        len(sample), len(rules)
    )
    rejected = np.array([row.rejected for row in sample], bool).reshape(seconds.shape)
    return [rules[column] for column in order_by_rejection_per_cost(seconds, rejected)]


def order_by_rejection_per_cost(seconds: np.ndarray, rejected: np.ndarray) -> list[int]:
    """Return rule indices in execution order, given profiling results with a row per document and a column per rule.

    Each step greedily picks the rule with the most rejections per second on the documents that passed the earlier
    rules, so redundant rejections do not count. Rules that reject no further documents are ordered cheapest first.
    """
    order = []
    remaining = list(range(seconds.shape[1]))
    passing = np.ones(len(seconds), bool)
    while remaining:
        cost = np.maximum(seconds[passing].sum(axis=0), np.finfo(float).eps)
        rejections_per_second = rejected[passing].sum(axis=0) / cost
        best = remaining.pop(
            np.lexsort([cost[remaining], -rejections_per_second[remaining]])[0]
        )
        order.append(best)
        passing &= ~rejected[:, best]
    return order
