import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import quality, queries
from shelfcast.llm.quality import Rule, Signals
from tests.llm.samples import (
    to_multiset,
    create_documents_df,
    generate_text,
    split_words,
)

CLEAN_TEXT = generate_text(1, 120)
WORDS = split_words(CLEAN_TEXT)

# Each text is constructed to fail only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS[:40] * 2),
    "repeated_lines": " ".join(WORDS) + "\nmenu" * 3,
    "one_word_dominates": " deal ".join(WORDS),
    "odd_word_length": " ".join(word * 5 for word in WORDS),
    "symbols": "## ".join(WORDS),
    "few_letters": " ".join(f"{word} {1000 + n}" for n, word in enumerate(WORDS)),
    "capitals": CLEAN_TEXT.upper(),
}


def reference_counts(text):
    """Compute all quality signal counts in plain Python from the text's words and lines."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(
            character in "#*$%&|<>" for word in words for character in word
        ),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_lettered_words": sum(
            any(c.isalpha() or not c.isascii() for c in word) for word in words
        ),
        "n_capital_words": sum(word.encode().isupper() for word in words),
        "n_top_word": max(Counter(words).values(), default=0),
    }


@settings(deadline=None, max_examples=400)
@given(st.text(" \n\t\x0b\x1f\xa0aB#7é", max_size=60), st.sampled_from([1, 1 << 21]))
def test_vectorized_counts_match_reference(text, limit):
    signals = Signals(text=text.encode())
    expected = reference_counts(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "_MOST_PACKED_WORDS", limit)
        patch.setattr(quality, "_BYTES_AT_ONCE", limit)
        assert {name: signals[name] for name in expected} == expected


def test_quality_verdicts_match_reference_on_edge_cases(spark, corpus_dir, rows):
    expected = []
    for doc_id, text, *_ in rows:
        counts = reference_counts(text)
        base_failed = (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        passes_all_rules = not base_failed and not any(
            rule.rejects(counts) for rule in quality.RULES
        )
        expected.append(
            (doc_id, *list(counts.values())[:5], base_failed, passes_all_rules)
        )
    assert to_multiset(queries.quality_verdicts(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_peak_memory_stays_below_four_times_text_size():
    signals = Signals(text=generate_text(2, 500_000).encode())
    tracemalloc.start()
    assert all(signals[name] is not None for name in quality.SIGNALS)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4 * len(signals["text"])


def test_signals_match_hand_computed_values():
    signals = Signals(text="a b c é\n \n#a b c|\na b c é\n \n12\xa03 OK".encode())
    names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
        "n_top_word",
    ]
    assert [signals[name] for name in names] == [13, 19, 2, 4, 1, 8, 3]
    assert Signals(text=b"x x x x y")["n_repeat_words"] == 4


@pytest.mark.parametrize(
    ("name", "text"),
    [*LOW_QUALITY_TEXTS.items(), (None, CLEAN_TEXT)],
    ids=[*LOW_QUALITY_TEXTS, "clean"],
)
def test_each_rule_rejects_only_its_target_text_and_accepts_clean_text(name, text):
    signals = Signals(text=text.encode())
    assert [rule.name for rule in quality.RULES if rule.rejects(signals)] == [
        name
    ] * bool(name)


def test_rule_evaluation_short_circuits_on_first_rejection():
    signals = Signals(text=b"too few words")
    assert quality.first_rejection(quality.RULES, signals) == "too_short"
    assert set(signals) == {"text", "n_words"}


def test_rule_ordering_ignores_rows_rejected_by_earlier_rules():
    rejected = np.array([[1, 1, 0, 0], [1, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 0]], bool)
    seconds = np.tile([2.0, 1.0, 9.0, 0.5], (4, 1))
    assert quality.order_by_rejection_per_cost(seconds, rejected) == [1, 2, 3, 0]


def test_plan_cascade_puts_cheap_selective_rule_first(spark):
    rules = [
        Rule("slow", lambda s: time.sleep(0.01) or s["n_words"] < 30),
        Rule("idle", lambda s: False),
        Rule("quick", lambda s: s["n_words"] < 20),
    ]
    documents = create_documents_df(
        spark, [(n, generate_text(n, n)) for n in range(40)]
    )
    assert [rule.name for rule in quality.plan_cascade(documents, rules)] == [
        "quick",
        "slow",
        "idle",
    ]


def test_filter_keeps_rows_passing_all_rules_and_preserves_columns(documents, rows):
    expected = [
        row
        for row in rows
        if not any(
            r.rejects(Signals(text=(row[1] or "").encode())) for r in quality.RULES
        )
    ]
    filtered_df = quality.filter_by_quality(documents, sample_rows=10)
    assert filtered_df.columns == documents.columns and to_multiset(
        filtered_df, "doc_id", "text", "lang", "source"
    ) == to_multiset(expected)
