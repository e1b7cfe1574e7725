import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from shelfcast.llm import queries
from shelfcast.llm.backoff_automaton import BackoffAutomaton, Ngrams
from shelfcast.llm.butterfly import FAN_OUT
from shelfcast.llm.language_model import (
    NgramSettings,
    compare_strengths,
    score_documents,
)
from tests.llm.samples import ascii_lower, create_documents_df, split_words

END_TOKEN = 0


class ReferenceNgramModel:
    """Reference model that applies the smoothing formula recursively over a full table of n-gram counts."""

    def __init__(self, training_texts, order, strength):
        self.order, self.strength = order, strength
        self.counts = Counter(
            ngram[start:]
            for words in training_texts
            for ngram in self.ngrams(words)
            for start in range(len(ngram))
        )
        self.followed = Counter()
        for ngram, count in self.counts.items():
            self.followed[ngram[:-1]] += count
        self.word_total = (
            self.followed[()] + sum(len(ngram) == 1 for ngram in self.counts) + 1
        )

    def ngrams(self, words):
        tokens = (END_TOKEN, *words, END_TOKEN)
        return [
            tokens[max(0, stop - self.order) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / self.word_total
        smoothed_count = self.counts[ngram] + self.strength * self.probability(
            ngram[1:]
        )
        return smoothed_count / (self.followed[ngram[:-1]] + self.strength)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.booleans(), st.lists(st.integers(1, 4), max_size=90)), min_size=1
    ),
    st.integers(1, 4),
)
def test_automaton_traversal_matches_smoothed_probabilities(texts, order):
    model = ReferenceNgramModel(
        [words for is_training, words in texts if is_training], order, strength=1.5
    )
    tokens = np.array([token for _, words in texts for token in (*words, END_TOKEN)])
    ngrams = Ngrams(
        tokens,
        np.array(
            [is_training for is_training, words in texts for _ in (*words, END_TOKEN)]
        ),
        order,
    )
    log_probs = BackoffAutomaton(
        ngrams, ngrams.counts, model.word_total, model.strength
    ).traverse(tokens)
    assert 10**log_probs == pytest.approx(
        [model.probability(g) for _, words in texts for g in model.ngrams(words)]
    )


@pytest.mark.parametrize(
    "history", [(END_TOKEN,), (END_TOKEN, 1), (1, 2), (2, 1), (3, 3), (9, 1), (9, 9)]
)
def test_probabilities_sum_to_one_over_vocabulary_and_unknown_token(history):
    model = ReferenceNgramModel([(1, 2, 3), (1, 2, 1), (), (3,)], order=3, strength=2)
    assert sum(
        model.probability((*history, word)) for word in (END_TOKEN, 1, 2, 3, 9)
    ) == pytest.approx(1)


def expected_scores(rows, ngram_settings):
    held_out_mask = [
        row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 2 for row in rows
    ]
    texts = [split_words(ascii_lower(row[1])) for row in rows]
    training_texts = [
        words for words, is_held_out in zip(texts, held_out_mask) if not is_held_out
    ]
    model = ReferenceNgramModel(
        training_texts, ngram_settings.order, ngram_settings.strength
    )
    for row, is_held_out, words in zip(rows, held_out_mask, texts):
        ngrams = model.ngrams(words)
        n_known = sum(model.counts[ngram[-1:]] > 0 for ngram in ngrams)
        scores = [
            sum(math.log10(model.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        ]
        yield row[0], is_held_out, len(ngrams), n_known, model.followed[()], *scores


def assert_same_scores(actual, expected):
    def sort_key(row):
        return str(row[0]), row[2], row[5]

    for row, expected_row in zip(
        sorted(actual.collect(), key=sort_key),
        sorted(expected, key=sort_key),
        strict=True,
    ):
        assert row[:5] == expected_row[:5] and row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


def test_edge_case_scores_match_reference_model(spark, corpus_dir, rows):
    assert_same_scores(
        queries.language_model_scores(spark, corpus_dir),
        expected_scores(rows, NgramSettings()),
    )


@pytest.mark.parametrize(
    ("order", "fan_out", "bits"),
    [(1, FAN_OUT, 56), (4, FAN_OUT, 56), (3, 3, 56), (2, 6, 128)],
)
def test_scores_match_reference_model_with_small_blocks(
    documents, rows, order, fan_out, bits
):
    ngram_settings = NgramSettings(
        order=order, strength=3, phrase_bits=bits, block_bytes=3000, fan_out=fan_out
    )
    actual = score_documents(
        documents, crc32(col("doc_id").cast("string")) % 7 == 2, ngram_settings
    )
    assert_same_scores(actual, expected_scores(rows, ngram_settings))


def test_compare_strengths_returns_held_out_score_per_token(documents, rows):
    actual = dict(
        compare_strengths(
            documents, crc32(col("doc_id").cast("string")) % 7 == 2, [2, 500]
        ).collect()
    )
    for strength in (2, 500):
        held_out = [
            row
            for row in expected_scores(rows, NgramSettings(strength=strength))
            if row[1]
        ]
        assert actual[strength] == pytest.approx(
            sum(row[-1] for row in held_out) / sum(row[2] for row in held_out)
        )


def test_all_tokens_are_unknown_without_training_data(spark):
    actual = score_documents(
        create_documents_df(spark, [(1, "a b")]), held_out=True
    ).collect()
    assert actual == [(1, True, 3, 0, 0, 0.0, 0.0)]


def test_ngram_model_outperforms_unigram_baseline_on_held_out_text(spark, sample_dir):
    held_out = queries.language_model_scores(spark, sample_dir).where("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
