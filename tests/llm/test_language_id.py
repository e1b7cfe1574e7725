import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from shelfcast.llm import production, queries
from shelfcast.llm.language_id import (
    LanguageSettings,
    fit_filters,
    identify_languages,
    filter_by_language,
)
from tests.llm.samples import SYLLABLES, to_multiset, create_documents_df, generate_text


@pytest.fixture(scope="module")
def filters(documents):
    return fit_filters(documents)


def generate_random_text(alphabet, seed=0, size=3000):
    """Generate random text from the given alphabet plus spaces."""
    return "".join(random.Random(seed).choices(alphabet + " ", k=size))


def test_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    labels = queries.read_documents(spark, sample_dir).select("doc_id", "lang")
    held_out = (
        queries.document_languages(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.97
    )


def test_every_edge_case_row_gets_a_valid_prediction(spark, corpus_dir, rows):
    actual = queries.document_languages(spark, corpus_dir).collect()
    expected_split = [
        (row[0], row[0] is not None and zlib.crc32(str(row[0]).encode()) % 4 == 2)
        for row in rows
    ]
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        expected_split
    ) and all(0 <= row.score <= 1 for row in actual)
    undetermined = [
        (row.doc_id, row.score) for row in actual if row.lang_pred not in SYLLABLES
    ]
    assert to_multiset(undetermined) == to_multiset(
        (doc_id, 0) for doc_id in (45, 46, 47, 49, None)
    )
    assert {(row[0], row[2]) for row in rows[:36]} <= {
        (row.doc_id, row.lang_pred) for row in actual
    }


def reference_ngrams(text):
    normalized = (
        "    "
        + "".join(
            character.lower()[0] if character.isalpha() else " " for character in text
        )
        + "    "
    )
    ngrams = (
        normalized[start : start + order]
        for order in (1, 3, 5)
        for start in range(len(normalized) - order + 1)
    )
    return [ngram for ngram in ngrams if ngram.strip()]


def test_filter_hit_rates_match_exact_ngram_sets(filters, rows):
    texts_by_lang = {
        lang: {row[1] for row in rows if row[2] == lang} - {None}
        for lang in filters.languages
    }
    lang_counts = [
        Counter(ngram for text in texts for ngram in reference_ngrams(text))
        for texts in texts_by_lang.values()
    ]
    lang_freqs = [
        {ngram: n / total for ngram, n in counts.items()}
        for counts, total in zip(lang_counts, map(Counter.total, lang_counts))
    ]
    profiles = [
        {
            g
            for g, freq in freqs.items()
            if freq >= max(other.get(g, 0) for other in lang_freqs) / 4
        }
        for freqs in lang_freqs
    ]
    unseen_texts = [generate_text(700, 40, lang) for lang in SYLLABLES] + [
        f"{generate_text(701, 30)} {generate_text(702, 20, 'ße')}",
        "Kato, ach!",
    ]
    expected = [
        [
            np.mean([ngram in profile for ngram in reference_ngrams(text)])
            for profile in profiles
        ]
        for text in unseen_texts
    ]
    batch = pa.array([text.encode() for text in unseen_texts])
    np.testing.assert_allclose(filters.shares(batch), expected, atol=0.003)
    expected_langs = [filters.languages[index] for index in np.argmax(expected, axis=1)]
    assert filters.predict(batch).field("lang_pred").to_pylist() == expected_langs


def test_ties_resolve_to_first_language_in_sort_order(spark):
    documents = create_documents_df(
        spark,
        [(1, "the same words", "zu"), (2, "the same words", "af"), (3, "иное", "ab")],
    )
    actual = identify_languages(documents, fit_filters(documents))
    assert to_multiset(actual, "doc_id", "lang_pred") == to_multiset(
        [(1, "af"), (2, "af"), (3, "ab")]
    )


def test_prediction_uses_full_text_and_is_independent_of_batching(filters):
    long_text = (
        generate_text(1, 500, "ße") + " " + generate_text(2, 60_000, "жа").upper()
    )
    predictions = filters.predict(
        pa.array([b"kato", long_text.encode(), b"", b"ach"])
    ).to_pylist()
    assert [prediction["lang_pred"] for prediction in predictions] == [
        "ka",
        "жа",
        "und",
        "ße",
    ]
    assert predictions[1] == filters.predict(pa.array([long_text.encode()]))[0].as_py()


def test_hit_rates_correct_for_false_positives_in_saturated_filters(documents):
    saturated_filters = fit_filters(
        documents, LanguageSettings(orders=(5,), address_bits=10)
    )
    hit_rates = saturated_filters.shares(
        pa.array(
            [
                generate_random_text("αβγδεζηθικλμ", size=30_000).encode(),
                generate_text(500, 300).encode(),
            ]
        )
    )
    assert saturated_filters.false_rates.min() > 0.3
    assert (
        np.abs(hit_rates[0]).max() < 0.15
        and hit_rates[1, saturated_filters.languages.index("ka")] > 0.9
    )


def test_fits_more_than_eight_languages_from_bounded_sample(spark):
    alphabets = {
        f"l{n:02}": "".join(chr(0x4E00 + 5 * n + k) for k in range(5))
        for n in range(11)
    }
    rows = [
        (n, generate_random_text(alphabet, n, 300), lang)
        for lang, alphabet in alphabets.items()
        for n in range(30)
    ]
    fitted_filters = fit_filters(
        create_documents_df(spark, rows), LanguageSettings(documents_per_language=8)
    )
    predictions = fitted_filters.predict(
        pa.array(
            [
                generate_random_text(alphabet, 99).encode()
                for alphabet in alphabets.values()
            ]
        )
    )
    assert predictions.field("lang_pred").to_pylist() == list(alphabets)


def test_filters_out_unknown_and_excluded_languages(spark, filters):
    texts = [
        generate_text(600, 80),
        generate_text(601, 80, "ße"),
        generate_random_text("bdjlqwxz"),
        "1 2 3",
        None,
    ]
    documents = create_documents_df(spark, enumerate(texts))
    assert to_multiset(
        filter_by_language(documents, filters, production.MIN_LANGUAGE_SCORE), "doc_id"
    ) == to_multiset([(0,), (1,)])
    assert to_multiset(
        filter_by_language(documents, filters, production.MIN_LANGUAGE_SCORE, ["ße"]),
        "doc_id",
    ) == to_multiset([(1,)])


def test_predicts_undetermined_without_training_labels(spark):
    documents = create_documents_df(spark, [(1, "some words")])
    assert identify_languages(documents, fit_filters(documents)).collect() == [
        (1, "und", 0.0)
    ]
