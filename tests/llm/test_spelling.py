"""Tests for spelling variant grouping. All misspelled words are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.cluster import materialize, create_small_df
from shelfcast.llm import queries, spelling
from shelfcast.llm.edits import WordBatch
from tests.llm.samples import (
    ascii_lower,
    to_multiset,
    create_documents_df,
    add_conflicting_columns,
)

SCHEMA = "word string, n long"


def is_one_edit_apart(first, second):
    if len(first) == len(second):
        return sum(a != b for a, b in zip(first, second)) == 1
    shorter, longer = sorted((first, second), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def reference_groups(counts, ratio=5):
    """Yield the expected variant group row for each word by comparing all word pairs."""
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= ratio * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbours[word]), counts.get(
            corrections.get(word)
        )


@given(st.lists(st.text("abé🙂", max_size=6), min_size=1, max_size=5))
def test_each_edit_is_generated_once_with_hash_of_edited_word(words):
    batch, actual = WordBatch(words), []
    for edits in [batch.deletions(), *batch.replacements("abé🙂")]:
        edit_locations = list(
            zip(batch.owner[edits.positions], batch.place[edits.positions])
        )
        edited_words = [
            words[word_index][:pos] + edits.letter + words[word_index][pos + 1 :]
            for word_index, pos in edit_locations
        ]
        assert np.array_equal(WordBatch(edited_words).hashes, edits.hashes)
        assert list(map(len, edited_words)) == list(edits.lengths)
        actual += [
            (word_index, edited_word)
            for (word_index, _), edited_word in zip(edit_locations, edited_words)
        ]
    expected = {
        (word_index, word[:pos] + new_char + word[pos + 1 :])
        for word_index, word in enumerate(words)
        for pos, old_char in enumerate(word)
        for new_char in ["", *(letter for letter in "abé🙂" if letter > old_char)]
    }
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    "filter_bytes", [spelling.FILTER_BYTES, 1500], ids=["one pass", "several passes"]
)
def test_group_variants_matches_brute_force_on_dense_vocabulary(spark, filter_bytes):
    rng = random.Random(0)
    words = {"".join(rng.choices("abÉ🙂", k=rng.randint(0, 7))) for _ in range(1500)}
    long_word = "".join(rng.choices("abcdefgh", k=5000))
    counts = {word: 5 ** rng.randint(0, 4) for word in sorted(words)}
    counts |= {"z" * length: 5 ** (length - 58) for length in range(58, 70)} | {
        long_word: 9,
        long_word[:77] + long_word[78:]: 1,
    }
    result_df = spelling.group_variants(
        create_small_df(spark, counts.items(), SCHEMA), 5, filter_bytes
    )
    assert to_multiset(result_df) == to_multiset(reference_groups(counts))


def test_group_variants_matches_hand_computed_groups(spark):
    valid_rows = [
        ("color", 20),
        ("color", 30),
        ("colour", 10),
        ("colours", 2),
        ("dolor", 50),
        ("olor", 10),
        ("cloor", 1),
    ]
    invalid_rows = [(None, 9), ("colo", None), ("colon", 0)]
    result_df = spelling.group_variants(
        add_conflicting_columns(
            create_small_df(spark, valid_rows + invalid_rows, SCHEMA)
        ),
        5,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("cloor", None, "cloor", 1, 0, None),
        ("color", None, "color", 50, 3, None),
        ("colour", "color", "color", 10, 2, 50),
        ("colours", "colour", "color", 2, 1, 10),
        ("dolor", None, "dolor", 50, 2, None),
        ("olor", "color", "color", 10, 2, 50),
    ]


def test_filters_prune_most_edits_and_join_removes_false_positives(spark):
    rng = random.Random(1)
    words = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(5000)
    }
    words_df = materialize(
        create_small_df(spark, [(word, 1) for word in words], SCHEMA)
    )
    # Each word generates about 135 edits.
    assert (
        0 < spelling.find_candidate_edits(words_df).count() < 0.002 * 135 * len(words)
    )
    assert spelling.find_near_pairs(words_df).isEmpty()


def test_word_occurrences_extracts_latin_words_and_lowercases_only_ascii(spark):
    documents = create_documents_df(
        spark, [(1, "ÉCOLE d'Été, a×b x2Ā ÿ"), (2, None), (None, "Oh")]
    )
    expected = [(1, word) for word in ("École", "d", "Été", "a×b", "x", "ÿ")] + [
        (None, "oh")
    ]
    assert to_multiset(spelling.word_occurrences(documents)) == to_multiset(expected)
    assert to_multiset(spelling.word_occurrences(documents, 3), "word") == to_multiset(
        zip(["École", "Été", "a×b"])
    )


def test_spelling_groups_match_brute_force_on_edge_cases(documents, rows):
    counts = Counter(
        word for row in rows for word in re.findall("[A-Za-zÀ-ÿ]+", ascii_lower(row[1]))
    )
    frequent_counts = {
        word: n for word, n in counts.items() if len(word) >= 6 and n >= 5
    }
    assert len(frequent_counts) > 500
    assert to_multiset(
        queries.spelling_groups(spelling.word_occurrences(documents))
    ) == to_multiset(reference_groups(frequent_counts))


def test_empty_input_returns_empty_result_with_expected_schema(documents):
    result_df = queries.spelling_groups(spelling.word_occurrences(documents.limit(0)))
    expected_fields = (
        "word:string,form:string,root:string,n:bigint,n_near:bigint,form_n:bigint"
    )
    assert (
        result_df.isEmpty()
        and result_df.schema.simpleString() == f"struct<{expected_fields}>"
    )


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="circle"):
        spelling.group_variants(create_small_df(spark, [], SCHEMA), 1)
