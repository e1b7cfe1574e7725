import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import anchors, corpus, queries, repeats, suffix_runs
from shelfcast.llm.batches import lengths_to_offsets
from shelfcast.llm.butterfly import FAN_OUT, ButterflyNetwork
from tests.llm.samples import to_multiset, create_documents_df, generate_text

STRINGS = st.lists(st.sampled_from([b"a", b"b", b"\x00", b"abab"]), max_size=12).map(
    b"".join
)


def reference_removal_masks(texts, length):
    """Yield each text's bytes and a mask of those covered by a repeated window, computed by brute force."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = True
        yield np.frombuffer(text, np.uint8), removal_mask


def round_trip_runs(runs):
    return [
        suffix_runs.read_run(
            suffix_runs.encode_run([(string, None) for string in sorted(run)])
        )
        for run in runs
    ]


@given(st.lists(st.lists(STRINGS), max_size=9))
def test_loser_tree_merge_returns_sorted_strings_with_lcp_lengths(runs):
    sorted_strings = sorted(string for run in runs for string in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert [
        entry[:2] for entry in suffix_runs.merge_runs(round_trip_runs(runs))
    ] == list(zip(lcp_lengths, sorted_strings))


def test_merge_does_not_recompare_known_prefix_bytes(monkeypatch):
    rng = random.Random(0)
    runs = [
        [b"x" * 50 + bytes(rng.choices(b"ab", k=12)) for _ in range(40)]
        for _ in range(7)
    ]
    runs = [list(run) for run in round_trip_runs(runs)]
    matched_lengths = []
    common_prefix = suffix_runs.common_prefix

    def common_prefix_spy(first, second, known):
        matched_lengths.append(common_prefix(first, second, known) - known)
        return known + matched_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    merged = list(suffix_runs.merge_runs(list(map(iter, runs))))
    assert sum(matched_lengths) == sum(entry[0] for entry in merged) - sum(
        entry[0] for run in runs for entry in run
    )


@settings(deadline=None)
@given(
    st.lists(STRINGS.map(lambda string: string * 3), min_size=1),
    st.sampled_from([8, 13, 50]),
)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(texts, length):
    data = b"".join(texts)
    offsets = lengths_to_offsets(np.array(list(map(len, texts))))
    seen_windows, anchor_offsets = [], {}
    for segments in anchors.iter_segments(
        np.frombuffer(data, np.uint8), offsets, length
    ):
        for text_index, start, anchor, stop in zip(*segments):
            for window_start in range(start, stop - length + 1):
                seen_windows.append((text_index, window_start - offsets[text_index]))
                assert (
                    anchor_offsets.setdefault(
                        data[window_start : window_start + length],
                        anchor - window_start,
                    )
                    == anchor - window_start
                )
                assert (
                    window_start
                    <= anchor
                    <= window_start + length - anchors.key_length(length)
                )
    assert seen_windows == [
        (i, start)
        for i, text in enumerate(texts)
        for start in range(len(text) - length + 1)
    ]


def test_repeated_passages_match_brute_force_on_edge_cases(spark, corpus_dir, rows):
    expected = []
    for row, (data, removal_mask) in zip(
        rows, reference_removal_masks((row[1] for row in rows), 200)
    ):
        n_spans = sum(is_removed for is_removed, _ in groupby(removal_mask.tolist()))
        expected.append(
            (
                row[0],
                len(data),
                removal_mask.sum(),
                n_spans,
                hashlib.sha256(data[~removal_mask]).hexdigest(),
            )
        )
    assert to_multiset(queries.repeated_passages(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("length", "fan_out"), [(11, FAN_OUT), (200, FAN_OUT), (200, 6)]
)
def test_matches_near_length_threshold_are_exact_across_partitions_and_hot_keys(
    spark, length, fan_out, monkeypatch
):
    monkeypatch.setattr(repeats, "_SUFFIXES_AT_ONCE", 150)
    monkeypatch.setattr(repeats, "_MAX_SPLITTERS", 40)
    monkeypatch.setattr(anchors, "_WINDOWS_AT_ONCE", 999)
    rng = random.Random(length)

    def random_text(size):
        return "".join(rng.choices("abcdefgé", k=size))

    shared_text = random_text(length)
    texts = [
        random_text(rng.randrange(length))
        + shared_text[rng.randrange(length // 2) :]
        + random_text(9)
        for _ in range(150)
    ]
    for size in [length - 1, length, length + 1] * 12:
        passage = "".join(rng.choices("hijklmn", k=size))
        texts += [
            f"{random_text(rng.randrange(length))}{delimiter}{passage}{delimiter}{random_text(rng.randrange(40))}"
            for delimiter in "<>"
        ]
    adjacent_texts = [random_text(length), random_text(length)]
    texts += [
        "z" * length,
        "y" * (length + 1),
        *adjacent_texts,
        adjacent_texts[0][length // 2 :] + adjacent_texts[1][: length // 2],
    ]

    result_df = repeats.find_repeats(
        create_documents_df(spark, enumerate(texts)), length, 3 * length, fan_out
    )
    expected = [
        data[~removal_mask].tobytes()
        for data, removal_mask in reference_removal_masks(texts, length)
    ]
    assert to_multiset(result_df, "doc_id", "kept") == to_multiset(enumerate(expected))


def test_intermediate_merge_deduplicates_suffixes():
    partitioner = repeats._RangePartitioner(
        ButterflyNetwork(width=4, n_hops=2), 8, [], frozenset()
    )
    input_batches = [
        batch
        for n in range(50)
        for batch in repeats._parcels(
            [(b"same text", b"", (n, n, 3))], partitioner, None, 0
        )
    ]
    forwarded = repeats._merge_and_forward(
        pa.Table.from_batches(input_batches), partitioner, 1
    )
    assert [entry[1] for entry in repeats._merged(forwarded)] == [b"same text"]
    spans = forwarded.select(["id_key", "start", "stop"]).drop_null().to_pylist()
    assert to_multiset(span.values() for span in spans) == to_multiset(
        (n, 3, 12) for n in range(50)
    )


@pytest.mark.parametrize("pattern", ["=", "-=", "=" * 80 + "\n"])
def test_periodic_run_emits_fewer_suffixes_than_prose_and_is_resolved_locally(pattern):
    def get_suffix_count_and_spans(text):
        batch = pa.record_batch(
            {"id_key": [1], "text_key": [2], "text": [text.encode()[:300_000]]}
        )
        resolved_spans = []
        return len(
            list(repeats._iter_suffixes(batch, 200, resolved_spans))
        ), repeats._merge_spans(resolved_spans)

    n_suffixes, spans = get_suffix_count_and_spans(pattern * 300_000)
    assert n_suffixes < get_suffix_count_and_spans(generate_text(0, 60_000))[0] / 10
    assert sum(stop - start for *_, start, stop in spans) > 299_500


def test_find_repeats_matches_brute_force_on_periodic_runs(spark, monkeypatch):
    monkeypatch.setattr(anchors, "_WINDOWS_AT_ONCE", 700)
    runs = [
        "=" * 5000,
        "ab" * 100,
        "cd" * 101,
        "efg" * 67 + "e",
        ("-" * 80 + "\n") * 30,
        "+" * 300 + "!" + "+" * 199,
    ]
    texts = [
        f"{generate_text(n, 40)}<{run}>{generate_text(n + 50, 40)}"
        for n, run in enumerate(runs)
    ]
    expected = [
        data[~removal_mask].tobytes()
        for data, removal_mask in reference_removal_masks(texts, 200)
    ]
    result_df = repeats.find_repeats(create_documents_df(spark, enumerate(texts)), 200)
    assert to_multiset(result_df, "doc_id", "kept") == to_multiset(enumerate(expected))


def test_detects_hot_key_that_is_not_a_range_boundary(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_MAX_SPLITTERS", 2)
    rng = random.Random(3)
    shared_line = "".join(rng.choices("abcdefgh", k=199))
    texts = ["".join(rng.choices("ijklmnop", k=3000)) + shared_line for _ in range(100)]
    texts = create_documents_df(spark, enumerate(texts)).select(
        *corpus.content_key(), corpus.text_bytes()
    )
    partitioner = repeats._build_range_partitioner(
        texts, 320_000, ButterflyNetwork.over(200), 200
    )
    assert partitioner.crowded and all(
        key in shared_line.encode() for key in partitioner.crowded
    )


def test_remove_repeats_preserves_utf8_boundaries_and_schema(spark, documents):
    passage = generate_text(200, 50)
    # In UTF-8, "é" and "ê" start with the same byte, so the repeated span ends mid-character.
    rows = [
        (1, f"one<{passage}é two"),
        (2, f"three>{passage}ê four"),
        (3, f" {passage}\n"),
        (4, None),
        (5, " "),
    ]
    result_df = repeats.remove_repeats(
        create_documents_df(spark, rows).unionByName(documents.limit(0), True), 200
    )
    assert result_df.dtypes == documents.dtypes
    expected = [
        (1, "one< two", 8),
        (2, "three> four", 11),
        (4, None, None),
        (5, " ", 1),
    ]
    assert to_multiset(result_df, "doc_id", "text", "n_chars") == to_multiset(expected)
