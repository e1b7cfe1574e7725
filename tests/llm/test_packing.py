import random
import zlib
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast import InputError
from shelfcast.cluster import create_small_df
from shelfcast.llm import production, queries
from shelfcast.llm.packing import (
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from tests.llm.samples import to_multiset, create_documents_df


def reference_best_fit(lengths, capacity):
    """Run brute-force best-fit bin packing. Return each item's offset within its bin, and the number of bins."""
    bin_loads, offsets = [], []
    for length in lengths:
        offsets.append(
            max((load for load in bin_loads if load + length <= capacity), default=0)
        )
        if offsets[-1]:
            bin_loads.remove(offsets[-1])
        bin_loads.append(offsets[-1] + length)
    return offsets, len(bin_loads)


def count_sequences(pieces, capacity):
    """Count the sequences, asserting that each is contiguous and within capacity."""
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    sequences = [
        list(sequence)
        for _, sequence in groupby(sorted_pieces, key=lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *starts, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == starts and total <= capacity
    return len(sequences)


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.lists(st.integers(1, capacity)), st.just(capacity)
        )
    )
)
def test_best_fit_matches_brute_force(case):
    bins, offsets = best_fit(*case)
    assert (offsets, len(set(bins))) == reference_best_fit(*case)


def test_edge_case_splitting_and_packing_match_reference_best_fit_decreasing(
    spark, corpus_dir, rows
):
    tokenizer = Tokenizer.from_file(
        production.resolve_vocabulary_path(production.PACKING_VOCABULARY)
    )
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, (start, stop) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -2048))])
        ):
            expected.append(
                (doc_id, piece_index, start, stop - start, zlib.crc32(ids[start:stop]))
            )
    actual = queries.packed_sequences(spark, corpus_dir).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)
    assert (
        count_sequences(actual, 2048)
        == reference_best_fit(sorted((row[3] for row in expected), reverse=True), 2048)[
            1
        ]
    )


def test_token_ids_are_independent_of_next_row_and_preceding_added_token(spark, out):
    texts = [
        "Hello world.\n\n",
        "Hello world.\n\n",
        "One.\n\n<|endoftext|>",
        "Two.\n\nThree",
    ]
    create_documents_df(spark, enumerate(texts), n_partitions=1).write.parquet(
        f"{out}/documents.parquet"
    )
    tokenizer = Tokenizer.from_file(
        production.resolve_vocabulary_path(production.PACKING_VOCABULARY)
    )
    encoded_texts = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in texts
    ]
    expected = [
        (doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in enumerate(encoded_texts)
    ]
    assert to_multiset(
        queries.packed_sequences(spark, out), "doc_id", "length", "ids_crc32"
    ) == to_multiset(expected)


def test_no_partial_piece_when_document_length_is_multiple_of_capacity(spark):
    documents = create_documents_df(
        spark, [(1, "a b c"), (2, "a b c d"), (3, "a b c d e f g")]
    )
    pieces = split_into_pieces(
        documents,
        production.resolve_vocabulary_path(production.PACKING_VOCABULARY),
        capacity=4,
        end_id=0,
    )
    assert to_multiset(pieces, "doc_id", "start", "length") == to_multiset(
        [(1, 0, 4), (2, 0, 1), (2, 1, 4), (3, 0, 4), (3, 4, 4)]
    )


def test_sequences_contain_piece_token_ids_at_recorded_offsets(spark):
    documents = create_documents_df(
        spark,
        [
            (1, "a b c d e f g h i j"),
            (None, "k l"),
            (3, None),
            (4, "m n o"),
            (4, "m n o"),
        ],
    )
    pieces = split_into_pieces(
        documents,
        production.resolve_vocabulary_path(production.PACKING_VOCABULARY),
        capacity=8,
        end_id=0,
    )
    packed_pieces = pack_pieces(pieces, 8)
    sequences = assemble_sequences(packed_pieces).collect()
    assert sorted((row.length, len(row.ids)) for row in sequences) == [
        (7, 28),
        (8, 32),
        (8, 32),
    ]
    recovered_pieces = (
        (doc_id, row.ids[4 * start : 4 * stop])
        for row in sequences
        for doc_id, (start, stop) in zip(
            row.doc_ids, pairwise([*row.offsets, row.length]), strict=True
        )
    )
    assert (
        to_multiset(recovered_pieces) == to_multiset(pieces, "doc_id", "ids")
        and assemble_sequences(packed_pieces.limit(0)).isEmpty()
    )


def test_batched_packing_adds_few_sequences_and_is_independent_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(1)
    rows = [
        (n, min(128, int(rng.lognormvariate(3.3, 0.9)) + 1)) for n in range(2000)
    ] + [(0, 17)] * 1000
    pieces = create_small_df(spark, rows, "row_id long, length long")
    actual = pack_pieces(pieces, 128, pieces_per_lot=500).collect()
    unbatched_count = reference_best_fit(
        sorted((length for _, length in rows), reverse=True), 128
    )[1]
    assert (
        to_multiset(row[:2] for row in actual) == to_multiset(rows)
        and count_sequences(actual, 128) <= unbatched_count + 6
    )
    assert to_multiset(
        pack_pieces(pieces.repartition(5), 128, pieces_per_lot=500)
    ) == to_multiset(actual)


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(InputError, match="2 piece"):
        pack_pieces(create_small_df(spark, [(3,), (9,), (None,)], "length long"), 8)
