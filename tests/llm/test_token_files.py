import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import pfor, production, queries, token_files
from tests.llm.samples import to_multiset, create_documents_df, generate_text

VALUES = st.lists(
    st.integers(0, 20) | st.integers(0, 2**32 - 1) | st.just(2**32 - 1),
    min_size=1,
    max_size=60,
)


@pytest.fixture(scope="module")
def vocabulary():
    return production.resolve_vocabulary_path(production.STREAM_VOCABULARY)


def encode_token_ids(vocabulary_path, texts):
    encodings = Tokenizer.from_file(vocabulary_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


@settings(deadline=None)
@given(VALUES, st.integers(1, 9), st.sampled_from([0, 50, 90, 100]))
def test_pfor_round_trips_and_blocks_decode_independently(
    values, n_repeats, percentile
):
    values = np.repeat(np.array(values, np.uint32), n_repeats)
    payload, block_offsets = pfor.encode(values, percentile)
    decoded = pfor.decode(payload, block_offsets)
    assert decoded[: len(values)].tolist() == values.tolist()
    assert (
        pfor.decode(payload, block_offsets[-1:]).tolist()
        == decoded[-pfor.BLOCK_SIZE :].tolist()
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 1000 + np.arange(128) % 4
    values[[5, 77]] = 1000 + (300 << 2), 1003 + (2 << 2)
    payload, block_offsets = pfor.encode(np.concatenate([values, np.full(128, 9)]))
    assert block_offsets.tolist() == [0, 7 + 2 * 16 + 2 * 3]
    assert payload[:7].tolist() == [232, 3, 0, 0, 2, 2, 2]
    assert payload[39:].tolist() == [5, 44, 1, 77, 2, 0] + [9, 0, 0, 0, 0, 0, 0]


def test_edge_case_rows_are_indexed_contiguously_in_doc_id_order(
    spark, corpus_dir, rows, vocabulary
):
    index_rows = sorted(
        queries.token_stream_index(spark, corpus_dir).collect(),
        key=lambda row: row.start,
    )
    expected = [
        (row[0], len(ids), zlib.crc32(ids))
        for row, ids in zip(rows, encode_token_ids(vocabulary, (r[1] for r in rows)))
    ]
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in index_rows
    ) == to_multiset(expected)
    assert [row.doc_id for row in index_rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in index_rows] == list(
        accumulate((row.n_tokens for row in index_rows[:-1]), initial=0)
    )


def test_reads_token_ranges_across_files_and_segments(
    spark, out, vocabulary, monkeypatch
):
    monkeypatch.setattr(token_files, "BATCH_BYTES", 2000)
    texts = [generate_text(n, 10 + 3 * n) for n in range(60)]
    stream = np.concatenate(encode_token_ids(vocabulary, texts))
    token_files.write_token_files(
        create_documents_df(spark, enumerate(texts)),
        out,
        vocabulary,
        1,
        text_bytes_per_file=9000,
    )
    reader = token_files.TokenFiles(spark, out)
    assert len(list(Path(out).glob("*.parquet"))) > 3 and reader.n_tokens == len(stream)
    assert (
        b"".join(row.ids for row in reader.documents().orderBy("start").collect())
        == stream.tobytes()
    )
    for start, stop in [
        (0, 1),
        (127, 129),
        (3000, 9000),
        (len(stream) - 5, len(stream) + 5),
        (40, 40),
    ]:
        assert (
            b"".join(row.ids for row in sorted(reader.between(start, stop).collect()))
            == stream[start:stop].tobytes()
        )
