from collections import Counter, defaultdict
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast import InputError
from shelfcast.cluster import materialize, get_shared_dir
from shelfcast.llm import corpus, production
from tests.llm.samples import (
    to_multiset,
    create_documents_df,
    generate_text,
    split_words,
)


@pytest.fixture(scope="module")
def results(spark, documents, corpus_dir):
    """Run the stages in sequence on the edge-case documents and return each output by stage name."""
    df, stage_outputs = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        df = stage_outputs[name] = materialize(stage(spark, df, corpus_dir))
    return stage_outputs


@pytest.fixture(scope="module")
def whole_run(spark, corpus_dir):
    """Run the pipeline with session config changes blocked; return its output and leftover scratch directories."""
    shared_dir = Path(get_shared_dir(spark))
    existing_dirs = set(shared_dir.glob("scratch-*"))
    with mock.patch.object(type(spark.conf), "set", None):
        packed_df = corpus_pipeline.run(spark, corpus_dir)
    return packed_df, set(shared_dir.glob("scratch-*")) - existing_dirs


def test_all_stages_except_last_preserve_schema(results, documents):
    assert [result.dtypes for result in results.values()][:-1] == [documents.dtypes] * 4


def test_drops_unknown_language_and_duplicate_documents(results):
    known_language_ids = Counter(row.doc_id for row in results["language_id"].collect())
    assert not known_language_ids.keys() & {
        45,
        46,
        47,
        49,
    } and known_language_ids.keys() >= {*range(36), 40, 41, 42, 43, 44}
    deduplicated_ids = Counter(
        row.doc_id for row in results["simhash_near_dedup"].collect()
    )
    assert known_language_ids - deduplicated_ids == {20: 2, 40: 1, 41: 1}


def test_removes_repeated_passage_and_preserves_clean_texts(results, rows):
    cleaned = to_multiset(results["suffix_array_dedup"], "doc_id", "text")
    assert {row[:2] for row in rows[:36]} <= cleaned.keys() and {42, 43} <= {
        doc_id for doc_id, _ in cleaned
    }
    assert not any(generate_text(100, 60)[20:80] in text for _, text in cleaned)


def test_source_mixing_increases_word_count_by_50_percent(results):
    input_rows, mixed_rows = (
        results[name].collect() for name in ("suffix_array_dedup", "source_mixing")
    )
    n_input_words, n_mixed_words = (
        sum(len(split_words(row.text)) for row in stage_rows)
        for stage_rows in (input_rows, mixed_rows)
    )
    assert n_mixed_words == pytest.approx(
        1.5 * n_input_words, abs=len({row.source for row in input_rows})
    )


def test_packed_sequences_contain_exactly_the_mixed_tokens(results, whole_run):
    tokenizer = Tokenizer.from_file(
        production.resolve_vocabulary_path(production.PACKING_VOCABULARY)
    )
    expected = defaultdict(Counter)
    actual = defaultdict(Counter)
    for row in results["source_mixing"].collect():
        expected[row.doc_id].update(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0]
        )
    packed_rows = whole_run[0].collect()
    for row in packed_rows:
        actual[row.doc_id].update(np.frombuffer(row.ids, "<u4").tolist())
    assert actual == expected and to_multiset(packed_rows) == to_multiset(
        results["best_fit_packing"]
    )


def test_run_leaves_only_final_output_in_scratch(whole_run):
    packed_df, (scratch_dir,) = whole_run
    assert (
        all(scratch_dir.name in path for path in packed_df.inputFiles())
        and len(list(scratch_dir.iterdir())) == 1
    )


def test_without_labels_run_raises_and_language_filter_keeps_texts_with_letters(
    spark, out, caplog
):
    unlabelled_df = create_documents_df(
        spark, [(1, generate_text(1, 60)), (2, "жа"), (3, "12 345"), (4, None)]
    )
    unlabelled_df.write.parquet(f"{out}/documents.parquet")
    with pytest.raises(InputError, match="lang label"):
        corpus_pipeline.run(spark, out)
    assert to_multiset(
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, out), "doc_id"
    ) == to_multiset([(1,), (2,)])
    assert "no document has a language label" in caplog.text


def test_materialize_and_free_shuffles_frees_only_its_own_shuffles(spark):
    def get_shuffle_ids():
        statuses = (
            spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
        )
        return set(statuses.keys().mkString(" ").split())

    unrelated_df = spark.range(100).repartition(3)
    unrelated_df.collect()
    ids_before = get_shuffle_ids()
    materialized_df = corpus.materialize_and_free_shuffles(
        spark.range(100).repartition(3).groupBy("id").count()
    )
    assert (
        max(ids_before, key=int) in get_shuffle_ids() <= ids_before
        and materialized_df.count() == 100
    )
