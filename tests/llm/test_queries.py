"""Tests shared by the report queries: parity with the reference SQL and handling of empty input."""

from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from shelfcast.cluster import run_concurrently, create_small_df
from shelfcast.llm import queries, sql
from tests.llm.samples import to_multiset

EXPECTED_COLUMNS = {
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.packed_sequences: "doc_id piece start length ids_crc32 sequence_id offset",
    queries.token_stream_index: "doc_id start n_tokens ids_crc32",
    queries.repeated_passages: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.source_mix: "doc_id size source_size target taken source",
    queries.near_duplicate_groups: "doc_id fingerprint component_id",
    queries.nearest_embeddings: "query_id rank vec_id score",
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.document_shards: "doc_id size text_crc32 law shard slot grown_shard",
    queries.embedding_clusters: "vec_id cluster distance cluster_inertia inertia centroid_sha256",
    corpus_pipeline.run: "doc_id piece start length ids_crc32 sequence_id offset ids",
}


def run_duckdb_query(query, data_dir, table_name):
    path = Path(data_dir, f"{table_name}.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
        return to_multiset(conn.sql(query).fetchall())


@pytest.mark.parametrize("tables", ["sample_dir", "corpus_dir"])
def test_quality_verdicts_match_reference_sql(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    assert to_multiset(queries.quality_verdicts(spark, data_dir)) == run_duckdb_query(
        sql.QUALITY_VERDICTS, data_dir, "documents"
    )


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sql.NEAREST_EMBEDDINGS, sample_dir, "embeddings")
    assert to_multiset(queries.nearest_embeddings(spark, sample_dir)) == expected


def test_empty_input_returns_empty_results_with_expected_columns(spark, documents, out):
    documents.limit(0).write.parquet(f"{out}/documents.parquet")
    create_small_df(spark, [], "vec_id long, embedding array<float>").write.parquet(
        f"{out}/embeddings.parquet"
    )
    results = run_concurrently(
        spark,
        *(
            lambda query=query: query(spark, out).toArrow()
            for query in EXPECTED_COLUMNS
        ),
    )
    assert [(" ".join(result.column_names), len(result)) for result in results] == [
        (c, 0) for c in EXPECTED_COLUMNS.values()
    ]
