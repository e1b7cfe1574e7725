"""Report queries, one per operator, over a full table of documents, embeddings or conversations."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from shelfcast.cluster import materialize, create_scratch_folder, create_small_df
from shelfcast.llm import chat, corpus, production, quality, sharding, spelling
from shelfcast.llm.clustering import cluster_vectors
from shelfcast.llm.language_id import fit_filters, identify_languages
from shelfcast.llm.language_model import score_documents
from shelfcast.llm.mixing import plan_mix
from shelfcast.llm.packing import split_into_pieces, pack_pieces
from shelfcast.llm.pivot_search import top_inner_products
from shelfcast.llm.repeats import find_repeats
from shelfcast.llm.simhash import find_near_duplicates
from shelfcast.llm.token_files import write_token_files
from shelfcast.llm.tokenization import ID_TYPE
from shelfcast.llm.vectors import quantize


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def read_vectors(spark: SparkSession, input_dir: str, scale: float) -> DataFrame:
    embeddings = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    return embeddings.select("vec_id", quantize("embedding", scale).alias("vector"))


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on all but the held-out fold."""
    return score_documents(
        read_documents(spark, input_dir), corpus.in_fold(*production.SCORING_FOLD)
    )


def packed_sequences(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    vocabulary = production.resolve_vocabulary_path(
        production.PACKING_VOCABULARY, tokenizer_dir
    )
    capacity = production.SEQUENCE_TOKENS
    pieces = split_into_pieces(
        read_documents(spark, input_dir),
        vocabulary,
        capacity,
        production.PACKING_END_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def token_stream_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    vocabulary = production.resolve_vocabulary_path(
        production.STREAM_VOCABULARY, tokenizer_dir
    )
    folder = output_dir or create_scratch_folder(spark) / "tokens"
    files = write_token_files(
        read_documents(spark, input_dir), folder, vocabulary, production.STREAM_END_ID
    )
    n_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    return files.documents().select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a digest of its deduplicated text."""
    return find_repeats(
        read_documents(spark, input_dir), production.REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.evaluate_quality(
        read_documents(spark, input_dir), report=count_columns
    )
    too_short = col("n_words") < quality.MIN_WORDS
    repetitive = 100 * col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * col(
        "n_words"
    )
    return evaluated.select(
        "doc_id", *count_columns, (too_short | repetitive).alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document, and the target for its source."""
    plan = plan_mix(read_documents(spark, input_dir), production.MIXTURE)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_documents(spark, input_dir),
        production.SHINGLE_WORDS,
        production.MAX_HAMMING_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each query's top-k neighbours by inner product after quantization, excluding the query itself."""
    vectors = read_vectors(spark, input_dir, production.VECTOR_SCALE)
    queries = vectors.where(col("vec_id") % production.QUERY_STEP == 0)
    return top_inner_products(queries, vectors, production.N_NEIGHBOURS)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language using filters fitted on the labels outside the held-out fold."""
    documents = read_documents(spark, input_dir)
    held_out = corpus.in_fold(*production.LANGUAGE_FOLD)
    predictions = identify_languages(documents, fit_filters(documents.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by bytes, so ``grown_shard`` (the assignment after adding one shard) is always null.
    """
    records = read_documents(spark, input_dir).select(
        corpus.doc_id(),
        sharding.record_size().alias("size"),
        crc32(corpus.text_bytes()).alias("text_crc32"),
        sharding.text_digest().alias("digest"),
    )
    assigned = sharding.assign_shards(
        records, production.N_SHARDS, col("size"), col("digest")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def conversation_digests(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format all conversations, then read them back and summarize each one's turns and training target text."""
    vocabulary = production.resolve_vocabulary_path(
        production.CHAT_VOCABULARY, tokenizer_dir
    )
    formatter = chat.ChatFormatter(turns.sparkSession, vocabulary)
    return chat.compute_digests(formatter.read_back(formatter.format(turns)))


def embedding_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each embedding's cluster and squared distance, the cluster and total inertia, and a centroid digest."""
    vectors = read_vectors(spark, input_dir, production.CLUSTER_SCALE)
    shape = production.CLUSTER_DIMENSIONS, production.N_CLUSTERS
    assignments, centroids = cluster_vectors(
        vectors, *shape, production.CLUSTER_ITERATIONS, production.CLUSTER_SEED
    )
    assignments = materialize(assignments)
    inertias = dict(assignments.groupBy("cluster").sum("distance").collect())
    digests = (
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    )
    rows = [
        (index, inertias.get(index), sum(inertias.values()), digest)
        for index, digest in enumerate(digests)
    ]
    clusters = create_small_df(
        spark,
        rows,
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assignments.join(broadcast(clusters), "cluster").select(
        *assignments.columns, *clusters.columns[1:]
    )


def spelling_groups(occurrences: DataFrame) -> DataFrame:
    """Map each ``word`` that meets the length and frequency thresholds to its more common, canonical spelling."""
    vocabulary = spelling.count_words(
        occurrences, production.MIN_WORD_LENGTH, production.MIN_WORD_COUNT
    )
    return spelling.group_variants(vocabulary, production.MIN_FORM_RATIO)
