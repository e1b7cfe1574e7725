"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages but the last preserve the input columns, modifying
only ``text`` and ``n_chars``. Every stage accepts an empty DataFrame and processes texts of any length without
truncation.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, isnotnull

from shelfcast.cluster import materialize, create_scratch_folder, scratch_scope
from shelfcast.errors import InputError
from shelfcast.llm import (
    corpus,
    language_id,
    mixing,
    packing,
    production,
    repeats,
    simhash,
)
from shelfcast.llm.queries import read_documents

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and drop documents that match no known language.

    Rows are scored on text only, regardless of id or label. Texts that are null, empty or contain no letters are
    dropped. If no text is labelled, language filtering is skipped with a warning and all other texts are kept.
    """
    filters = language_id.fit_filters(docs)
    if not filters.languages:
        log.warning(
            "no document has a language label, so only those without a letter are dropped"
        )
        return docs.where(corpus.text().rlike(r"\p{L}"))
    return language_id.filter_by_language(docs, filters, production.MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) per near-duplicate group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(
        docs, production.SHINGLE_WORDS, production.MAX_HAMMING_DISTANCE
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages and drop documents left with no words. Short and null texts are kept."""
    return repeats.remove_repeats(docs, production.REPEAT_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Texts with no words are dropped."""
    return mixing.mix_documents(docs, production.MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ``ids`` and sequence position. Duplicate rows are packed separately."""
    vocabulary_path = production.resolve_vocabulary_path(production.PACKING_VOCABULARY)
    pieces = packing.split_into_pieces(
        docs, vocabulary_path, production.SEQUENCE_TOKENS, production.PACKING_END_ID
    )
    packed = packing.pack_pieces(pieces, production.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet, after which its scratch tables and the previous output are
    released, so only the final output remains. Raises ``InputError`` if there are texts but none has a language label.
    """
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    non_empty_docs = docs.where(corpus.text() != "")
    if (
        non_empty_docs.where(isnotnull("lang")).isEmpty()
        and not non_empty_docs.isEmpty()
    ):
        raise InputError(
            "no text has a lang label, so the languages cannot be learned; label some of each language"
        )
    for _, stage in STAGES:
        stage_folder = create_scratch_folder(spark)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), stage_folder)
        if previous_folder:
            previous_folder.release()
        previous_folder = stage_folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("input_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    run(spark, args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
