"""Column expressions and DataFrame helpers shared by all document operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    struct,
    xxhash64,
)

from shelfcast.cluster import materialize
from shelfcast.operators.ordering import top_per_group

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Names of the columns returned by :func:`content_key`.
CONTENT_KEY = ("id_key", "text_key")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    return text().cast("binary").alias("text")


def word_count(text_col: Column) -> Column:
    return regexp_count(text_col, lit(WORD)).cast("long")


def total_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(octet_length(text()))).first()[0] or 0


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC32 of its id. Null ids belong to no fold."""
    return (crc32(doc_id().cast("string").cast("binary")) % n_folds).eqNullSafe(fold)


def content_key() -> list[Column]:
    """Return a composite key of two non-null numeric columns that identifies a row by its id and text."""
    return [
        coalesce(doc_id(), lit(0)).alias("id_key"),
        xxhash64(doc_id(), text()).alias("text_key"),
    ]


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with intermediate columns."""
    return struct("*").alias("row")


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Expand the struct built by :func:`pack_row` and add ``columns``, replacing any fields of the same name."""
    field_names = rows.schema["row"].dataType.names
    unpacked_cols = [
        columns.pop(name.lower(), col("row")[name]).alias(name) for name in field_names
    ]
    return rows.select(
        *unpacked_cols, *(column.alias(name) for name, column in columns.items())
    )


def unpack_with_text(rows: DataFrame, new_text: Column) -> DataFrame:
    """Unpack documents, replacing ``text`` where ``new_text`` is not null and updating ``n_chars`` if present."""
    field_types = {
        field.name.lower(): field.dataType for field in rows.schema["row"].dataType
    }
    updates = {"text": coalesce("new_text", "row.text")}
    if "n_chars" in field_types:
        updates["n_chars"] = coalesce(
            length("new_text").cast(field_types["n_chars"]), "row.n_chars"
        )
    return unpack_rows(rows.select("row", new_text.alias("new_text")), **updates)


def deduplicate_by_key(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one packed row per key, chosen deterministically."""
    return top_per_group(
        rows, key_cols, [xxhash64(col("row").cast("string"))], 1, "_place"
    ).drop("_place")


def with_row_id(rows: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` to distinguish duplicate rows. The result is materialized to keep the ids stable."""
    return materialize(rows.withColumn("row_id", monotonically_increasing_id()))


def materialize_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize the small result of an expensive plan, then delete the plan's shuffle files."""
    with shuffle_cleanup_scope(rows) as scoped_rows:
        return materialize(scoped_rows)


@contextmanager
def shuffle_cleanup_scope(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield an equivalent DataFrame to materialize inside the block, and delete only its shuffle files on exit.

    Spark normally defers shuffle cleanup until garbage collection. Eager cleanup can only be requested through the
    plan's JVM RDD, so the rows are read through that RDD, without leaving the JVM.
    """
    spark = rows.sparkSession
    jvm_rdd = rows._jdf.rdd()
    try:
        yield DataFrame(
            spark._jsparkSession.createDataFrame(jvm_rdd, rows._jdf.schema()), spark
        )
    finally:
        jvm_rdd.cleanShuffleDependencies(True)
