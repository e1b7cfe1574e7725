"""Small test corpora. All text here is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, length, lit

SYLLABLES = {
    "ka": ("ka", "to", "mi", "ru", "shi", "na", "ko", "yu"),
    "ße": ("ßen", "ach", "ü", "keit", "pf", "ung", "ver", "ö"),
    "жа": ("жа", "ло", "ст", "ви", "ый", "не", "пр", "юк"),
}

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_id id_key text_key size draw rank offset shard slot spans kept cut fingerprint score held_out length "
    "group block words key _range _place target taken new_text lang_pred component_id a.b"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def generate_text(seed: int, n_words: int, lang: str = "ka") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def build_edge_case_rows() -> list[tuple]:
    """Build (id, text, lang, source) rows: typical documents plus at least one of each operator edge case."""
    langs = list(SYLLABLES)
    rows = [
        (n, generate_text(n, 20 + 7 * n, langs[n % 3]), langs[n % 3], f"src{n % 4}")
        for n in range(36)
    ]
    shared_passage = generate_text(100, 60)
    return [
        *rows,
        *[rows[20]] * 2,
        (40, rows[21][1], "ka", "src0"),
        (41, rows[30][1] + " yu", "ka", "src1"),
        (
            42,
            f"{generate_text(101, 70)} {shared_passage} {generate_text(102, 30)}",
            "ka",
            "src2",
        ),
        (43, f"{shared_passage}\n{generate_text(103, 90)}", None, None),
        (44, generate_text(104, 30_000), "ka", "src3"),
        (45, None, "ka", "src0"),
        (46, "", None, "wordless"),
        (47, " \t\n\x0b\x0c\r ", "ße", "wordless"),
        (48, "One", "ka", "Ü"),
        (49, "12 345", "ka", None),
        (
            50,
            "A\x00b \xa0 É é\x1f x <|endoftext|> 東京 🙂\r\n\r\nit's  done ",
            "ka",
            "src1",
        ),
        (51, "to ka " * 300, "ka", "src1"),
        (7, generate_text(105, 80), "ka", "src2"),
        (-3, generate_text(106, 55), "ka", "src2"),
        (2**40, generate_text(107, 55), "ka", "src0"),
        (None, generate_text(108, 65), "ka", "src0"),
        (None, generate_text(109, 65), None, None),
        (None, None, None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (id, text) or (id, text, lang, source) rows and add an ``n_chars`` column."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .withColumn("n_chars", length("text").cast("long"))
        .repartition(n_partitions)
    )


def add_conflicting_columns(documents: DataFrame) -> DataFrame:
    extra_columns = {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    return documents.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or rows.columns).collect()
    return Counter(map(tuple, rows))
