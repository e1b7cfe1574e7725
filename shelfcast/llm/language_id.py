"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are bit-sliced, with one bit per language in every
cell, so probing an n-gram returns a bitmask of all languages that contain it. A text is assigned to the language that
matches the largest fraction of its n-grams, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from shelfcast.cluster import materialize, create_small_df, compute_task_count
from shelfcast.errors import InputError
from shelfcast.functions.numeric import int_array_literal
from shelfcast.llm import corpus
from shelfcast.llm.batches import rebatch_by_bytes, mix64, lengths_to_offsets

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BATCH_BYTES = 1 << 18
_DOCUMENTS_PER_TASK = 2000
_MAX_FILTER_BYTES = 256 << 20
# Each 32-bit half of an n-gram's 64-bit hash is used as one probe.
_N_PROBES = 2
# Row ``m`` holds the eight bits of mask ``m``, least significant first.
_MASK_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


@dataclass(frozen=True)
class LanguageSettings:
    # N-gram lengths, in characters.
    orders: tuple[int, ...] = (1, 3, 5)
    # Each filter has 2 ** address_bits cells.
    address_bits: int = 21
    # Maximum number of distinct training texts per language, sampled by hash.
    documents_per_language: int = 1000
    # Minimum frequency for an n-gram to be typical of a language, relative to its highest frequency in any language.
    # This keeps quotations and mislabelled documents from polluting a filter with other languages' n-grams.
    least_relative_rate: float = 0.25


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``l % 8`` of ``cells[l // 8, address]`` belongs to the language at index ``l``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    cells: np.ndarray
    # False positive rate of each filter.
    false_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that were inserted into each language's filter.

        Texts with no letters get a row of NaN.
        """
        hits = np.zeros((len(texts), 8 * len(self.cells)))
        n_ngrams = np.zeros((len(texts), 1))
        for text_idx, hashes in _iter_ngram_hashes(texts, self.orders):
            address_mask = np.uint64(self.cells.shape[1] - 1)
            probe1 = (hashes & address_mask).view(np.int64)
            probe2 = (hashes >> 32 & address_mask).view(np.int64)
            n_ngrams[:, 0] += np.diff(
                np.searchsorted(text_idx, np.arange(len(texts) + 1))
            )
            for i, cells in enumerate(self.cells):
                mask_counts = np.bincount(
                    text_idx * 256 + (cells.take(probe1) & cells.take(probe2)),
                    minlength=256 * len(texts),
                )
                hits[:, 8 * i : 8 * i + 8] += mask_counts.reshape(-1, 256) @ _MASK_BITS
        hit_rates = hits[:, : len(self.languages)] / np.where(
            n_ngrams > 0, n_ngrams, np.nan
        )
        return (hit_rates - self.false_rates) / np.maximum(
            1 - self.false_rates, np.finfo(float).eps
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the top language and its score for each text. Ties go to the language that sorts first."""
        undetermined_scores = np.full((len(texts), 1), -np.inf)
        scores = np.hstack(
            [
                undetermined_scores,
                np.nan_to_num(self.shares(texts), nan=-np.inf, neginf=-np.inf),
            ]
        )
        labels = pa.array([UNDETERMINED, *self.languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )


def fit_filters(
    labelled_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageFilters:
    """Fit filters on a bounded sample of whole documents, skipping rows with a null ``text`` or ``lang``.

    Raises ``InputError`` if there are more than ``MAX_LANGUAGES`` languages or the filters exceed the size limit.
    """
    train_df = labelled_df.where(isnotnull("lang") & isnotnull("text"))
    train_df = train_df.select(col("lang").cast("string"), corpus.text_bytes())
    n_texts = approx_count_distinct("text")
    text_counts = dict(
        train_df.groupBy("lang").agg(n_texts).limit(MAX_LANGUAGES + 1).collect()
    )
    languages = tuple(sorted(text_counts))
    shape = (-(-len(languages) // 8), 1 << settings.address_bits)
    if len(languages) > MAX_LANGUAGES or shape[0] * shape[1] > _MAX_FILTER_BYTES:
        raise InputError(
            f"filters are limited to {MAX_LANGUAGES} languages and {_MAX_FILTER_BYTES} bytes"
        )

    ngrams_df = _select_typical_ngrams(
        _sample(train_df, languages, text_counts, settings.documents_per_language),
        languages,
        settings,
    )
    probes = explode(array("hash", shiftrightunsigned("hash", 32))).alias("half")
    addresses_df = ngrams_df.select("language", probes).withColumn(
        "address", pmod("half", lit(shape[1]))
    )
    by_word = addresses_df.groupBy("language", shiftright("address", 6).alias("word"))
    bitset_words = by_word.agg(
        expr("bit_or(shiftleft(1L, int(address % 64)))").alias("bits")
    ).toArrow()

    bitsets = np.zeros((len(languages), shape[1] // 64), "<i8")
    bitsets[bitset_words["language"].to_numpy(), bitset_words["word"].to_numpy()] = (
        bitset_words["bits"].to_numpy()
    )
    cells = np.zeros(shape, np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_idx, bitset in enumerate(bitsets):
        bitset = np.unpackbits(bitset.view(np.uint8), bitorder="little")
        cells[lang_idx // 8] |= bitset << lang_idx % 8
        fill_ratios[lang_idx] = bitset.mean()
    return LanguageFilters(languages, settings.orders, cells, fill_ratios**_N_PROBES)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row, based only on its full text.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the filters have no languages.
    Ties go to the language that sorts first. Texts larger than a batch are processed in overlapping chunks, so no
    n-grams are lost.
    """
    prediction = _predict_language(documents.sparkSession, filters).alias("guess")
    return documents.select(corpus.doc_id(), prediction).select("doc_id", "guess.*")


def filter_by_language(
    documents: DataFrame,
    filters: LanguageFilters,
    min_score: float,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all fitted) with a score of at least ``min_score``."""
    prediction = _predict_language(documents.sparkSession, filters)
    allowed_languages = sorted(
        set(filters.languages if languages is None else languages) - {UNDETERMINED}
    )
    return documents.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, filters: LanguageFilters) -> Column:
    # Broadcast only the field values; the class itself is shipped to executors with the task.
    broadcast_fields = spark.sparkContext.broadcast(vars(filters))

    def predict(texts: pa.Array) -> pa.Array:
        model = LanguageFilters(**broadcast_fields.value)
        batches = [pa.record_batch({"text": texts})]
        return pa.concat_arrays(
            [
                model.predict(batch["text"])
                for batch in rebatch_by_bytes(batches, _BATCH_BYTES)
            ]
        )

    return arrow_udf(predict, "struct<lang_pred: string, score: double>")(
        corpus.text_bytes()
    )


def _sample(
    df: DataFrame, languages: Sequence[str], text_counts: dict[str, int], max_texts: int
) -> DataFrame:
    """Sample up to ``max_texts`` distinct texts per language and return them with their ``language`` index.

    A hash prefilter keeps about twice that many before the exact limit is applied.
    """
    fractions = [
        (lang, lang_idx, 2 * max_texts / text_counts[lang])
        for lang_idx, lang in enumerate(languages)
    ]
    fractions = create_small_df(
        df.sparkSession, fractions, "lang string, language int, chance double"
    )
    hashed_df = df.join(broadcast(fractions), "lang").withColumn(
        "draw", xxhash64("text")
    )
    candidates_df = hashed_df.where(col("draw") / 2.0**64 + 0.5 <= col("chance"))
    distinct_df = materialize(
        candidates_df.select("language", "draw", "text").distinct()
    )
    hash_cutoff = array_max(
        F.slice(sort_array(collect_list("draw")), 1, max_texts)
    ).alias("last_draw")
    with_cutoff_df = distinct_df.join(
        broadcast(distinct_df.groupBy("language").agg(hash_cutoff)), "language"
    )
    return with_cutoff_df.where(col("draw") <= col("last_draw")).select(
        "language", "text"
    )


def _select_typical_ngrams(
    sample_df: DataFrame, languages: Sequence[str], settings: LanguageSettings
) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, 16 * _BATCH_BYTES):
            for language in pc.unique(batch["language"]):
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for _, hashes in _iter_ngram_hashes(texts, settings.orders):
                    hashes, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(hashes)),
                            "hash": hashes,
                            "n": counts,
                        }
                    )

    n_tasks = compute_task_count(
        sample_df.sparkSession,
        len(languages) * settings.documents_per_language,
        _DOCUMENTS_PER_TASK,
    )
    counts_df = sample_df.repartition(n_tasks).mapInArrow(
        count_ngrams, "language int, hash long, n long"
    )
    counts_df = materialize(
        counts_df.groupBy("language", "hash").agg(F.sum("n").alias("n"))
    )
    totals = dict(counts_df.groupBy("language").agg(F.sum("n")).collect())
    language_total = int_array_literal(
        (totals.get(i, 1) for i in range(len(languages))), "bigint"
    )[col("language")]
    rate = col("n") / language_total
    rates_df = counts_df.withColumn(
        "relative", rate / F.max(rate).over(Window.partitionBy("hash"))
    )
    return rates_df.where(col("relative") >= settings.least_relative_rate)


def _iter_ngram_hashes(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ascending text indices and hashes for the n-grams that contain a letter, in bounded chunks.

    Letters are lowercased, all other characters are treated as spaces, and each text is padded with spaces.
    """
    max_order = max(orders)
    padding = " " * (max_order - 1)
    padded = [padding + text.decode(errors="replace") for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    joined = "".join(padded) + padding
    for start in range(0, offsets[-1], _BATCH_BYTES):
        chunk_size = min(_BATCH_BYTES, offsets[-1] - start)
        char_hashes = _letter_hashes(joined[start : start + chunk_size + max_order - 1])
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.clip(offsets - start, 0, chunk_size))
        )
        hashes = np.zeros(chunk_size, np.uint64)
        for order in range(1, max_order + 1):
            # Spaces hash to 0, a no-op under XOR, so only all-space n-grams stay 0.
            hashes = (hashes << 1 | hashes >> 63) ^ char_hashes[
                order - 1 : order - 1 + chunk_size
            ]
            if order in orders:
                has_letter = hashes != 0
                yield text_idx[has_letter], hashes[has_letter] ^ mix64(
                    np.array([order << 32], np.uint64)
                )


def _letter_hashes(text: str) -> np.ndarray:
    """Return the hash of each character's lowercase form, or 0 for non-letters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    unique_codes = np.flatnonzero(np.bincount(code_points))
    lowercase_codes = [
        ord(chr(code).lower()[0]) if chr(code).isalpha() else 0
        for code in unique_codes.tolist()
    ]
    lookup = np.zeros(unique_codes[-1] + 1, np.uint64)
    lookup[unique_codes] = mix64(np.array(lowercase_codes, np.uint64))
    return lookup.take(code_points)
