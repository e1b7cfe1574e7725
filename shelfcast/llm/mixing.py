"""Mix sources according to target weights, with exact word budgets.

Each source is repeated for as many full epochs as its budget allows. To fill the remainder, its documents are sorted by
hash and selected until the cumulative word count reaches the budget, truncating the last document if necessary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from shelfcast.cluster import materialize, create_small_df
from shelfcast.errors import InputError
from shelfcast.llm import corpus
from shelfcast.llm.prefix_sums import with_prefix_sums

MAX_SOURCES = 100_000

_BUDGET_SCHEMA = "budget_source string, source_number int, source_size long, target double, epochs long, rest long"
# Zero-width match between the end of a word and the whitespace that follows it.
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class Mixture:
    """A budget of ``scale`` times the corpus word count, split by weight and capped at ``max_epochs`` per source.

    ``weights`` is either a mapping from source to weight (unlisted sources are excluded) or a callable that receives
    all sources, sorted by code point with null last, and returns their weights.
    """

    weights: (
        Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]
    )
    scale: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return each source's target word count, redistributing budget above its cap to sources still under theirs."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        raw_weights = (
            self.weights(sources)
            if callable(self.weights)
            else [self.weights.get(s, 0) for s in sources]
        )
        weights = {
            source: Fraction(weight)
            for source, weight in zip(sources, raw_weights, strict=True)
            if weight
        }
        if min(self.scale, self.max_epochs, *weights.values()) < 0:
            raise ValueError("weights, scale and max_epochs must not be negative")
        budget = Fraction(self.scale) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sources, Fraction(0))
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            targets[source] = min(
                budget * weights[source] / remaining_weight,
                Fraction(self.max_epochs) * sizes[source],
            )
            budget = budget - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets


def plan_mix(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many words each row contributes to the mixture.

    Returns ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, and ``taken``. All sizes are
    in words. ``taken`` includes repeats and sums to each source's rounded target.

    A null source is treated as its own source, and null or empty texts have size 0. Texts of any length are counted in
    full, and a text longer than its source's budget is truncated. Duplicate rows are counted separately. The result
    depends on the seed but not on partitioning. Raises ``InputError`` if there are more than ``MAX_SOURCES`` sources.
    """
    sampled_words = col("epochs") * col("size") + col("last_words")
    plan_df, _ = _build_plan(documents, mixture)
    return plan_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
    )


def mix_documents(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Build the mixture planned by :func:`plan_mix`, with one row per sampled copy and all columns preserved.

    The copy that exhausts a source's budget is truncated after its last sampled word. Rows with no words are dropped.
    Each row's sort key is compared with its source's broadcast cutoff, which avoids shuffling the texts.
    """
    plan_df, budgets_df = _build_plan(documents, mixture)
    by_key = plan_df.where(col("last_words") > 0).groupBy(
        "source_number", _sort_key().alias("key")
    )
    by_source = by_key.agg(
        F.sum("last_words").alias("words"), F.max("size").alias("size")
    ).groupBy("source_number")
    cutoffs_df = budgets_df.join(
        by_source.agg(F.max(struct("key", "words", "size")).alias("cut")),
        "source_number",
        "left",
    )

    df = documents.where(corpus.text().rlike(corpus.WORD)).select(
        corpus.pack_row(), *_sampling_columns(mixture)
    )
    df = _broadcast_join_on_source(df, materialize(cutoffs_df))
    n_copies = col("epochs") + when(_sort_key() < col("cut.key"), 1).otherwise(0)
    copies_df = df.select(
        "row", explode(array_repeat(lit(None).cast("string"), n_copies.cast("int")))
    )

    # Rows that share the cutoff key are duplicates, so keep one representative per source.
    at_cutoff_df = corpus.deduplicate_by_key(
        df.where(_sort_key() == col("cut.key")), ["source_number"]
    )
    remainder_df = at_cutoff_df.withColumn(
        "words", explode(sequence("cut.words", lit(1), -col("cut.size")))
    )
    truncated_text = array_join(
        F.slice(split("row.text", _WORD_END_PATTERN), 1, col("words").cast("int")), ""
    )
    boundary_df = remainder_df.select(
        "row", when(col("words") < col("cut.size"), truncated_text)
    )
    return corpus.unpack_with_text(
        copies_df.union(boundary_df).toDF("row", "shortened"), col("shortened")
    )


def _build_plan(documents: DataFrame, mixture: Mixture) -> tuple[DataFrame, DataFrame]:
    """Return the per-row plan and the per-source budgets.

    Each plan row has its source's budget and ``last_words``, the number of words it contributes to the partial epoch.
    """
    sizes_df = corpus.with_row_id(
        documents.select(
            *_sampling_columns(mixture), corpus.word_count(corpus.text()).alias("size")
        )
    )
    sizes = dict(
        sizes_df.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise InputError(f"the documents have more than {MAX_SOURCES} sources")
    budget_rows = [
        (
            source,
            source_idx,
            sizes[source],
            float(target),
            *divmod(round(target), max(sizes[source], 1)),
        )
        for source_idx, (source, target) in enumerate(mixture.targets(sizes).items())
    ]
    budgets_df = create_small_df(documents.sparkSession, budget_rows, _BUDGET_SCHEMA)
    sort_cols = ["draw", "doc_id", "row_id"]
    plan_df = with_prefix_sums(
        _broadcast_join_on_source(sizes_df, budgets_df),
        sort_cols,
        {"before": col("size")},
        ["source_number"],
    )
    partial_epoch_words = greatest(lit(0), least("size", col("rest") - col("before")))
    return plan_df.withColumn("last_words", partial_epoch_words), budgets_df


def _sampling_columns(mixture: Mixture) -> list[Column]:
    sample_hash = xxhash64(lit(mixture.seed), corpus.doc_id(), corpus.text())
    return [
        corpus.doc_id(),
        col("source").cast("string").alias("source"),
        sample_hash.alias("draw"),
    ]


def _sort_key() -> Column:
    return struct("draw", "doc_id")


def _broadcast_join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return df.join(
        broadcast(lookup_df), col("source").eqNullSafe(col("budget_source"))
    ).drop("budget_source")
