"""Convert conversations to token ids with an offset-aligned loss mask.

Each conversation is rendered in full and tokenized once, keeping the character span of every token. Turn spans and
token spans are both sorted, so two binary searches locate the tokens of each turn. This avoids tokenizing turns
separately or searching for token ids.

The input has one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    left,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.cluster import materialize, compute_task_count
from shelfcast.llm import corpus
from shelfcast.llm.batches import (
    to_binary_array,
    rebatch_by_bytes,
    chunk_by_bytes,
    lengths_to_offsets,
    make_batch_builder,
)
from shelfcast.llm.chat_template import ChatTemplate
from shelfcast.llm.prefix_sums import with_prefix_sums
from shelfcast.llm.tokenization import (
    BATCH_BYTES,
    ID_TYPE,
    BroadcastEncoder,
    Tokens,
    read_added_tokens,
)

# About a million tokens.
PART_BYTES = 4 << 20

# Per-turn size overhead, in addition to the role and text.
_TURN_BYTES = 16
_BYTES_PER_TASK = 32 << 20
_TURNS_PER_RANGE = 200_000
_FORMATTED_SCHEMA = "conv_id long, part long, text string, ids binary, starts binary, stops binary, loss_mask binary"
_READ_BACK_SCHEMA = "conv_id long, part long, roles array<string>, texts array<string>, loss_text string, n_chars long"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class ChatFormatter:
    """Formats conversations for one vocabulary, escaping its added tokens like the template's own markers.

    Each marker is a single token, so no token crosses a turn boundary. The loss mask covers the text of turns whose
    role is in ``learned_roles``, plus their closing markers if ``learn_closers`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary_file: str,
        template: ChatTemplate = ChatTemplate(),
        learned_roles: Collection[str] = ("assistant",),
        learn_closers: bool = False,
    ) -> None:
        self.template = replace(
            template, reserved=(*template.reserved, *read_added_tokens(vocabulary_file))
        )
        self._encoder = BroadcastEncoder(
            spark, vocabulary_file, template.marker_strings
        )
        self._learned_roles = frozenset(learned_roles)
        self._learn_closers = learn_closers

    def format(self, turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
        """Return one row per conversation: ``conv_id``, ``part``, the rendered ``text``, and four per-token arrays.

        ``ids`` and the code point offsets ``starts`` and ``stops`` are little-endian unsigned 32-bit integers, and
        ``loss_mask`` has one byte per token. ``part`` is null unless a conversation exceeds ``part_bytes``, in which
        case it is split into several rows at turn boundaries, so no task holds an unbounded conversation. Concatenating
        those rows in ``part`` order gives the full text and tokens. A single turn is never split, regardless of size.

        Duplicate rows count as separate turns. A null text or role is treated as empty. Null turn numbers sort last,
        and ties are broken by role and text. Rows with a null ``conv_id`` form one conversation, and empty input gives
        an empty result.
        """
        template = self.template
        encoder = self._encoder
        loss_options = (self._learned_roles, self._learn_closers)

        def format_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rendered in chunk_by_bytes(
                _render_parts(batches, template, *loss_options),
                lambda row: len(row[2]),
                BATCH_BYTES,
            ):
                yield _encode_batch(encoder, *zip(*rendered))

        return _partition_and_sort_turns(turns, part_bytes).mapInArrow(
            format_partition, _FORMATTED_SCHEMA
        )

    def read_back(self, formatted: DataFrame) -> DataFrame:
        """Parse formatted rows into ``roles``, ``texts``, ``n_chars`` and the unescaped ``loss_text`` under the mask."""
        template = self.template
        build_batch = make_batch_builder(_READ_BACK_SCHEMA)

        def parse_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, BATCH_BYTES):
                yield build_batch(
                    _parse_formatted_row(row, template) for row in batch.to_pylist()
                )

        return formatted.drop("ids").mapInArrow(parse_partition, _READ_BACK_SCHEMA)


def _render_parts(
    batches: Iterator[pa.RecordBatch],
    template: ChatTemplate,
    learned_roles: Collection[str],
    learn_closers: bool,
) -> Iterator[tuple]:
    """Group sorted turns by conversation and part, yielding each group's id, part, rendered text and loss spans."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (conv_id, part), group in groupby(rows, itemgetter(0, 1)):
        turns = [turn_row[2:] for turn_row in group]
        text, spans = template.render(turns, from_start=not part)
        loss_spans = (
            span for span, (role, _) in zip(spans, turns) if role in learned_roles
        )
        yield conv_id, part, text, [
            (span.start, span.closed if learn_closers else span.stop)
            for span in loss_spans
        ]


def _encode_batch(
    encoder: BroadcastEncoder,
    conv_ids: tuple,
    parts: tuple,
    texts: tuple,
    loss_spans: tuple,
) -> pa.RecordBatch:
    rendered = pa.array(texts)
    text_offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
    tokens = encoder.encode_with_spans(rendered)
    spans = np.array(
        [span for row_spans in loss_spans for span in row_spans], np.int64
    ).reshape(-1, 2)
    mask = span_overlap_mask(
        tokens,
        spans + np.repeat(text_offsets[:-1], list(map(len, loss_spans)))[:, None],
    )
    base_offsets = np.repeat(text_offsets[:-1], np.diff(tokens.offsets))
    starts, stops = (
        (bounds - base_offsets).astype(ID_TYPE)
        for bounds in (tokens.starts, tokens.stops)
    )
    per_token = {
        "ids": tokens.ids,
        "starts": starts,
        "stops": stops,
        "loss_mask": mask.view(np.uint8),
    }
    per_row = {
        "conv_id": pa.array(conv_ids, pa.int64()),
        "part": pa.array(parts, pa.int64()),
        "text": rendered,
    }
    return pa.record_batch(
        per_row
        | {
            name: to_binary_array(data, tokens.offsets)
            for name, data in per_token.items()
        }
    )


def _parse_formatted_row(row: dict, template: ChatTemplate) -> tuple:
    rendered = row["text"]
    turns = list(template.turns_of(row["text"]))
    starts, stops = (np.frombuffer(row[name], ID_TYPE) for name in ("starts", "stops"))
    mask_edges = np.flatnonzero(
        np.diff(np.frombuffer(b"\0" + row["loss_mask"] + b"\0", np.int8))
    )
    loss_segments = (
        rendered[start:stop]
        for start, stop in zip(starts[mask_edges[::2]], stops[mask_edges[1::2] - 1])
    )
    roles = [role for role, _ in turns]
    texts = [text for _, text in turns]
    return (
        row["conv_id"],
        row["part"],
        roles,
        texts,
        "".join(map(template.unescaped, loss_segments)),
        len(rendered),
    )


def span_overlap_mask(tokens: Tokens, spans: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap any of ``spans``, an array of (start, stop) rows."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    start_indices = np.searchsorted(tokens.stops, spans[:, 0], side="right")
    stop_indices = np.searchsorted(tokens.starts, spans[:, 1], side="left")
    n_starts, n_stops = (
        np.bincount(indices, minlength=len(tokens.ids) + 1)
        for indices in (start_indices, stop_indices)
    )
    return np.cumsum(n_starts - n_stops)[:-1] > 0


def compute_digests(parsed: DataFrame) -> DataFrame:
    """Compute per-conversation checksums and counts for verifying that formatting is lossless.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and ``loss_sha256`` covers the text
    under the loss mask. Hashing is sequential, so the parts of a split conversation are streamed through it in order.
    """

    def hash_split_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = np.zeros(3, np.int64)
            for part in parts:
                turns_hash.update(part["turns"].encode())
                loss_hash.update(part["loss"].encode())
                counts += part["n_turns"], part["loss_chars"], part["n_chars"]
            yield build_batch(
                [
                    (
                        conv_id,
                        counts[0],
                        turns_hash.hexdigest(),
                        counts[1],
                        loss_hash.hexdigest(),
                        counts[2],
                    )
                ]
            )

    build_batch = make_batch_builder(_DIGEST_SCHEMA)
    is_unsplit = isnull("part")
    newline = lit("\n")
    transcript = array_join(
        zip_with(
            "roles", "texts", lambda role, text: concat(role, newline, text, newline)
        ),
        "",
    )
    turns, loss = (
        when(is_unsplit, sha2(text, 256)).otherwise(text)
        for text in (transcript, col("loss_text"))
    )
    n_turns = size("roles").alias("n_turns")
    loss_chars = length("loss_text").alias("loss_chars")
    digest_cols = (
        n_turns,
        turns.alias("turns"),
        loss_chars,
        loss.alias("loss"),
        "n_chars",
    )
    parts = materialize(parsed.select("conv_id", *digest_cols, "part"))
    split_parts = (
        parts.where(~is_unsplit)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return split_parts.mapInArrow(hash_split_conversations, _DIGEST_SCHEMA).union(
        parts.where(is_unsplit).drop("part")
    )


def _partition_and_sort_turns(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return ``conv_id``, ``part``, ``role`` and ``text``, partitioned by conversation and part, in turn order."""
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    key = struct(col("conv_id").cast("long").alias("conv_id")).alias("key")
    turn_bytes = octet_length("role").cast("long") + octet_length("text") + _TURN_BYTES
    rows = turns.select(key, "turn", role, corpus.text())
    conv_sizes = rows.groupBy("key").agg(F.sum(turn_bytes).alias("size"))
    total_bytes, max_conv_bytes = (
        conv_sizes.agg(F.sum("size"), F.max("size")).fillna(0).first()
    )

    # Sort by a text prefix and then the text's hash, to keep the sampled range partition bounds small.
    sort_keys = [
        asc_nulls_last("turn"),
        "role",
        left("text", lit(256)),
        xxhash64("text"),
    ]
    with_parts = rows.withColumn("part", lit(None).cast("long"))
    if max_conv_bytes > part_bytes:
        oversized_keys = materialize(
            conv_sizes.where(col("size") > part_bytes).select("key")
        )
        turns_to_split = corpus.with_row_id(
            rows.join(oversized_keys, "key", "left_semi")
        )
        with_offsets = with_prefix_sums(
            turns_to_split,
            [*sort_keys, "row_id"],
            {"before": turn_bytes},
            ["key"],
            _TURNS_PER_RANGE,
        )
        split_turns = with_offsets.withColumn(
            "part", expr(f"before div {part_bytes}")
        ).select(with_parts.columns)
        with_parts = with_parts.join(oversized_keys, "key", "left_anti").unionByName(
            split_turns
        )
    n_tasks = compute_task_count(
        turns.sparkSession, total_bytes, _BYTES_PER_TASK, BATCH_BYTES // 4
    )
    partitioned = with_parts.repartition(n_tasks, "key", "part")
    return partitioned.sortWithinPartitions("key", "part", *sort_keys).select(
        "key.conv_id", "part", "role", "text"
    )
