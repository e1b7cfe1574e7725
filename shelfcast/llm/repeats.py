"""Remove every byte that lies in a string of ``length`` bytes which also starts somewhere else in the corpus.

The result is that of a full suffix array (Lee et al., "Deduplicating Training Data Makes Language Models Better",
2022), but only the suffixes at anchors are sorted; see :mod:`shelfcast.llm.anchors`.

1. An anchor whose key occurs once in the corpus lies in no repeat, and is left out of the sort.
2. Each task sorts its other suffixes, cuts them into ranges at sampled splitters, and sends each range a front-coded
   run. A suffix is cut off where its last window ends, and brings along the bytes from its first window to the anchor.
3. Each range merges its runs with a loser tree, which also gives the common-prefix length of all neighbours. With more
   than ``fan_out`` ranges, runs get there through a butterfly, and are merged and cut finer at every hop.
4. A window that starts ``d`` bytes before its anchor is repeated if another suffix shares ``length - d`` bytes after
   the anchor and ``d`` bytes before it.

Hashes only decide what is sorted and where; every removal rests on compared bytes. Copies that meet in a task or on the
way are settled there and send one suffix on. If many different stretches share a key, their windows are sorted one by
one, in ranges chosen by a hash of the window. So neither a flood of copies nor a common passage crowds a range.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    isnotnull,
    isnull,
    octet_length,
    struct,
    when,
)

from shelfcast.cluster import materialize, compute_shuffle_partitions
from shelfcast.llm import anchors, corpus
from shelfcast.llm.batches import rebatch_by_bytes, flatten_bytes, release_unused_memory
from shelfcast.llm.butterfly import FAN_OUT, ButterflyNetwork
from shelfcast.llm.corpus import CONTENT_KEY
from shelfcast.llm.suffix_runs import (
    Entry,
    common_prefix,
    encode_run,
    merge_runs,
    read_run,
)
from shelfcast.operators.joins import hot_key_join

TEXT_BYTES_PER_RANGE = 16 << 20

_BATCH_BYTES = 2 << 20
_SUFFIXES_AT_ONCE = 100_000
_MAX_SPLITTERS = 4096
_MAX_HOT_KEYS = 250_000
_SAMPLES_PER_RANGE = 16
# The text that is read for each sampled stretch, so that the sample comes from many documents.
_BYTES_PER_SAMPLE = 2048

# A row holds either a run or one span of a document.
_MESSAGE_SCHEMA = (
    "node int, run binary, id_key long, text_key long, start long, stop long"
)
_SPAN_SCHEMA = "id_key long, text_key long, start long, stop long"
_SPAN_COLUMNS = [*CONTENT_KEY, "start", "stop"]
_SPAN_ARRAY_TYPE = "array<struct<start: long, stop: long>>"

# A document's content key and a place in its text.
Origin = tuple[int, int, int]
# A stretch's bytes from its anchor on, those before the anchor, and where the anchor is.
Suffix = tuple[bytes, bytes, Origin]
# A document's content key, and the first byte and the end of a part of its text.
Span = tuple[int, int, int, int]


def find_repeats(
    documents: DataFrame,
    length: int,
    text_bytes_per_range: int = TEXT_BYTES_PER_RANGE,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Each row's ``doc_id`` and ``n_bytes``, its maximal repeated ``spans``, and the UTF-8 bytes that are ``kept``.

    All occurrences of a repeat go, within one document too, and they may overlap; no match crosses documents. Null,
    empty and short texts have no spans. Repeated rows are copies of each other, whatever their ids. A text larger
    than a batch is searched whole, a bounded number of windows at a time.
    """
    rows = _with_spans(
        documents.select(corpus.doc_id(), corpus.text()),
        length,
        text_bytes_per_range,
        fan_out,
    )
    cut = rows.select(
        "row.*", _remove_spans(col("row.text"), whole_characters=False).alias("cut")
    )
    return cut.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "cut.spans",
        "cut.kept",
    )


def remove_repeats(
    documents: DataFrame,
    length: int,
    text_bytes_per_range: int = TEXT_BYTES_PER_RANGE,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """The documents without the spans of :func:`find_repeats`, and without any character that a span cuts through.

    A document that loses all its words goes. One without spans, such as a null or empty one, stays as it is.
    """
    rows = _with_spans(documents, length, text_bytes_per_range, fan_out)
    kept = _remove_spans(
        when(isnotnull("spans"), col("row.text")), whole_characters=True
    )["kept"]
    rows = rows.select("row", kept.cast("string").alias("kept"))
    return corpus.unpack_with_text(
        rows.where(isnull("kept") | col("kept").rlike(corpus.WORD)), col("kept")
    )


def _with_spans(
    documents: DataFrame, length: int, text_bytes_per_range: int, fan_out: int
) -> DataFrame:
    """Each folded row with its repeated ``spans``, which may overlap and are null if there are none."""
    if length < anchors.MIN_WINDOW_LENGTH:
        raise ValueError(
            f"length must be at least {anchors.MIN_WINDOW_LENGTH}, not {length}"
        )
    texts = documents.select(*corpus.content_key(), corpus.text_bytes())
    n_bytes = corpus.total_bytes(documents)
    n_ranges = math.ceil(n_bytes / text_bytes_per_range)
    network = ButterflyNetwork.over(
        max(n_ranges, compute_shuffle_partitions(documents.sparkSession)), fan_out
    )
    ranges = _build_range_partitioner(texts, n_bytes, network, length)

    def merge(parcels: pa.Table) -> pa.Table:
        return _find_spans_in_range(parcels, length)

    marked = hot_key_join(
        texts, _find_unique_anchors(texts, length), CONTENT_KEY, "id_key", "left"
    )
    parcels = marked.mapInArrow(
        partial(_build_initial_messages, length=length, ranges=ranges), _MESSAGE_SCHEMA
    )
    for hop in range(1, network.n_hops):
        parcels = _relay_messages(parcels, ranges, hop)
    spans = network.delivered(parcels).applyInArrow(merge, _SPAN_SCHEMA)
    by_document = spans.groupBy(*CONTENT_KEY).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    rows = documents.select(*corpus.content_key(), corpus.pack_row())
    return hot_key_join(
        rows,
        corpus.materialize_and_free_shuffles(by_document),
        CONTENT_KEY,
        "id_key",
        "left",
    )


def _find_unique_anchors(texts: DataFrame, length: int) -> DataFrame:
    """For each document, the places of the anchors whose key occurs nowhere else."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            for found in anchors.iter_segments(data, offsets, length):
                hashes = anchors.key_hashes(data, found.anchors, length)
                hashes, first, counts = np.unique(
                    hashes, return_index=True, return_counts=True
                )
                owners = found.texts[first]
                place = pa.array(
                    found.anchors[first] - offsets[owners], pa.int32(), mask=counts > 1
                )
                origin = {name: batch[name].take(owners) for name in CONTENT_KEY}
                yield pa.record_batch({"hash": hashes, **origin, "place": place})

    keys = texts.mapInArrow(
        count_keys, "hash long, id_key long, text_key long, place int"
    )
    counted = keys.groupBy("hash").agg(
        count("*").alias("n"), *(F.min(name).alias(name) for name in keys.columns[1:])
    )
    lone = counted.where((col("n") == 1) & isnotnull("place"))
    return (
        lone.repartition(*CONTENT_KEY)
        .groupBy(*CONTENT_KEY)
        .agg(collect_list("place").alias("lone"))
    )


@dataclass(frozen=True)
class _RangePartitioner:
    """Where suffixes are merged. Splitters are whole keys, so suffixes that could match meet in one range."""

    network: ButterflyNetwork
    key_length: int
    splitters: list[bytes]
    # Keys that would fill a range by themselves.
    crowded: frozenset[bytes]

    def of(self, suffix: bytes, before: bytes) -> int:
        key = suffix[: self.key_length]
        n_ranges = self.network.n_nodes
        if key in self.crowded:
            return zlib.crc32(before + suffix) % n_ranges
        # When there are more ranges than splitters can mark, the keys between two splitters are parted by hash.
        return (
            bisect_right(self.splitters, key) * n_ranges + zlib.crc32(key) % n_ranges
        ) // (len(self.splitters) + 1)


def _build_range_partitioner(
    texts: DataFrame, n_bytes: int, network: ButterflyNetwork, length: int
) -> _RangePartitioner:
    """Balance the ranges on a sample of distinct stretches, which does not change any result.

    The sample grows with the number of ranges and stays on the cluster, so that a crowded key is noticed however
    small its share of the corpus is. Only the splitters and the ``_MAX_CROWDED_KEYS`` most crowded are collected.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            found = {
                zlib.crc32(before + suffix): suffix[:n_key]
                for suffix, before, _ in _iter_suffixes(batch, length, [])
            }
            yield pa.record_batch(
                [pa.array(found, pa.int64()), pa.array(found.values(), pa.binary())],
                names,
            )

    n_key = anchors.key_length(length)
    names = ["draw", "key"]
    n_ranges = network.n_nodes
    n_parts = min(network.n_nodes, _MAX_SPLITTERS)
    some = texts.sample(
        min(1.0, n_ranges * _SAMPLES_PER_RANGE * _BYTES_PER_SAMPLE / max(n_bytes, 1)),
        seed=0,
    )
    drawn = materialize(some.mapInArrow(keys, "draw long, key binary").distinct())
    sample = sorted(
        bytes(row.key)
        for row in drawn.orderBy(names).limit(n_parts * _SAMPLES_PER_RANGE).collect()
    )
    splitters = (
        [sample[part * len(sample) // n_parts] for part in range(1, n_parts)]
        if sample
        else []
    )
    filling = (
        drawn.groupBy("key")
        .count()
        .where(col("count") > max(_SAMPLES_PER_RANGE, drawn.count() / n_ranges))
    )
    crowded = (
        filling.orderBy(desc("count"), "key")
        .limit(min(n_ranges, _MAX_HOT_KEYS))
        .collect()
    )
    return _RangePartitioner(
        network, n_key, splitters, frozenset(bytes(row.key) for row in crowded)
    )


def _iter_suffixes(
    batch: pa.RecordBatch, length: int, settled: list[Span]
) -> Iterator[Suffix]:
    """For each stretch but those of ``lone`` anchors: its bytes from the anchor on, those before it, and the anchor.

    Of copies that lie close together, only the first is given, and the spans of all are added to ``settled``.
    """
    data, offsets = flatten_bytes(batch["text"])
    raw = data.tobytes()
    wanted = np.ones(len(data), bool)
    if "lone" in batch.schema.names:
        lone = batch["lone"]
        wanted[
            offsets[lone.value_parent_indices().to_numpy()] + lone.flatten().to_numpy()
        ] = False
    id_keys, text_keys = (batch[name].to_numpy() for name in CONTENT_KEY)

    def located(texts: np.ndarray, *places: np.ndarray) -> Iterator[tuple]:
        columns = (
            id_keys[texts],
            text_keys[texts],
            *(place - offsets[texts] for place in places),
        )
        return zip(*(column.tolist() for column in columns))

    for found in anchors.iter_segments(data, offsets, length):
        distinct, copied = anchors.deduplicate_segments(
            data, found.where(wanted[found.anchors]), length
        )
        settled += located(copied.texts, copied.starts, copied.stops)
        origins = located(distinct.texts, distinct.anchors)
        for _, start, anchor, stop, origin in zip(
            *(column.tolist() for column in distinct), origins
        ):
            yield raw[anchor:stop], raw[start:anchor], origin


def _split_hot_keys(
    suffixes: Iterable[Suffix], length: int, crowded: frozenset[bytes]
) -> Iterator[Suffix]:
    """Replace each stretch of a crowded key by one for each of its windows, which can only match as a whole."""
    n_key = anchors.key_length(length)
    for suffix, before, origin in suffixes:
        if suffix[:n_key] not in crowded:
            yield suffix, before, origin
            continue
        for lead in range(length - len(suffix), len(before) + 1):
            yield suffix[: length - lead], before[len(before) - lead :], origin


def _build_initial_messages(
    batches: Iterator[pa.RecordBatch], length: int, ranges: _RangePartitioner
) -> Iterator[pa.RecordBatch]:
    settled: list[Span] = []
    bounded = rebatch_by_bytes(batches, _BATCH_BYTES)
    suffixes = chain.from_iterable(
        _iter_suffixes(batch, length, settled) for batch in bounded
    )
    for parcels in _parcels(
        _split_hot_keys(suffixes, length, ranges.crowded), ranges, None, 0
    ):
        yield pa.concat_batches([parcels, _build_span_messages(settled, ranges)])
        settled.clear()


def _relay_messages(
    parcels: DataFrame, ranges: _RangePartitioner, hop: int
) -> DataFrame:
    def pass_on(received: pa.Table) -> pa.Table:
        return _merge_and_forward(received, ranges, hop)

    return ranges.network.delivered(parcels).applyInArrow(pass_on, _MESSAGE_SCHEMA)


def _merge_and_forward(
    parcels: pa.Table, ranges: _RangePartitioner, hop: int
) -> pa.Table:
    """Merge the runs that a node on the way has received, and cut the result into runs for the next hop."""
    suffixes = (
        (suffix, before, origin) for _, suffix, (before, origin) in _merged(parcels)
    )
    onward = pa.Table.from_batches(
        _parcels(suffixes, ranges, parcels["node"][0].as_py(), hop)
    )
    return pa.concat_tables(
        [onward, parcels.filter(parcels["run"].is_null()).select(onward.column_names)]
    )


def _parcels(
    suffixes: Iterable[Suffix], ranges: _RangePartitioner, node: int | None, hop: int
) -> Iterator[pa.RecordBatch]:
    """The sorted runs of the distinct stretches, and the spans of those that occur more than once."""
    distinct: dict[tuple[bytes, bytes], Origin] = {}
    settled: set[Span] = set()
    for suffix, before, origin in suffixes:
        earlier = distinct.get((suffix, before))
        if earlier is None:
            distinct[suffix, before] = origin
        else:
            settled.update(
                _make_span(place, len(before), len(suffix))
                for place in (earlier, origin)
            )
        if len(distinct) + len(settled) >= _SUFFIXES_AT_ONCE:
            yield from _encode_messages(distinct, settled, ranges, node, hop)
            distinct, settled = {}, set()
    yield from _encode_messages(distinct, settled, ranges, node, hop)


def _encode_messages(
    distinct: dict[tuple[bytes, bytes], Origin],
    settled: set[Span],
    ranges: _RangePartitioner,
    node: int | None,
    hop: int,
) -> Iterator[pa.RecordBatch]:
    # A task that reads texts is no node, and goes by the key of its first text.
    sender = (
        next((text_key for _, text_key, _ in distinct.values()), 0)
        if node is None
        else node
    )
    owners = np.array(
        [ranges.of(suffix, before) for suffix, before in distinct], np.int64
    )
    runs = defaultdict(list)
    for to, ((suffix, before), origin) in zip(
        ranges.network.towards(owners, sender, hop).tolist(), distinct.items()
    ):
        runs[to].append((suffix, (before, origin)))
    coded = pa.array([encode_run(sorted(run)) for run in runs.values()], pa.binary())
    no_spans = dict.fromkeys(_SPAN_COLUMNS, pa.nulls(len(runs), pa.int64()))
    yield pa.record_batch(
        {"node": pa.array(runs, pa.int32()), "run": coded, **no_spans}
    )
    yield _build_span_messages(settled, ranges)


def _build_span_messages(
    settled: Iterable[Span], ranges: _RangePartitioner
) -> pa.RecordBatch:
    """Settled spans only pass through the merge, so any node will do."""
    spans = _spans_to_columns(_merge_spans(settled))
    anywhere = ((spans["text_key"] ^ spans["start"]) % ranges.network.n_nodes).astype(
        np.int32
    )
    return pa.record_batch(
        {"node": anywhere, "run": pa.nulls(len(anywhere), pa.binary()), **spans}
    )


def _merged(parcels: pa.Table) -> Iterator[Entry]:
    return merge_runs([read_run(run) for run in parcels["run"].drop_null().to_pylist()])


def _find_spans_in_range(parcels: pa.Table, length: int) -> pa.Table:
    n_key = anchors.key_length(length)
    found = [parcels.select(_SPAN_COLUMNS).drop_null()]
    held: list[Entry] = []
    for entry in _merged(parcels):
        if len(held) >= _SUFFIXES_AT_ONCE and entry[0] < n_key:
            found.append(pa.table(_spans_to_columns(_iter_matched_spans(held, length))))
            held = []
        held.append(entry)
    found.append(pa.table(_spans_to_columns(_iter_matched_spans(held, length))))
    return pa.concat_tables(found)


def _iter_matched_spans(entries: list[Entry], length: int) -> Iterator[Span]:
    """For sorted suffixes, the span that the repeated windows of each cover. They all hold the anchor, so it is one."""
    if not entries:
        return
    shared_after = np.array([shared for shared, _, _ in entries])
    keys = np.cumsum(shared_after < anchors.key_length(length)).tolist()
    backwards = sorted(
        zip(keys, (before[::-1] for _, _, (before, _) in entries), range(len(entries)))
    )
    order = np.array([place for _, _, place in backwards])
    shared_before = np.array(
        [
            -1,
            *(
                common_prefix(a[1], b[1]) if a[0] == b[0] else -1
                for a, b in pairwise(backwards)
            ),
        ]
    )

    reach_before, reach_after = np.zeros((2, len(entries)), np.int64)
    for lead in range(shared_before.max() + 1):
        # Suffixes are numbered alike if they share these many bytes. Equal windows have both numbers in common.
        opens = shared_before < lead
        matched = np.flatnonzero(~(opens & np.append(opens[1:], True)))
        places = order[matched]
        windows = (
            np.cumsum(opens[matched]) * len(entries)
            + np.cumsum(shared_after < length - lead)[places]
        )
        by_window = np.argsort(windows, kind="stable")
        twins = np.flatnonzero(np.diff(windows[by_window]) == 0)
        repeated = places[by_window[np.concatenate([twins, twins + 1])]]
        reach_before[repeated] = lead
        reach_after[repeated] = np.maximum(reach_after[repeated], length - lead)
    for (_, _, (_, origin)), before, after in zip(
        entries, reach_before.tolist(), reach_after.tolist()
    ):
        if after:
            yield _make_span(origin, before, after)


def _make_span(origin: Origin, before: int, after: int) -> Span:
    id_key, text_key, place = origin
    return id_key, text_key, place - before, place + after


def _spans_to_columns(spans: Iterable[Span]) -> dict[str, np.ndarray]:
    return dict(
        zip(
            _SPAN_COLUMNS,
            np.array(list(spans), np.int64).reshape(-1, len(_SPAN_COLUMNS)).T,
        )
    )


def _merge_spans(spans: Iterable[tuple]) -> list[tuple]:
    """Join the spans that overlap or touch. A span ends with its start and stop; what comes before names its text."""
    united: list[tuple] = []
    for span in sorted(spans):
        if not united or united[-1][:-2] != span[:-2] or united[-1][-1] < span[-2]:
            united.append(span)
        elif united[-1][-1] < span[-1]:
            united[-1] = (*united[-1][:-1], span[-1])
    return united


def _remove_spans(text: Column, whole_characters: bool) -> Column:
    """A struct of the united ``spans`` and the bytes of a text that are ``kept``, null for a null text."""

    def cut_one(
        raw: bytes | None, spans: list[tuple[int, int]]
    ) -> tuple[list, bytes | None]:
        spans = _merge_spans(spans)
        if not spans:
            return spans, raw
        bounds = [0, *(bound for span in spans for bound in span), len(raw)]
        parts = [raw[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
        return spans, b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        bounds = zip(
            *(column.to_numpy().tolist() for column in spans.flatten().flatten())
        )
        each = (
            [next(bounds) for _ in range(n)]
            for n in spans.value_lengths().fill_null(0).to_pylist()
        )
        result = pa.struct({"spans": spans.type, "kept": pa.binary()})
        cut_texts = pa.array(list(map(cut_one, texts.to_pylist(), each)), result)
        release_unused_memory()
        return cut_texts

    # Marked nondeterministic, it is not evaluated a second time for a filter on its result.
    function = arrow_udf(
        cut, f"struct<spans: {_SPAN_ARRAY_TYPE}, kept: binary>"
    ).asNondeterministic()
    return function(text.cast("binary"), col("spans"))
