"""Compute, for each sender, the total count of its 64- or 128-bit keys across all other senders.

Keys and counts are routed through a butterfly network to the nodes that own their key ranges, and are aggregated at
every hop. The totals return along the same path without the keys, since a reply preserves the order of its request.
This is the sparse all-reduce of Zhao and Canny, "Kylix" (2014).

An intermediate node stores a receipt for each request: the positions of its keys among those that the node forwards.
That takes a few bits per key and is all that the return path needs, so keys cross each hop once and no hop is recomputed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.cluster import create_scratch_folder
from shelfcast.llm import corpus
from shelfcast.llm.batches import lengths_to_offsets
from shelfcast.llm.butterfly import ButterflyNetwork

# ``gaps`` holds the delta-encoded first 64 bits of the keys. ``tails`` holds any remaining 64 bits, without delta encoding.
REQUEST_SCHEMA = "node int, sender long, gaps binary, tails binary, counts binary"
_REPLY_SCHEMA = "node int, sender long, counts binary"
# A forwarded request or a receipt, by ``kind``. A receipt holds delta-encoded key positions and the node's other senders' counts.
_RELAY_SCHEMA = f"{REQUEST_SCHEMA}, kind string"
_ONWARD, _RECEIPT = "onward", "receipt"


def build_requests(
    sender: int,
    keys: np.ndarray,
    counts: np.ndarray,
    network: ButterflyNetwork,
    hop: int = 0,
) -> pa.Table:
    """Partition a sender's keys and counts into one request per destination node.

    Each key is an unsigned 64-bit integer or a row of two. ``keys`` must be non-empty and sorted by the first 32 bits.
    """
    heads, *tails = keys.reshape(len(keys), -1).T
    owners = ((heads >> 32) * np.uint64(network.n_nodes) >> 32).astype(np.int32)
    nodes = network.towards(owners, sender, hop)
    offsets = np.flatnonzero(np.diff(nodes, prepend=-1))
    compressed_tails = (
        map(compress_integers, np.split(tails[0], offsets[1:]))
        if tails
        else [None] * len(offsets)
    )
    return pa.table(
        {
            "node": nodes[offsets],
            "sender": np.full(len(offsets), sender),
            "gaps": [_delta_encode(chunk) for chunk in np.split(heads, offsets[1:])],
            "tails": pa.array(compressed_tails, pa.binary()),
            "counts": [
                compress_integers(chunk) for chunk in np.split(counts, offsets[1:])
            ],
        }
    )


def exchange_counts(
    requests: DataFrame, network: ButterflyNetwork
) -> tuple[DataFrame, int]:
    """Return the materialized replies to each ``sender`` and the number of distinct keys with a positive total.

    The requests are read once. Each hop's keys are removed from storage as soon as the next hop completes.
    """
    spark = requests.sparkSession
    scratch = create_scratch_folder(spark)

    def read_hop(hop: int, kind: str) -> DataFrame:
        return (
            spark.read.schema(_RELAY_SCHEMA)
            .parquet(scratch / f"hop{hop}")
            .where(col("kind") == kind)
            .drop("kind")
        )

    for hop in range(1, network.n_hops):
        with corpus.shuffle_cleanup_scope(
            _relay_requests(requests, network, hop)
        ) as relayed:
            relayed.write.parquet(scratch / f"hop{hop}", partitionBy="kind")
        scratch.remove(f"hop{hop - 1}/kind={_ONWARD}")
        requests = read_hop(hop, _ONWARD)
    replies = corpus.materialize_and_free_shuffles(
        network.delivered(requests).applyInArrow(
            _build_owner_replies, f"{_REPLY_SCHEMA}, n_seen long"
        )
    )
    scratch.remove(f"hop{network.n_hops - 1}/kind={_ONWARD}")
    n_seen = replies.agg(F.sum("n_seen")).first()[0] or 0
    replies = replies.drop("n_seen")
    for hop in reversed(range(1, network.n_hops)):
        answers = network.delivered(
            replies.withColumn("sender", col("sender").cast("int")), "sender"
        )
        receipts = network.delivered(read_hop(hop, _RECEIPT))
        replies = corpus.materialize_and_free_shuffles(
            receipts.cogroup(answers).applyInArrow(_relay_replies, _REPLY_SCHEMA)
        )
    scratch.release()
    return replies, n_seen


def decode_remote_counts(replies: pa.Table) -> np.ndarray:
    """Decode all replies to one sender into the other senders' total count for each of its keys, in request order."""
    return np.concatenate(
        [
            np.empty(0, np.int64),
            *map(decompress_integers, replies.sort_by("node")["counts"].to_pylist()),
        ]
    )


def _relay_requests(
    requests: DataFrame, network: ButterflyNetwork, hop: int
) -> DataFrame:
    """Build each node's receipts and next-hop requests, which hold the distinct keys it received and their totals."""

    def merge_and_forward(received: pa.Table) -> pa.Table:
        key_counts = _KeyCounts(received)
        order = np.argsort(key_counts.keys[:, 0])
        positions = np.empty(len(order), np.uint64)
        positions[order] = np.arange(len(order))
        forwarded = build_requests(
            received["node"][0].as_py(),
            key_counts.keys[order],
            key_counts.totals[order],
            network,
            hop,
        )
        gaps = [_delta_encode(positions[codes]) for codes in key_counts.asked]
        null_tails = pa.nulls(len(received), pa.binary())
        receipts = pa.table(
            [
                received["node"],
                received["sender"],
                gaps,
                null_tails,
                key_counts.others(),
            ],
            forwarded.schema,
        )
        tables_by_kind = {_ONWARD: forwarded, _RECEIPT: receipts}
        return pa.concat_tables(
            table.append_column("kind", pa.repeat(kind, len(table)))
            for kind, table in tables_by_kind.items()
        )

    return network.delivered(requests).applyInArrow(merge_and_forward, _RELAY_SCHEMA)


def _build_owner_replies(received: pa.Table) -> pa.Table:
    """Build an owner node's replies. The first row's ``n_seen`` is the number of its keys with a nonzero total."""
    key_counts = _KeyCounts(received)
    n_seen = np.zeros(len(received), np.int64)
    n_seen[0] = np.count_nonzero(key_counts.totals)
    routing_columns = {name: received[name] for name in ("node", "sender")}
    return pa.table(routing_columns | {"counts": key_counts.others(), "n_seen": n_seen})


def _relay_replies(receipts: pa.Table, answers: pa.Table) -> pa.Table:
    """Build an intermediate node's replies by adding the downstream nodes' counts to the local counts in its receipts."""
    remote_counts = decode_remote_counts(answers)
    receipt_rows = zip(receipts["gaps"].to_pylist(), receipts["counts"].to_pylist())
    counts = [
        compress_integers(
            decompress_integers(local_counts)
            + remote_counts[decompress_integers(gaps).cumsum()]
        )
        for gaps, local_counts in receipt_rows
    ]
    return receipts.select(["node", "sender"]).append_column("counts", pa.array(counts))


class _KeyCounts:
    """One node's requests aggregated by key: distinct ``keys``, their ``totals``, and each request's key indices (``asked``)."""

    def __init__(self, requests: pa.Table) -> None:
        self._counts = [
            decompress_integers(blob.as_py()) for blob in requests["counts"]
        ]
        codes, heads = pd.factorize(
            np.concatenate(
                [
                    decompress_integers(blob.as_py()).cumsum()
                    for blob in requests["gaps"]
                ]
            )
        )
        self.keys = heads.view(np.uint64)[:, None]
        if not requests["tails"].null_count:
            tail_codes, tails = pd.factorize(
                np.concatenate(
                    [decompress_integers(blob.as_py()) for blob in requests["tails"]]
                )
            )
            codes, pairs = pd.factorize(codes * len(tails) + tail_codes)
            self.keys = np.column_stack(
                [heads[pairs // len(tails)], tails[pairs % len(tails)]]
            ).view(np.uint64)
        self.totals = np.zeros(len(self.keys), np.int64)
        np.add.at(self.totals, codes, np.concatenate(self._counts))
        self.asked = np.split(
            codes,
            lengths_to_offsets(np.array([len(counts) for counts in self._counts]))[
                1:-1
            ],
        )

    def others(self) -> pa.Array:
        """Return each request's key totals minus its own counts, compressed. The differences are mostly zeros."""
        return pa.array(
            [
                compress_integers(self.totals[codes] - counts)
                for codes, counts in zip(self.asked, self._counts)
            ]
        )


def _delta_encode(values: np.ndarray) -> bytes:
    return compress_integers(np.diff(values, prepend=np.uint64(0)))


def compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative 64-bit integers one byte plane at a time, omitting all-zero high-order planes."""
    n_planes = max(1, -(-int(values.max()).bit_length() // 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:n_planes]
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([n_planes]), *blocks, stream.flush()])


def decompress_integers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()
