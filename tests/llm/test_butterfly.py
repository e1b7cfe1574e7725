from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.butterfly import ButterflyNetwork
from shelfcast.llm.count_exchange import (
    REQUEST_SCHEMA,
    decode_remote_counts,
    exchange_counts,
    build_requests,
)


@given(st.integers(0, 3000), st.integers(2, 60), st.integers(-(2**63), 2**63 - 1))
def test_routing_reaches_every_owner_within_fan_out_limit(n_nodes, fan_out, sender):
    network = ButterflyNetwork.over(n_nodes, fan_out)
    assert network.n_nodes >= max(n_nodes, 1)
    owners_by_node = {sender: np.arange(network.n_nodes)}
    for hop in range(network.n_hops):
        routes = [
            (owners, network.towards(owners, node, hop))
            for node, owners in owners_by_node.items()
        ]
        assert all(len(set(next_nodes)) <= fan_out for _, next_nodes in routes)
        owners_by_node = {
            int(node): owners[next_nodes == node]
            for owners, next_nodes in routes
            for node in set(next_nodes)
        }
    assert {node: owners.tolist() for node, owners in owners_by_node.items()} == {
        n: [n] for n in range(network.n_nodes)
    }


def test_hop_count_grows_logarithmically_with_node_count():
    networks = [
        ButterflyNetwork.over(n_nodes) for n_nodes in (90, 1024, 1025, 16_000_000)
    ]
    assert networks == [
        ButterflyNetwork(90, 1),
        ButterflyNetwork(1024, 1),
        ButterflyNetwork(33, 2),
        ButterflyNetwork(252, 3),
    ]
    with pytest.raises(ValueError, match="fan_out"):
        ButterflyNetwork.over(5, fan_out=1)


def test_each_sender_receives_summed_remote_counts(spark):
    network = ButterflyNetwork(width=3, n_hops=3)
    rng = np.random.default_rng(0)
    # The first two keys differ only in their low 32 bits, and the last key is shared by every sender.
    key_pool = np.array(
        [5, 4, *np.sort(rng.integers(2**32, 2**64 - 1, 300, np.uint64)), 2**64 - 1],
        np.uint64,
    )
    counts_by_sender, totals = {}, Counter()
    for sender in range(-3 << 33, 37 << 33, 1 << 33):
        keys = np.append(
            key_pool[:-1][rng.random(len(key_pool) - 1) < rng.random() / 4],
            key_pool[-1],
        )
        counts_by_sender[sender] = keys, rng.integers(0, 2, len(keys)) << rng.integers(
            0, 40
        )
        totals.update(dict(zip(*counts_by_sender[sender])))

    requests = pa.concat_tables(
        build_requests(sender, *key_counts, network)
        for sender, key_counts in counts_by_sender.items()
    )
    replies, n_seen = exchange_counts(spark.createDataFrame(requests), network)
    replies = replies.toArrow()
    assert len(replies) == len(requests) <= 3 * len(counts_by_sender) and n_seen == len(
        +totals
    )
    for sender, (keys, local_counts) in counts_by_sender.items():
        remote_counts = decode_remote_counts(
            replies.filter(pc.field("sender") == sender)
        )
        assert (local_counts + remote_counts).tolist() == [totals[key] for key in keys]


def test_multi_hop_exchange_keeps_wide_keys_distinct_and_computes_requests_once(spark):
    network = ButterflyNetwork(width=2, n_hops=3)
    n_reads = spark.sparkContext.accumulator(0)
    keys = np.array([[7, 1], [7, 2], [2**63, 1]], np.uint64)
    counts_by_sender = {
        0: (keys, np.array([1, 10, 100])),
        1: (keys[1:], np.array([20, 200])),
        2: (keys[:1], np.array([3])),
    }

    def generate_requests(batches):
        for sender in (
            sender for batch in batches for sender in batch["id"].to_pylist()
        ):
            n_reads.add(1)
            yield from build_requests(
                sender, *counts_by_sender[sender], network
            ).to_batches()

    replies, n_seen = exchange_counts(
        spark.range(len(counts_by_sender)).mapInArrow(
            generate_requests, REQUEST_SCHEMA
        ),
        network,
    )
    actual = [
        decode_remote_counts(replies.where(f"sender = {sender}").toArrow()).tolist()
        for sender in counts_by_sender
    ]
    assert (
        actual == [[3, 20, 200], [10, 100], [1]]
        and n_seen == 3
        and n_reads.value == len(counts_by_sender)
    )
