"""Butterfly routing for all-to-all exchanges.

With direct routing, the number of messages grows quadratically with corpus size, until each holds a single item and
can no longer be compressed. In a butterfly network, a sender writes to a bounded number of nodes, and each node
aggregates its input before forwarding it. Messages stay large, and an item common to all senders reaches a node only
about ``width`` times. Each hop is one ordinary shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import count

import numpy as np
import xxhash
from pyspark.sql import DataFrame, GroupedData

from shelfcast.cluster import compute_shuffle_partitions

# Supports about a million nodes in two hops, or a billion in three.
FAN_OUT = 1024


@dataclass(frozen=True)
class ButterflyNetwork:
    """A network whose node ids have ``n_hops`` base-``width`` digits. Each hop sets the next digit to the target's."""

    width: int
    n_hops: int

    @classmethod
    def over(cls, n_nodes: int, fan_out: int = FAN_OUT) -> ButterflyNetwork:
        """Build a network of at least ``n_nodes`` nodes, at most ``fan_out`` wide, minimizing hops and then width."""
        if fan_out < 2:
            raise ValueError(f"fan_out must be at least 2, not {fan_out}")
        n_hops = next(n for n in count(1) if fan_out**n >= n_nodes)
        return cls(
            bisect_left(
                range(fan_out + 1), n_nodes, lo=1, key=lambda width: width**n_hops
            ),
            n_hops,
        )

    @property
    def n_nodes(self) -> int:
        return self.width**self.n_hops

    def towards(
        self, target: int | np.ndarray, sender: int, hop: int
    ) -> int | np.ndarray:
        """Return the next node on the route to ``target``. On hop 0, ``sender`` is any 64-bit id, not a node id."""
        source = (
            sender if hop else xxhash.xxh32_intdigest(sender.to_bytes(8, signed=True))
        )
        stride = self.width ** (self.n_hops - 1 - hop)
        return target // stride * stride + source % stride

    def delivered(self, messages: DataFrame, node_col: str = "node") -> GroupedData:
        """Group messages by node. The groups are few and large, so they are assigned to partitions round-robin."""
        return messages.repartitionById(
            compute_shuffle_partitions(messages.sparkSession, self.n_nodes), node_col
        ).groupBy(node_col)
