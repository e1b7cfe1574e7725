"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shelfcast.cluster import materialize, create_scratch_folder
from shelfcast.llm.batches import chunk_by_bytes
from shelfcast.operators.joins import ROWS_PER_SALT, hot_key_join

# Size of the edge batch that a task contracts at once.
_BATCH_BYTES = 16 << 20


def find_component_roots(
    edge_list: DataFrame, edges_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Map each non-root ``node`` of a two-column numeric edge list to its ``root``, the minimum id in its component.

    A node's neighbours are never collected: they are only reduced to their minimum before the shuffle, or joined with
    it row by row. That join salts high-degree nodes into buckets of about ``edges_per_salt`` edges, so a giant
    component causes no skew. Each task also contracts its local edges, which saves iterations. Every iteration is
    materialized to shared storage and releases the previous one.
    """
    endpoints = [col(name).cast("long") for name in edge_list.columns]
    scratch = create_scratch_folder(edge_list.sparkSession)
    edges = materialize(
        _contract_edges(edge_list.select(greatest(*endpoints), least(*endpoints))),
        scratch,
    )
    while not _is_star_forest(edges):
        prev_scratch = scratch
        scratch = create_scratch_folder(edge_list.sparkSession)
        edges = materialize(_large_star(edges, edges_per_salt), scratch)
        edges = materialize(
            _contract_edges(_small_star(edges, edges_per_salt)), scratch
        )
        prev_scratch.release()
    return edges


def with_min_neighbour(
    edges: DataFrame, endpoint_col: str, edges_per_salt: int
) -> DataFrame:
    """Add ``least``, the minimum lower-id neighbour of each edge's ``endpoint_col`` node, or null if it has none."""
    min_neighbours = edges.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("root").alias("least")
    )
    return hot_key_join(
        edges,
        min_neighbours,
        [endpoint_col],
        "node" if endpoint_col == "root" else "root",
        "left",
        edges_per_salt,
    )


def _large_star(edges: DataFrame, edges_per_salt: int) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint."""
    return with_min_neighbour(edges, "root", edges_per_salt).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame, edges_per_salt: int) -> DataFrame:
    """Connect each node and all its lower-id neighbours to the minimum of those neighbours."""
    node = when(col("root") != col("least"), col("root")).otherwise(col("node"))
    return with_min_neighbour(edges, "node", edges_per_salt).select(
        node.alias("node"), col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("degree")
    )
    return degrees.where((col("is_upper") == 1) & (col("degree") > 1)).isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and replace each size-limited batch with a star forest that has the same components."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_bytes(batches, lambda batch: batch.nbytes, _BATCH_BYTES):
            nodes, endpoints = np.unique(
                np.array(pa.concat_batches(chunk).columns), return_inverse=True
            )
            roots = np.arange(len(nodes))
            endpoints = endpoints.reshape(2, -1)
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes[non_roots], "root": nodes[roots[non_roots]]}
            )

    return (
        edges.toDF("node", "root")
        .distinct()
        .mapInArrow(contract_partition, "node long, root long")
    )
