"""Link 64-bit fingerprints within a Hamming distance, using the general pigeonhole principle (Qin et al., 2018).

Split the bits into ``m`` parts and assign each a threshold of at least -1, summing to ``distance - m + 1``. Any two
fingerprints within ``distance`` are then within the threshold on at least one part. Thresholds are allocated per
fingerprint, so it can skip (-1) the parts where its value is a hot key and probe a larger radius in the others.
Correlated bits are grouped together, which confines the skew to a few parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from shelfcast.cluster import materialize, create_small_df
from shelfcast.functions.numeric import int_array_literal

FINGERPRINT_BITS = 64
MAX_DISTANCE = 4

# Exact counts are kept for this many of the most common part values; the rest are assumed uniformly distributed.
_MAX_COMMON_VALUES = 200_000
_MIN_COMMON_COUNT = 4
# Fall back to midpoint linking if the best thresholds cost more than this multiple of enumerating the midpoints.
_CROWDING = 4


def find_hamming_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) between fingerprints that differ in at most ``distance`` bits.

    The edges yield the same connected components as the full set of such pairs. The input must be a materialized table
    of distinct ``fingerprint`` values. Cost estimates affect only performance, not correctness.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(
            f"distance must be between 0 and {MAX_DISTANCE}, not {distance}"
        )
    spark = fingerprints.sparkSession
    n_fingerprints, correlation = _bit_correlation(fingerprints)
    parts = group_bits(correlation, part_count(n_fingerprints, distance))

    fingerprint = col("fingerprint")
    values = [fingerprint.bitwiseAND(_to_bitmask(part)) for part in parts]
    index_df = fingerprints.select(
        fingerprint.alias("other"), posexplode(array(*values)).alias("part", "value")
    )
    counts_df = (
        index_df.groupBy("part", "value")
        .count()
        .where(col("count") >= _MIN_COMMON_COUNT)
    )
    common_values = (
        counts_df.orderBy(desc("count"), "part", "value")
        .limit(_MAX_COMMON_VALUES)
        .collect()
    )
    estimator = ProbeCostEstimator.of(parts, n_fingerprints, distance, common_values)

    def count_probes(batch: pa.Array) -> pa.Array:
        probe_counts = estimator.probe_counts(batch.to_numpy())
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(parts), probe_counts.ravel()
        )

    plan_df = materialize(
        fingerprints.withColumn(
            "n_probes", arrow_udf(count_probes, "array<int>")(fingerprint)
        )
    )
    probes = [
        _build_probes(part_idx, value, estimator.flips[part_idx])
        for part_idx, value in enumerate(values)
    ]
    probes_df = plan_df.select(fingerprint, inline(concat(*probes)))

    # Values whose count exceeds the cost limit are never probed, so drop these hot keys from the index.
    hot_keys_df = create_small_df(
        spark,
        [row[:2] for row in common_values if row["count"] > estimator.limit],
        "part int, value long",
    )
    candidates_df = probes_df.join(
        index_df.join(broadcast(hot_keys_df), ["part", "value"], "left_anti"),
        ["part", "value"],
    )
    verified_df = candidates_df.where(
        _hamming_distance(fingerprint, col("other")).between(1, distance)
    )
    fallback_df = plan_df.where(array_max("n_probes") == 0)
    return verified_df.select("fingerprint", "other").unionByName(
        _find_midpoint_links(fallback_df, distance)
    )


def part_count(n_fingerprints: int, distance: int) -> int:
    """Return the number of parts that minimizes probes and candidates for uniformly distributed fingerprints."""

    def estimate_cost(n_parts: int) -> float:
        width = FINGERPRINT_BITS // n_parts
        thresholds = [
            (distance + 1 + part_idx) // n_parts - 1 for part_idx in range(n_parts)
        ]
        return sum(_hamming_ball_size(width, threshold) for threshold in thresholds) * (
            1 + n_fingerprints / 2**width
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_bits(correlation: np.ndarray, n_parts: int) -> list[list[int]]:
    """Greedily group correlated bits into near-equal parts, seeding each with the most correlated unassigned bit."""
    affinity = np.abs(correlation) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for parts_left in range(n_parts, 0, -1):
        part: list[int] = []
        for _ in range(len(unassigned) // parts_left):
            part.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        parts.append(sorted(part))
    return parts


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's minimum-cost thresholds and their cost, using dynamic programming over the parts.

    ``costs[part][row, t + 1]`` is the cost of threshold ``t``, from -1 up to the distance.
    """
    n_rows, n_levels = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        # For each budget, compute the total cost of allocating 0, 1, ... of its levels to this part.
        totals = [
            min_costs[:, budget::-1] + cost[:, : budget + 1]
            for budget in range(n_levels)
        ]
        choices.append(np.stack([total.argmin(axis=1) for total in totals], axis=1))
        min_costs = np.stack([total.min(axis=1) for total in totals], axis=1)
    levels = []
    remaining = np.full(n_rows, n_levels - 1)
    for choice in reversed(choices):
        levels.append(choice[np.arange(n_rows), remaining])
        remaining = remaining - levels[-1]
    return np.stack([remaining, *reversed(levels)], axis=1) - 1, min_costs[:, -1]


@dataclass(frozen=True)
class ProbeCostEstimator:
    """Estimates the cost of each threshold for a fingerprint, measured in probes and candidates."""

    parts: list[list[int]]
    distance: int
    limit: int
    # Per part: the bit-flip masks that fit within the cost limit, ordered by popcount.
    flips: list[np.ndarray]
    # Per part: the sorted common values and their counts.
    common: list[np.ndarray]
    # Per part: the expected count of any other value.
    usual: list[float]

    @classmethod
    def of(
        cls,
        parts: list[list[int]],
        n_fingerprints: int,
        distance: int,
        common_values: Sequence[tuple],
    ) -> ProbeCostEstimator:
        """Build an estimator from the (part, value, count) rows in ``common_values``."""
        limit = _CROWDING * _hamming_ball_size(
            FINGERPRINT_BITS, math.ceil(distance / 2)
        )
        max_radii = [
            max(
                t
                for t in range(distance + 1)
                if _hamming_ball_size(len(part), t) <= limit
            )
            for part in parts
        ]
        table = np.array(sorted(common_values), np.int64).reshape(-1, 3)
        common_by_part = [
            table[table[:, 0] == part_idx, 1:].T.copy()
            for part_idx in range(len(parts))
        ]
        expected_counts = [n_fingerprints / 2 ** len(part) for part in parts]
        return cls(
            parts,
            distance,
            limit,
            list(map(_flip_masks, parts, max_radii)),
            common_by_part,
            expected_counts,
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's optimal threshold per part, or all -1 if the cost exceeds the limit."""
        thresholds, cost = allocate_thresholds(
            [self._costs(part_idx, fingerprints) for part_idx in range(len(self.parts))]
        )
        thresholds[cost > self.limit] = -1
        return thresholds

    def probe_counts(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the number of flip masks to probe per fingerprint and part under the optimal thresholds."""
        ball_sizes = [
            [_hamming_ball_size(len(part), t) for t in range(-1, self.distance + 1)]
            for part in self.parts
        ]
        return np.array(ball_sizes, np.int32)[
            np.arange(len(self.parts)), self.thresholds(fingerprints) + 1
        ]

    def _costs(self, part_idx: int, fingerprints: np.ndarray) -> np.ndarray:
        common_values, counts = self.common[part_idx]
        values = fingerprints & _to_bitmask(self.parts[part_idx])
        costs = np.full((len(values), self.distance + 2), np.inf)
        costs[:, 0] = total = np.zeros(len(values))
        for mask in self.flips[part_idx]:
            total += 1 + self.usual[part_idx]
            if len(common_values):
                positions = np.minimum(
                    np.searchsorted(common_values, values ^ mask),
                    len(common_values) - 1,
                )
                total += np.where(
                    common_values[positions] == values ^ mask,
                    counts[positions] - self.usual[part_idx],
                    0,
                )
            costs[:, np.bitwise_count(mask.view(np.uint64)) + 1] = total
        return costs


def _build_probes(part_idx: int, value: Column, masks: np.ndarray) -> Column:
    probe_masks = F.slice(
        int_array_literal(masks, "bigint"), 1, col("n_probes")[part_idx]
    )
    part = lit(part_idx).alias("part")
    return transform(
        probe_masks, lambda mask: struct(part, value.bitwiseXOR(mask).alias("value"))
    )


def _find_midpoint_links(fallback_df: DataFrame, distance: int) -> DataFrame:
    """Link fingerprints that exceed the probe cost limit to one another, without pairwise comparison.

    Two fingerprints within ``distance`` share a midpoint at most ``distance // 2`` bits from one and at most the
    remaining distance from the other. Fingerprints are grouped by midpoint and linked to the smallest one within
    ``distance // 2`` of it. The distance bounds the group size. Links to fingerprints within the cost limit are found
    by those fingerprints' own probes.
    """
    fingerprint = col("fingerprint")
    inner_radius = distance // 2
    masks = explode(
        int_array_literal(
            _flip_masks(range(FINGERPRINT_BITS), distance - inner_radius), "bigint"
        )
    ).alias("flip")
    by_midpoint = fallback_df.select(fingerprint, masks).groupBy(
        fingerprint.bitwiseXOR(col("flip"))
    )
    representative = F.min(when(bit_count("flip") <= inner_radius, fingerprint))
    groups_df = by_midpoint.agg(
        representative.alias("other"), collect_list(fingerprint).alias("members")
    )
    groups_df = groups_df.where(isnotnull("other") & (size("members") > 1))
    return groups_df.select(explode("members").alias("fingerprint"), "other")


def _bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the correlation matrix of their bits."""

    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrence = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1), np.int64)
        for batch in batches:
            bits = np.ones((len(batch), FINGERPRINT_BITS + 1))
            bits[:, :FINGERPRINT_BITS] = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)
                & 1
            )
            cooccurrence += (bits.T @ bits).astype(np.int64)
        cells = np.flatnonzero(cooccurrence)
        yield pa.record_batch({"cell": cells, "n": cooccurrence.ravel()[cells]})

    cooccurrence = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
    for cell, n in (
        fingerprints.mapInArrow(count_bit_pairs, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .collect()
    ):
        cooccurrence.flat[cell] = n
    n_fingerprints = int(cooccurrence[FINGERPRINT_BITS, FINGERPRINT_BITS])
    joint_probs = cooccurrence[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(
        n_fingerprints, 1
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    return n_fingerprints, np.divide(
        covariance, std_products, out=np.zeros_like(covariance), where=std_products > 0
    )


def _hamming_distance(first: Column, second: Column) -> Column:
    return bit_count(first.bitwiseXOR(second))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, n_flipped) for n_flipped in range(radius + 1))


def _flip_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return all masks that set at most ``radius`` of the given bits, ordered by popcount."""
    return np.array(
        [
            _to_bitmask(subset)
            for n in range(radius + 1)
            for subset in combinations(bits, n)
        ],
        np.int64,
    )


def _to_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
