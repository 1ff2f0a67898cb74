"""Hamming distance self-join of 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into ``m`` partitions and assign each a search radius of at least -1, such that the
radii sum to ``distance - m + 1``. Any two fingerprints within the distance are then within the
radius in at least one partition (Qin et al., 2018). A radius of -1 skips the partition.

Every such allocation finds all pairs, so each fingerprint uses the one with the lowest estimated
cost, across layouts of 1 to ``distance + 1`` partitions. Large near-duplicate clusters, or corpora
that saturate the buckets of narrow partitions, favor wider partitions. In the worst case every
possible neighbor is probed, so the work per fingerprint is bounded regardless of cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.tables import join_lookup, stage
from stakelens.sources.scratch import Stored

BITS = 64
# Estimated cost of one probe (a shuffled row), relative to verifying one candidate.
PROBE_COST = 8
# Radii that need more probes are never chosen, which bounds the broadcast table of bit flips.
_MAX_PROBES = 50_000
# A bucket is skewed if it exceeds twice the mean size plus this margin. Others are assumed average.
_CROWD = 16


@dataclass(frozen=True)
class BitPartition:
    """A subset of a fingerprint's bit positions."""

    bits: tuple[int, ...]

    @property
    def mask(self) -> int:
        """The partition's bitmask as a signed 64-bit integer."""
        return _to_bitmask(self.bits)

    def n_probes(self, radius: int) -> int:
        """Return the number of keys within ``radius`` of a given key."""
        return sum(
            math.comb(len(self.bits), n_flipped) for n_flipped in range(radius + 1)
        )

    def flips(self, radius: int) -> Iterator[int]:
        """Return the XOR masks that map a key to every key within ``radius``."""
        return map(
            _to_bitmask, chain(*(combinations(self.bits, n) for n in range(radius + 1)))
        )

    def mean_bucket(self, n_fingerprints: int) -> float:
        """Return the number of fingerprints per key, assuming a uniform distribution."""
        return n_fingerprints / 2 ** len(self.bits)

    def cost(
        self, radius: int, skew_counts: np.ndarray, n_fingerprints: int
    ) -> np.ndarray:
        """Estimate the cost of probing and candidate verification for each key.

        ``skew_counts`` is the size of each key's bucket, or 0 if it is not skewed. Skew extends to
        neighboring buckets, so each step of radius adds about that many candidates.
        """
        n_probes = self.n_probes(radius)
        if n_probes > _MAX_PROBES:
            return np.full(len(skew_counts), np.inf)
        return (
            n_probes * (PROBE_COST + self.mean_bucket(n_fingerprints))
            + (radius + 1) * skew_counts
        )


def find_hamming_pairs(fingerprints: Stored, max_distance: int) -> DataFrame:
    """Return ``(srcid, dstid)`` for all distinct ``fingerprint`` pairs within ``max_distance``."""
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, got {max_distance}"
        )
    fingerprints_df = fingerprints.rows.select("fingerprint")
    correlation = bit_correlation(fingerprints_df, fingerprints.size)
    layouts = [group_bits(correlation, n) for n in range(1, max_distance + 2)]
    partitions = list(chain(*layouts))
    keys = [
        F.col("fingerprint").bitwiseAND(F.lit(p.mask).cast("long")) for p in partitions
    ]
    exploded_keys = F.posexplode(F.array(*keys)).alias("part", "key")

    index_df = fingerprints_df.select("fingerprint", exploded_keys)
    max_radii = {f"part_{n}": F.max(F.col("radii")[n]) for n in range(len(partitions))}
    plans = stage(
        _plan_search_radii(
            fingerprints_df, index_df, layouts, fingerprints.size, max_distance
        ),
        **max_radii,
    )
    flips = [
        (part, radius, flip)
        for part, partition in enumerate(partitions if plans.size else [])
        for radius in range(plans.metrics[f"part_{part}"] + 1)
        for flip in partition.flips(radius)
    ]
    columns = np.array(flips, np.int64).reshape(-1, 3).T
    column_names = ["part", "radius", "flip"]
    flips_df = fingerprints_df.sparkSession.createDataFrame(
        pa.table([*columns], column_names)
    )
    probes_df = (
        plans.rows.select("fingerprint", "radii", exploded_keys)
        .withColumn("radius", F.col("radii")[F.col("part")])
        .join(F.broadcast(flips_df), ["part", "radius"])
        .selectExpr("fingerprint AS srcid", "part", "key ^ flip AS key")
    )
    probed_index_df = index_df.where(F.col("part").isin(np.unique(columns[0]).tolist()))
    return (
        probes_df.join(
            probed_index_df.withColumnRenamed("fingerprint", "dstid"), ["part", "key"]
        )
        .where(f"dstid < srcid AND bit_count(srcid ^ dstid) <= {max_distance}")
        .select("srcid", "dstid")
        .distinct()
    )


def bit_correlation(fingerprints_df: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Compute the absolute correlation between each pair of bits across all fingerprints."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((BITS, BITS))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            ).astype(float)
            counts += bits.T @ bits
        yield pa.record_batch({"cell": np.arange(BITS * BITS), "both": counts.ravel()})

    counts_df = (
        fingerprints_df.mapInArrow(count_cooccurrences, "cell long, both double")
        .groupBy("cell")
        .sum("both")
    )
    joint_prob = np.zeros((BITS, BITS))
    for cell, pair_count in counts_df.collect():
        joint_prob.flat[cell] = pair_count / max(1, n_fingerprints)
    bit_prob = joint_prob.diagonal()
    stddev = np.sqrt(bit_prob * (1 - bit_prob)).clip(1e-9)
    return np.abs(joint_prob - np.outer(bit_prob, bit_prob)) / np.outer(stddev, stddev)


def group_bits(correlation: np.ndarray, n_partitions: int) -> list[BitPartition]:
    """Greedily group the most correlated bits into partitions of near-equal width.

    This concentrates data skew in a few partitions, which fingerprints can then skip.
    """
    affinity = correlation * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(n_partitions, 0, -1):
        width = len(unassigned) // remaining
        bits = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(affinity[np.ix_(unassigned, bits)].sum(axis=1).argmax())
            )
        partitions.append(BitPartition(tuple(sorted(bits))))
    return partitions


def allocate_radii(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's minimum total cost and the radii per partition that achieve it.

    ``costs[partition, radius + 1, fingerprint]`` covers radii from -1 to the distance. A radius
    consumes ``radius + 1`` units of a ``distance + 1`` budget. Dynamic programming finds the
    cheapest allocation of each number of units to the partitions processed so far.
    """
    n_partitions, n_options, n_rows = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[units::-1] + cost[: units + 1] for units in range(n_options)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
    units = np.zeros((n_partitions, n_rows), np.int32)
    units[0] = n_options - 1
    for part in range(n_partitions - 1, 0, -1):
        units[part] = backpointers[part - 1][units[0], np.arange(n_rows)]
        units[0] -= units[part]
    return min_costs[-1], units - 1


def choose_radii(
    layouts: Sequence[Sequence[BitPartition]],
    skew_counts: np.ndarray,
    n_fingerprints: int,
    distance: int,
) -> np.ndarray:
    """Return ``radii[partition, fingerprint]`` across the partitions of all layouts.

    ``skew_counts`` is indexed the same way. Radii outside a fingerprint's cheapest layout are -1.
    """
    counts_iter = iter(skew_counts)
    allocations = []
    for layout in layouts:
        costs = [
            [
                partition.cost(radius, counts, n_fingerprints)
                for radius in range(-1, distance + 1)
            ]
            for partition, counts in zip(layout, counts_iter)
        ]
        allocations.append(allocate_radii(np.array(costs)))
    best_layout = np.argmin([total for total, _ in allocations], axis=0)
    layout_radii = [
        np.where(best_layout == n, radii, -1)
        for n, (_, radii) in enumerate(allocations)
    ]
    return np.vstack(layout_radii)


def _plan_search_radii(
    fingerprints_df: DataFrame,
    index_df: DataFrame,
    layouts: Sequence[Sequence[BitPartition]],
    n_fingerprints: int,
    distance: int,
) -> DataFrame:
    """Return ``(fingerprint, radii)``, based on the observed size of each fingerprint's buckets."""
    mean_sizes = [
        partition.mean_bucket(n_fingerprints) for partition in chain(*layouts)
    ]
    is_skewed = F.col("count") > 2 * F.lit(mean_sizes)[F.col("part")] + _CROWD
    skewed_buckets = stage(index_df.groupBy("part", "key").count().where(is_skewed))
    count_exprs = [
        F.max(F.when(F.col("part") == n, F.col("count")))
        for n in range(len(mean_sizes))
    ]
    skew_counts_df = (
        join_lookup(index_df, skewed_buckets, ["part", "key"], "inner")
        .unionByName(fingerprints_df, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(F.array(*count_exprs).alias("crowds"))
    )

    def assign_radii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (
                batch["crowds"]
                .flatten()
                .fill_null(0)
                .to_numpy()
                .reshape(-1, len(mean_sizes))
            )
            radii = choose_radii(layouts, sizes.T, n_fingerprints, distance).T.ravel()
            radii_lists = pa.ListArray.from_arrays(
                np.arange(0, len(radii) + 1, len(mean_sizes)), radii
            )
            yield pa.record_batch(
                {"fingerprint": batch["fingerprint"], "radii": radii_lists}
            )

    return skew_counts_df.mapInArrow(assign_radii, "fingerprint long, radii array<int>")


def _to_bitmask(bits: Sequence[int]) -> int:
    return sum(1 << bit if bit < BITS - 1 else -(1 << bit) for bit in bits)
