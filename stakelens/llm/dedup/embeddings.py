"""Near-duplicate detection for embeddings, by cosine similarity within each label.

Matching pairs (links) are found by :mod:`stakelens.llm.dedup.collisions`. A collision window covers
a fixed fraction of all vectors, so counting collisions across an entire label would be quadratic.
Each label is therefore partitioned by random-hyperplane LSH into buckets (``cell``) of a few
hundred vectors, and collisions are counted per bucket. Enough independent hash tables (``draw``)
are used for every similar pair to share a bucket with the target recall. A pair is counted only in
the first table where it shares a bucket.

Exact duplicates are collapsed first. Buckets that are still oversized because of near duplicates
are split into blocks, which are compared pairwise. Tasks return link counts and a spanning forest,
never the individual pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.llm.batches import add_columns_by_batch
from stakelens.llm.dedup.collisions import CollisionTest
from stakelens.llm.dedup.groups import propagate_component_min, find_local_roots
from stakelens.llm.tables import join_lookup, stage
from stakelens.sources.scratch import Stored

# Each hash table shuffles the vectors once, so limit the number of tables per job.
_DRAWS_PER_JOB = 3
_DIGEST_COLUMNS = ["low", "high"]
_CELL_KEYS = ["family", "draw", "cell"]
_LINKS_SCHEMA = "node long, root long, n_links long"


@dataclass(frozen=True)
class _SearchConfig:
    """Search parameters sent to each task."""

    test: CollisionTest
    min_count: int
    cell_size: int

    def n_planes(self, family_size: int) -> int:
        return max(0, math.ceil(math.log2(family_size / self.cell_size)))

    def n_draws(self, family_size: int) -> int:
        p_same_bucket = (
            1 - math.acos(self.test.min_cosine) / math.pi
        ) ** self.n_planes(family_size)
        return (
            1
            if p_same_bucket == 1
            else math.ceil(math.log(self.test.miss) / math.log1p(-p_same_bucket))
        )

    def cells(
        self, vectors: list[np.ndarray], family_sizes: list[int]
    ) -> list[tuple[np.ndarray]]:
        """Return each vector's bucket id per hash table, built from one sign bit per hyperplane."""
        planes, buckets = {}, []
        for vector, size in zip(vectors, family_sizes):
            shape = self.n_draws(size), self.n_planes(size), len(vector)
            if shape not in planes:
                planes[shape] = np.random.default_rng([self.test.seed, 1]).normal(
                    size=shape
                )
            buckets.append(
                (
                    (planes[shape] @ _rescale_vectors(vector) > 0)
                    @ (1 << np.arange(shape[1])),
                )
            )
        return buckets

    def link_blocks(self, block_pair: pa.Table) -> pa.Table:
        """Return ``(node, root, n_links)`` for vectors matched within a block or across two."""
        vectors = _rescale_vectors(_to_matrix(block_pair["embedding"]))
        buckets = _to_matrix(block_pair["cells"])
        node, copies, block = (
            block_pair[name].to_numpy() for name in ("node", "copies", "block")
        )
        table_idx, first, second = (
            block_pair[name][0].as_py() for name in ("draw", "first", "second")
        )
        left = np.flatnonzero(block == first)
        right = np.flatnonzero(block == second)

        candidates = self.test.count(vectors[left], vectors[right]) >= self.min_count
        if first == second:
            candidates = np.triu(candidates, 1)
        rows, columns = np.nonzero(candidates)
        for prev_buckets in buckets.T[:table_idx]:
            candidates[rows, columns] &= (
                prev_buckets[left[rows]] != prev_buckets[right[columns]]
            )
        rows, columns = self.test.verify(vectors[left], vectors[right], candidates)

        edges = np.stack([left[rows], right[columns]])
        n_links = np.zeros(len(node), np.int64)
        np.add.at(n_links, edges, copies[edges[::-1]])
        has_links = n_links > 0
        roots = find_local_roots(node, *edges)
        return pa.table(
            {
                "node": node[has_links],
                "root": roots[has_links],
                "n_links": n_links[has_links],
            }
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.999999,
    n_projections: int = 48,
    cell_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Rows with the same label match if their cosine similarity, computed in double precision, is at
    least ``min_cosine``. A pair exactly at the threshold is found with probability ``recall``;
    pairs below it never match. ``component_id`` is the smallest id in the row's connected
    component, and ``kept`` is true if it equals the row's own id.

    A row has no matches if its label is null, or if its vector is null, empty, all zeros, or
    contains a null or non-finite value. Vectors of different dimensions never match. Duplicate rows
    count as separate vectors. A row with a null id can match but is never kept. Extra columns are
    ignored, and empty input produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    # Split the false negative budget evenly between collision counting and bucketing.
    collision_test = CollisionTest(min_cosine, n_projections, (1 - recall) / 2, seed)
    config = _SearchConfig(collision_test, collision_test.min_count(), cell_size)

    hashed_df = embeddings.select(
        "vec_id", "embedding", "label", *map(_digest, _DIGEST_COLUMNS)
    )
    nodes = _deduplicate_vectors(hashed_df.where(_is_valid_embedding()), config)
    links_df = _find_links(nodes, config)
    edges_df = (
        links_df.where("node <> root")
        .selectExpr("node AS srcid", "root AS dstid")
        .distinct()
    )
    components_df = propagate_component_min(
        nodes.rows.drop("embedding", "cells"), "node", "first_id", edges_df
    )
    degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links")
    summary_df = components_df.join(degrees_df, "node", "left").select(
        *_DIGEST_COLUMNS, "first_id", n_links
    )

    component_id = F.coalesce("first_id", "vec_id")
    return join_lookup(
        hashed_df, stage(summary_df.where(F.col("n_links") > 0)), _DIGEST_COLUMNS
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.cast("long").alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _digest(half: str) -> Column:
    """Return half of a 128-bit hash of the label and vector. Invalid rows hash their id instead."""
    vector_hash = F.xxhash64(F.lit(half), "label", "embedding")
    return (
        F.when(_is_valid_embedding(), vector_hash)
        .otherwise(F.xxhash64("vec_id"))
        .alias(half)
    )


def _is_valid_embedding() -> Column:
    """Check that a row has a label and a finite, non-zero embedding with no null elements.

    Spark sorts NaN above infinity, so checking the minimum and maximum covers every element.
    """
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    return (
        F.col("label").isNotNull()
        & has_no_nulls
        & is_finite
        & ((min_value != 0) | (max_value != 0))
    )


def _deduplicate_vectors(df: DataFrame, config: _SearchConfig) -> Stored:
    """Build one ``node`` per distinct vector in each ``family`` (label and dimension)."""
    family = F.struct("label", F.size("embedding").alias("length")).alias("family")
    distinct = stage(
        df.groupBy(family, *_DIGEST_COLUMNS, "embedding")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    with_counts_df = join_lookup(
        distinct.rows, stage(distinct.rows.groupBy("family").count()), ["family"]
    )
    bucketed_df = add_columns_by_batch(
        with_counts_df, ["embedding", "count"], "cells array<long>", config.cells
    )
    nodes = stage(bucketed_df.drop("count"), n_draws=F.max(F.size("cells")))
    distinct.release()
    return nodes


def _find_links(nodes: Stored, config: _SearchConfig) -> DataFrame:
    """Return ``(node, root, n_links)`` across all hash tables.

    A node can appear in several rows; sum ``n_links`` to get its total.
    """
    members_df = nodes.rows.select("*", F.posexplode("cells").alias("draw", "cell"))
    required_blocks = F.ceil(F.count(F.lit(1)) / (2 * config.cell_size)).alias(
        "n_blocks"
    )
    skewed_buckets = stage(
        members_df.groupBy(*_CELL_KEYS)
        .agg(required_blocks)
        .where(F.col("n_blocks") > 1)
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block_pairs_df = (
        join_lookup(members_df, skewed_buckets, _CELL_KEYS)
        .withColumn("block", F.pmod("low", n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumn("first", F.least("block", "partner"))
        .withColumn("second", F.greatest("block", "partner"))
        .select(
            *_CELL_KEYS,
            "first",
            "second",
            "block",
            "node",
            "copies",
            "cells",
            "embedding",
        )
    )
    link_dfs = [
        stage(
            block_pairs_df.where(
                F.col("draw").between(table_idx, table_idx + _DRAWS_PER_JOB - 1)
            )
            .groupBy(*_CELL_KEYS, "first", "second")
            .applyInArrow(
                lambda block_pair: config.link_blocks(block_pair), _LINKS_SCHEMA
            )
        ).rows
        for table_idx in range(0, nodes.metrics["n_draws"] or 1, _DRAWS_PER_JOB)
    ]
    return reduce(DataFrame.unionByName, link_dfs)


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale losslessly by a power of two to keep squared norms in range."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])
