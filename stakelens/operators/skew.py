"""Data skew handling for joins and aggregations.

A listed company has millions of holders and a fund millions of holdings. Adaptive query execution
splits a skewed partition only when both join sides come straight from a shuffle, and it measures
input bytes rather than join fan-out. Joins against stored tables therefore salt their hot keys
here, before the shuffle: use :class:`HotKeys` when each row has few matches, and
:func:`grid_join` for many-to-many joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.sources.scratch import Stored, store

# Session config: maximum rows per slice (salt bucket) of a join key.
SLICE_ROWS_SETTING = "spark.stakelens.sliceRows"
DEFAULT_SLICE_ROWS = 10_000
# Session config: hot key detection is skipped for tables with at most this many rows.
SMALL_TABLE_SETTING = "spark.stakelens.smallTableRows"
DEFAULT_SMALL_TABLE_ROWS = 250_000
# Session config: target rows per task in a large shuffle.
TASK_ROWS_SETTING = "spark.stakelens.taskRows"
DEFAULT_TASK_ROWS = 500_000
# Slice size grows with the table so that it fills at most this many slices. This bounds the list of
# hot keys, which is broadcast.
MAX_HOT_KEYS = 100_000
# Maximum number of ids to broadcast.
MAX_BROADCAST_IDS = 1_000_000
# Approximate sample size per slice for hot key detection, giving an error of about 6%.
_COUNTED_ROWS_PER_SLICE = 250
# Approximate sample size per slice for estimating key counts on both sides of a grid join.
_SAMPLED_ROWS_PER_SLICE = 1000
# Partition sizing factor per join input row, to account for the output rows it produces.
_JOIN_LOAD = 2
# Join output allowed per grid cell, as a multiple of the slice size.
_SLICES_PER_CELL = 5
# Maximum cells per key and shuffle partition; more would not improve task balance.
_CELLS_PER_PARTITION = 32


@dataclass(frozen=True)
class HotKeys:
    """A table's keys with too many rows for one task, and the slice (salt bucket) count of each."""

    keys: tuple[str, ...]
    spread_by: str
    slices: DataFrame | None

    @classmethod
    def of(cls, table: Stored, keys: Sequence[str], spread_by: str) -> HotKeys:
        """Detect hot keys from estimated row counts. Small tables trigger no Spark job.

        The estimate affects only partitioning, never the join result. ``spread_by`` names a column
        that varies within a key. The salt is a hash of that column, so it is deterministic across
        task retries.
        """
        if _is_small(table):
            return cls(tuple(keys), spread_by, None)
        rows_per_slice = max(
            _get_rows_per_slice(table), math.ceil(table.size / MAX_HOT_KEYS)
        )
        sample_factor = max(1, rows_per_slice // _COUNTED_ROWS_PER_SLICE)
        sample = table.rows.where(F.xxhash64(*keys, spread_by) % sample_factor == 0)
        num_slices = (
            F.ceil(F.count(F.lit(1)) * sample_factor / rows_per_slice)
            .cast("int")
            .alias("_slices")
        )
        hot_keys = store(
            sample.groupBy(*keys).agg(num_slices).where(F.col("_slices") > 1)
        )
        return cls(tuple(keys), spread_by, hot_keys.rows if hot_keys.size else None)

    def join(self, df: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted ``df.join(other, keys, how)``, where ``df`` has rows of the sampled table.

        Rows of a hot key are distributed over its slices, and their matches in ``other`` are
        replicated to each slice. Null keys never match, so they are spread over all partitions.
        All other keys join as usual.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a {how} join would repeat the copied rows")
        join_keys = list(self.keys)
        if self.slices is None:
            return df.join(other, join_keys, how)
        num_slices = F.coalesce("_slices", F.lit(1))
        salt_hash = F.hash(self.spread_by)
        has_key = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in self.keys))
        row_salt = F.when(has_key, F.pmod(salt_hash, num_slices)).otherwise(salt_hash)
        all_salts = F.explode(F.sequence(F.lit(0), num_slices - 1))
        salted, replicated = (
            side.join(F.broadcast(self.slices), join_keys, "left")
            .withColumn("_slice", salt)
            .drop("_slices")
            for side, salt in ((df, row_salt), (other, all_salts))
        )
        return salted.join(replicated, [*join_keys, "_slice"], how).drop("_slice")


def repartition_by_size(df: DataFrame, keys: Sequence[str], num_rows: int) -> DataFrame:
    """Repartition about ``num_rows`` rows by join or grouping keys into partitions of bounded size.

    Spark coalesces small shuffle partitions but never increases the session's partition count.
    If there are too few rows to fill the cores with such partitions, ``df`` is returned unchanged.
    """
    num_partitions = _choose_partition_count(df, num_rows)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def hot_key_join(
    table: Stored,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Detect a stored table's hot keys and salt them for a single join."""
    return HotKeys.of(table, keys, spread_by).join(table.rows, other, how)


def grid_join(
    left: Stored | DataFrame,
    right: Stored | DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    weight: Column | None = None,
    scale: Stored | None = None,
    load: int = _JOIN_LOAD,
) -> DataFrame:
    """Run an inner or left join, salting each key according to its estimated output size.

    A fund with 300 holders and 30,000 holdings is large on neither side, yet produces nine million
    rows. Both sides are therefore counted, and such a key gets a grid of cells: each left row maps
    to one grid row and each right row to one grid column, so every pair joins in exactly one cell.
    ``weight`` is the cost of a right row measured in rows, such as the size of a map.
    The partition count grows with the inputs; a higher ``load`` gives each task fewer rows.

    Inputs that are not yet stored are materialized first. Falls back to a plain join if ``scale``,
    the table the inputs derive from (``left`` by default), is small.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a {how} join would repeat the copied rows")
    keys = list(keys)
    if _is_small(scale or left):
        left, right = (
            side.rows if isinstance(side, Stored) else side for side in (left, right)
        )
        return left.join(right, keys, how)
    left, right = (
        side if isinstance(side, Stored) else store(side) for side in (left, right)
    )
    size = load * (left.size + right.size)
    num_partitions = _choose_partition_count(
        left.rows, size
    ) or _get_shuffle_partitions(left.rows)
    grids = store(_plan_join_grids(left, right, keys, weight, num_partitions))
    if not grids.size:
        if min(left.size, right.size) <= _get_rows_per_slice(left):
            return left.rows.join(right.rows, keys, how)
        left, right = (
            repartition_by_size(side.rows, keys, size) for side in (left, right)
        )
        return left.join(right, keys, how)

    def assign_grid_cells(
        df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        # Hash only stable columns: unlike ids, sums of doubles can differ between task retries.
        hash_cols = [
            name
            for name, dtype in df.dtypes
            if "double" not in dtype and "map<" not in dtype
        ]
        return (
            df.join(F.broadcast(grids.rows), keys, "left")
            .fillna({"_rows": 1, "_columns": 1})
            .withColumn(salt_axis, F.pmod(F.hash(*hash_cols), f"{salt_axis}s"))
            .withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)),
            )
            # An explicit count stops AQE from coalescing partitions that are small in bytes.
            .repartition(num_partitions, *keys, "_row", "_column")
        )

    salted_right = assign_grid_cells(right.rows, "_column", "_row").drop("_columns")
    joined = (
        assign_grid_cells(left.rows, "_row", "_column")
        .drop("_rows")
        .join(salted_right, [*keys, "_row", "_column"], how)
    )
    # Drop unmatched replicas: a key with several grid columns has matches, but maybe not in each.
    result = joined.where("_rows IS NOT NULL OR _columns = 1")
    return result.drop("_row", "_rows", "_column", "_columns")


def semi_join(df: DataFrame, lookup: Stored) -> DataFrame:
    """Run a skew-tolerant semi join on all columns of ``lookup``, whose rows must be distinct."""
    keys = lookup.rows.columns
    if lookup.size <= MAX_BROADCAST_IDS:
        return df.join(F.broadcast(lookup.rows), keys, "semi")
    return grid_join(df, lookup, keys, scale=lookup)


def _plan_join_grids(
    left: Stored,
    right: Stored,
    keys: list[str],
    weight: Column | None,
    num_partitions: int,
) -> DataFrame:
    """Return ``(*keys, _rows, _columns)`` for multi-cell keys, shaped to minimize replication.

    Grids affect only partitioning, so sampled counts suffice. If ``weight`` is given, the right
    side is counted in full because a single row may have a large weight.
    """
    sample_factor = max(1, _get_rows_per_slice(left) // _SAMPLED_ROWS_PER_SLICE)
    left_sample, right_sample = (
        side.rows.sample(1 / sample_factor, seed=0) for side in (left, right)
    )
    if weight is None:
        weight = F.lit(sample_factor)
        n_right = F.count("_weight") * sample_factor
    else:
        right_sample = right.rows
        n_right = F.count("_weight")
    samples = left_sample.select(*keys).unionByName(
        right_sample.select(*keys, weight.cast("double").alias("_weight")),
        allowMissingColumns=True,
    )
    n_left = F.greatest(
        F.count_if(F.isnull("_weight")) * sample_factor, F.lit(sample_factor // 2)
    )
    n_right = F.greatest(n_right, F.lit(1))
    right_weight = F.greatest(F.sum("_weight"), F.lit(1.0))
    required_cells = F.ceil(
        n_left * right_weight / (_SLICES_PER_CELL * _get_rows_per_slice(left))
    )
    num_cells = F.least(required_cells, F.lit(_CELLS_PER_PARTITION * num_partitions))
    optimal_height = F.sqrt(num_cells * n_left / right_weight)
    height = F.ceil(
        F.least(F.greatest(optimal_height, num_cells / n_right), num_cells, n_left)
    )
    width = F.least(F.ceil(F.try_divide(num_cells, height)), n_right)
    return (
        samples.groupBy(*keys)
        .agg(
            required_cells.alias("_needed"),
            height.alias("_rows"),
            width.alias("_columns"),
        )
        .where(F.col("_needed") > 1)
        .orderBy(F.desc("_needed"), *keys)
        .limit(MAX_HOT_KEYS)
        .drop("_needed")
    )


def _choose_partition_count(df: DataFrame, num_rows: int) -> int | None:
    spark = df.sparkSession
    shuffle_partitions = _get_shuffle_partitions(df)
    required = math.ceil(
        num_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    saturates_cores = required > min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    )
    return max(required, shuffle_partitions) if saturates_cores else None


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_rows_per_slice(table: Stored) -> int:
    return int(
        table.rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )


def _is_small(table: Stored) -> bool:
    limit = table.rows.sparkSession.conf.get(
        SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_ROWS)
    )
    return table.size <= max(int(limit), _get_rows_per_slice(table))
