"""Stakes over a time period, at millisecond precision.

Each edge is split into validity intervals with a constant ratio, and a walk is valid over the
intersection of its edges' intervals. A single look-through therefore covers the whole period,
regardless of the number of changes, and an unchanged holding costs the same as for a single day.

A period is a ``range`` of epoch milliseconds. Intervals are half-open: ``[start_ms, end_ms)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.dates import floor_div
from stakelens.operators.changes import EDGE_KEYS, apply_changes
from stakelens.operators.graph import Graph
from stakelens.operators.signals import with_previous_value
from stakelens.operators.skew import repartition_by_size, grid_join
from stakelens.operators.walks import (
    MAX_HOPS,
    STAKE,
    Measure,
    validate_max_hops,
    compute_stakes,
)
from stakelens.sources.scratch import Stored, materialize, store

_HOLDING_KEYS = ["id", "company"]
# A stake's deltas are sorted in time blocks of this length, which spreads a hot key across tasks.
_BLOCK_MS = 60 * 60 * 1000
# Partition sizing factor: each interval yields three deltas that are grouped and sorted repeatedly.
_SWEEP_LOAD = 10
# Type of the running totals, normalized by the stake's largest interval ratio. Unlike doubles,
# decimals add and subtract exactly, so a large holding that ends leaves no rounding error in a tiny
# one. At the full precision of 38, Spark would round the sum of two values.
_EXACT_DECIMAL_TYPE = "decimal(37,28)"


def build_edge_intervals(
    edges: DataFrame, changes: DataFrame, period: range
) -> DataFrame:
    """Replay valid changes over a snapshot and return ``(srcid, dstid, ratio, start_ms, end_ms)``.

    A change overrides the snapshot from its event time onward, even if that is long before the
    period. Ties on edge and event time are resolved by the highest ``change_id``.
    """
    event_ms = F.col("event_ms")
    initial_edges = apply_changes(edges, changes.where(event_ms <= period.start))
    period_changes = materialize(
        changes.where((event_ms > period.start) & (event_ms < period.stop))
        .groupBy(*EDGE_KEYS, event_ms.alias("start_ms"))
        .agg(F.max_by("ratio", "change_id").alias("ratio"))
    )
    first_changes = period_changes.groupBy(*EDGE_KEYS).agg(
        F.min("start_ms").alias("next_ms")
    )
    with_reverse_key = period_changes.withColumn(
        "ms_left", period.stop - F.col("start_ms")
    )
    updates = with_previous_value(with_reverse_key, EDGE_KEYS, ["ms_left"], "start_ms")
    return (
        initial_edges.join(first_changes, list(EDGE_KEYS), "left")
        .select(
            *EDGE_KEYS,
            "ratio",
            F.lit(period.start).cast("long").alias("start_ms"),
            "next_ms",
        )
        .union(
            updates.select(*EDGE_KEYS, "ratio", "start_ms", "previous").dropna(
                subset="ratio"
            )
        )
        .withColumn("end_ms", F.coalesce("next_ms", F.lit(period.stop)))
        .drop("next_ms")
    )


def compute_period_stakes(
    edges: DataFrame, changes: DataFrame, period: range, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return ``(id, company, mean_ratio, min_ratio, max_ratio)`` with a time-weighted mean.

    Every pair linked at any point in the period gets a row; its stake is 0 while it is unlinked.
    Edges form a walk only if their intervals overlap. Raises ``ValueError`` for an empty period.
    """
    validate_max_hops(max_hops)
    if not period:
        raise ValueError("the period is empty")
    overlap = (
        Measure(
            "start_ms", "start_ms", f"{period.start}L", "greatest({head}, {rest})", None
        ),
        Measure("end_ms", "end_ms", f"{period.stop}L", "least({head}, {rest})", None),
    )
    duration_ms = F.col("end_ms") - F.col("start_ms")
    graph = Graph(build_edge_intervals(edges, changes, period))
    intervals = store(
        compute_stakes(graph, (STAKE, *overlap), max_hops, keep=duration_ms > 0)
    )

    covers_period = duration_ms == len(period)
    constant_ratio = F.when(covers_period, F.col("ratio")).otherwise(0.0)
    metrics = {
        "mean_ratio": F.col("ratio") * (duration_ms / len(period)),
        "min_ratio": constant_ratio,
        "max_ratio": constant_ratio,
    }
    extremes = _compute_min_max_ratios(
        store(intervals.rows.where(~covers_period)), period
    )
    combined = intervals.rows.withColumns(metrics).unionByName(
        extremes, allowMissingColumns=True
    )
    return (
        repartition_by_size(combined, _HOLDING_KEYS, intervals.size)
        .groupBy(*_HOLDING_KEYS)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def _compute_min_max_ratios(intervals: Stored, period: range) -> DataFrame:
    """Return ``(id, company, min_ratio, max_ratio)`` over the summed ratio of concurrent intervals.

    Uses a sweep line: an interval adds to the running total at its start and subtracts at its end.
    Each time block is swept independently, then offset by the total of the preceding blocks.
    """
    by_holding = repartition_by_size(
        intervals.rows, _HOLDING_KEYS, intervals.size
    ).groupBy(*_HOLDING_KEYS)
    units = by_holding.agg(F.max(F.abs("ratio")).alias("unit"))
    with_units = grid_join(
        intervals, units.where(F.col("unit") > 0), _HOLDING_KEYS, load=_SWEEP_LOAD
    )
    keys = [*_HOLDING_KEYS, "unit"]
    # The zero delta at the period start accounts for the time before a stake's first interval.
    events = F.expr(
        f"stack(3, start_ms, 1, end_ms, -1, {period.start}L, 0) AS (at_ms, way)"
    )
    delta = (F.col("way") * F.col("ratio") / F.col("unit")).try_cast(
        _EXACT_DECIMAL_TYPE
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("at_ms")
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_units.select(*keys, "ratio", events)
        .where(F.col("at_ms") < period.stop)
        .groupBy(*keys, "at_ms")
        .agg(F.sum(delta).alias("move"))
        .withColumn("block", floor_div(F.col("at_ms"), _BLOCK_MS))
        .withColumn("level", F.sum("move").over(block_window).cast(_EXACT_DECIMAL_TYPE))
        .groupBy(*keys, "block")
        .agg(
            F.sum("move").alias("net"),
            F.min("level").alias("low"),
            F.max("level").alias("high"),
        )
        .withColumn(
            "carried",
            F.coalesce(F.sum("net").over(offset_window), F.lit(0)).cast(
                _EXACT_DECIMAL_TYPE
            ),
        )
        .groupBy(*keys)
        .agg(
            F.expr("min(carried + low) * unit AS min_ratio"),
            F.expr("max(carried + high) * unit AS max_ratio"),
        )
        .drop("unit")
    )
