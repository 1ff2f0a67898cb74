"""Change detection between daily snapshots.

These operators take edges with one column per day (:func:`stakelens.operators.edges.pivot_by_day`),
so a single shuffle or look-through covers all days.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.dates import parse_day
from stakelens.functions.ratios import meets_threshold
from stakelens.operators.edges import get_daily_person_flags, ratio_on, pivot_by_day
from stakelens.operators.graph import Graph
from stakelens.operators.owners import OWNER_THRESHOLD
from stakelens.operators.refresh import find_affected_holders
from stakelens.operators.walks import (
    MAX_HOPS,
    Measure,
    stake_by,
    compute_stakes,
    compute_threshold_stakes,
)
from stakelens.sources.scratch import materialize

# Maximum number of days to pivot at once. Wider rows disable whole-stage code generation.
DAYS_PER_PASS = 16


def stake_on(day: str) -> Measure:
    """Return the measure for the stake on ``day``, null if every walk lacks an edge that day."""
    return stake_by(ratio_on(day))


def split_into_overlapping_spans(days: Sequence[str]) -> list[Sequence[str]]:
    """Split ``days`` into spans of at most ``DAYS_PER_PASS`` days that overlap by one day."""
    starts = range(0, max(len(days) - 1, 1), DAYS_PER_PASS - 1)
    return [days[start : start + DAYS_PER_PASS] for start in starts]


def diff_consecutive_days(
    pivoted: DataFrame, keys: Sequence[str], days: Sequence[str]
) -> DataFrame:
    """Return ``(dt, *keys, old_ratio, new_ratio)`` for each day-over-day change in ratio."""
    comparisons = [
        F.struct(
            F.lit(day).alias("dt"),
            F.col(ratio_on(previous_day)).alias("old_ratio"),
            F.col(ratio_on(day)).alias("new_ratio"),
        )
        for previous_day, day in pairwise(days)
    ]
    if not comparisons:
        raise ValueError("a comparison needs at least two days")
    return (
        pivoted.select(*keys, F.inline(F.array(*comparisons)))
        .where(~F.col("old_ratio").eqNullSafe(F.col("new_ratio")))
        .select("dt", *keys, "old_ratio", "new_ratio")
    )


def diff_edges(edges: DataFrame, days: Sequence[str]) -> DataFrame:
    """Find the edges added, removed or changed each day, given edges pivoted by day.

    Returns ``(dt, srcid, dstid, change_kind, old_ratio, new_ratio)``.
    """
    change_kind = (
        F.when(F.col("old_ratio").isNull(), "added")
        .when(F.col("new_ratio").isNull(), "removed")
        .otherwise("changed")
    )
    return diff_consecutive_days(edges, ["srcid", "dstid"], days).select(
        "dt",
        "srcid",
        "dstid",
        change_kind.alias("change_kind"),
        "old_ratio",
        "new_ratio",
    )


def build_validity_periods(daily_edges: DataFrame, last_day: str) -> DataFrame:
    """Build an SCD Type 2 edge history, with one row per run of consecutive days at one ratio.

    Returns ``(srcid, dstid, valid_from, valid_to, ratio, is_current)``.

    Uses gaps and islands: the date minus the row number is constant within a run and identifies it.
    The input has one row per pair and day, which bounds every window by the number of days.
    """
    holding_window = Window.partitionBy("srcid", "dstid", "ratio").orderBy("dt")
    island_id = F.unix_date(parse_day(F.col("dt"))) - F.row_number().over(
        holding_window
    )
    return (
        daily_edges.withColumn("run", island_id)
        .groupBy("srcid", "dstid", "ratio", "run")
        .agg(F.min("dt").alias("valid_from"), F.max("dt").alias("valid_to"))
        .select("srcid", "dstid", "valid_from", "valid_to", "ratio")
        .withColumn("is_current", F.col("valid_to") == last_day)
    )


def compute_daily_stakes(
    graph: Graph,
    days: Sequence[str],
    max_hops: int = MAX_HOPS,
    first: Graph | None = None,
    into: DataFrame | None = None,
) -> DataFrame:
    """Compute every day's stakes in a single pass over a graph pivoted by day.

    Returns ``(dt, id, company, ratio)``.
    """
    daily_ratios = [
        F.struct(F.lit(d).alias("dt"), F.col(ratio_on(d)).alias("ratio")) for d in days
    ]
    return (
        compute_stakes(
            graph, [stake_on(day) for day in days], max_hops, first, into=into
        )
        .select("id", "company", F.inline(F.array(*daily_ratios)))
        .where(F.col("ratio").isNotNull())
        .select("dt", "id", "company", "ratio")
    )


def find_stake_changes(
    graph: Graph,
    previous_day: str,
    day: str,
    min_change: float = 0.01,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Find stakes that changed by at least ``min_change`` between two days.

    Returns ``(id, company, old_ratio, new_ratio, passive)``.

    Stakes are computed only for holders upstream of a changed edge. A change is passive if the
    holder's own direct holdings did not change.
    """
    old_ratio = F.col(ratio_on(previous_day))
    new_ratio = F.col(ratio_on(day))
    changed_graph = graph.where(~old_ratio.eqNullSafe(new_ratio))
    affected_graph = graph.held_by(
        find_affected_holders(graph, changed_graph.edges, max_hops)
    ).stored()
    abs_change = F.abs(
        F.coalesce(new_ratio, F.lit(0.0)) - F.coalesce(old_ratio, F.lit(0.0))
    )
    stakes = compute_stakes(
        graph, (stake_on(previous_day), stake_on(day)), max_hops, affected_graph
    )
    changed_holders = materialize(changed_graph.holders()).withColumn(
        "traded", F.lit(True)
    )
    changed_stakes = stakes.where(meets_threshold(abs_change, min_change))
    return graph.join_derived(changed_stakes, changed_holders, "id", "left").select(
        "id",
        "company",
        old_ratio.alias("old_ratio"),
        new_ratio.alias("new_ratio"),
        F.col("traded").isNull().alias("passive"),
    )


def find_owner_changes(
    decoded: DataFrame,
    days: Sequence[str],
    threshold: float = OWNER_THRESHOLD,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Find the beneficial owners that each company gained or lost each day.

    Returns ``(dt, company, person, change_kind, ratio)``.
    """
    graph = Graph(pivot_by_day(decoded, days))
    persons = materialize(get_daily_person_flags(decoded, days))
    owner_ratios = {
        name: F.when(
            meets_threshold(F.col(name), threshold) & F.col("is_person")[day_index],
            F.col(name),
        )
        for day_index, name in enumerate(map(ratio_on, days))
    }
    measures = [stake_on(day) for day in days]
    large_stakes = compute_threshold_stakes(
        graph, threshold, measures, max_hops, graph.held_by(persons)
    )
    owner_stakes = graph.join_derived(large_stakes, persons, "id").withColumns(
        owner_ratios
    )
    was_owner = F.col("old_ratio").isNotNull()
    return (
        diff_consecutive_days(owner_stakes, ["company", "id"], days)
        .where(was_owner != F.col("new_ratio").isNotNull())
        .select(
            "dt",
            "company",
            F.col("id").alias("person"),
            F.when(was_owner, "lost").otherwise("gained").alias("change_kind"),
            F.coalesce("old_ratio", "new_ratio").alias("ratio"),
        )
    )
