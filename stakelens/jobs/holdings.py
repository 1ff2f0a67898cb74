"""Jobs that compute and publish look-through stakes.

Partitioned table names include the depth, so results of different depths never share a table.
"""

from __future__ import annotations

import logging
from itertools import batched

from pyspark.sql import functions as F

from stakelens.days import check_day, day_range, previous_day
from stakelens.operators.checksums import find_mismatched_holders
from stakelens.operators.edges import (
    deduplicate_edges,
    decode,
    select_day_edges,
    ratio_on,
    pivot_by_day,
)
from stakelens.operators.graph import Graph, Subgraph
from stakelens.operators.history import DAYS_PER_PASS, stake_on
from stakelens.operators.nested import build_nested_holdings
from stakelens.operators.refresh import refresh_routes
from stakelens.operators.walks import (
    MAX_HOPS,
    validate_max_hops,
    compute_routes,
    compute_stakes,
)
from stakelens.sources.register import Register
from stakelens.sources.scratch import materialize, scratch_scope
from stakelens.sources.warehouse import DAY_PARTITION, Field, Table, Warehouse

_ID = Field("id", "bigint", "the holder, a person or a company")
_CHILD = Field(
    "child", "bigint", "the directly held company that the stake runs through"
)
_COMPANY = Field("company", "bigint", "the company held")
_RATIO = Field("ratio", "double", "the stake, 1.0 being the whole company")
_VALUES = Field(
    "values", "map<bigint,map<bigint,double>>", "stakes by first company and company"
)

log = logging.getLogger(__name__)


class StaleResultError(RuntimeError):
    """A published partition is inconsistent with that day's edges and should be republished."""


def nested_table(dt: str) -> Table:
    """Return the definition of the daily job's output table for one day."""
    return Table(
        f"nested_holdings_{check_day(dt)}", f"Everyone's stakes on {dt}", (_ID, _VALUES)
    )


def routes_table(degree: int) -> Table:
    """Return the persistent table of stakes by first-hop company, partitioned by day."""
    fields = (_ID, _CHILD, _COMPANY, _RATIO, DAY_PARTITION)
    return Table(
        f"holdings_depth{validate_max_hops(degree)}",
        "Stakes by first company held",
        fields,
    )


def totals_table(degree: int) -> Table:
    """Return the persistent table of total stakes, partitioned by day."""
    fields = (_ID, _COMPANY, _RATIO, DAY_PARTITION)
    return Table(
        f"total_stakes_depth{validate_max_hops(degree)}",
        "Direct and indirect stakes",
        fields,
    )


def progress_table(degree: int) -> Table:
    """Return the table that tracks which days the backfill has completed."""
    fields = (
        Field("finished_at", "timestamp", "when the day was complete"),
        DAY_PARTITION,
    )
    return Table(
        f"{totals_table(degree).name}_progress", "Days finished by the backfill", fields
    )


@scratch_scope()
def run_daily(
    register: Register,
    warehouse: Warehouse,
    dt: str,
    degree: int = MAX_HOPS,
    strict: bool = True,
) -> Table:
    """Compute one day's stakes as nested maps and write them to that day's table.

    An invalid ratio fails the run while the edges are read, before the table is modified.
    With ``strict=False``, such rows are skipped.
    """
    table = nested_table(dt)
    validate_max_hops(degree)
    graph = Graph(deduplicate_edges(decode(register.raw_edges(dt), strict)))
    warehouse.overwrite(table, build_nested_holdings(graph, degree))
    return table


@scratch_scope()
def publish_day(
    register: Register, warehouse: Warehouse, dt: str, degree: int = MAX_HOPS
) -> Table:
    """Compute one day's stakes as flat rows and overwrite that day's partition."""
    table = routes_table(degree)
    graph = Graph(deduplicate_edges(decode(register.raw_edges(dt))))
    warehouse.overwrite_partition(table, compute_routes(graph, max_hops=degree), dt)
    return table


@scratch_scope()
def refresh_day(
    register: Register, warehouse: Warehouse, dt: str, degree: int = MAX_HOPS
) -> Table:
    """Publish a day incrementally, recomputing only the stakes that changed edges can affect.

    The result matches :func:`publish_day`. The previous day must have been published from
    the snapshot that the register currently holds for it.
    """
    table = routes_table(degree)
    previous_dt = previous_day(dt)
    previous_df = warehouse.read_partition(table, previous_dt)
    two_day_graph = Graph(
        pivot_by_day(decode(register.raw_edges(previous_dt, dt)), [previous_dt, dt])
    )
    graph = Subgraph(two_day_graph, select_day_edges(two_day_graph.edges, dt))
    changed_edges_df = two_day_graph.edges.where(
        ~F.equal_null(ratio_on(previous_dt), ratio_on(dt))
    )
    warehouse.overwrite_partition(
        table, refresh_routes(previous_df, graph, changed_edges_df, degree), dt
    )
    return table


@scratch_scope()
def verify_day(
    register: Register, warehouse: Warehouse, dt: str, degree: int = MAX_HOPS
) -> None:
    """Verify a published partition against that day's edges and fail on a mismatch.

    Incremental refreshes carry rows forward, so errors propagate, e.g. when a snapshot is reloaded
    after its day was published. This check detects them without recomputing the look-through.
    """
    table = routes_table(degree)
    published_df = warehouse.read_partition(table, dt)
    graph = Graph(deduplicate_edges(decode(register.raw_edges(dt))))
    mismatched_df = find_mismatched_holders(published_df, graph, degree)
    mismatch_count, example_id = mismatched_df.agg(F.count("id"), F.min("id")).first()
    if mismatch_count:
        raise StaleResultError(
            f"{table.name} on {dt} is wrong for {mismatch_count} holder(s), such as {example_id}"
        )
    log.info("%s on %s fits that day's edges", table.name, dt)


def backfill(
    register: Register,
    warehouse: Warehouse,
    first_day: str,
    last_day: str,
    degree: int = MAX_HOPS,
    max_days: int | None = None,
    days_per_pass: int = DAYS_PER_PASS,
) -> list[str]:
    """Backfill total stakes for the pending days in a date range and return the days written.

    Each day is marked complete as soon as its partition is written, so a restart redoes a partially
    written day and skips completed ones. One look-through pass covers up to ``days_per_pass`` days.
    ``max_days`` stops the run early, for instance to fit a maintenance window.
    """
    totals = totals_table(degree)
    progress = progress_table(degree)
    days = day_range(first_day, last_day)
    progress_df = warehouse.read(progress).where(
        F.col("dt").between(first_day, last_day)
    )
    completed_days = {row.dt for row in progress_df.select("dt").collect()}
    pending_days = [day for day in days if day not in completed_days][:max_days]
    log.info(
        "%d of %d days were finished; writing %d",
        len(completed_days),
        len(days),
        len(pending_days),
    )
    marker_df = warehouse.spark.range(0, 1, numPartitions=1).selectExpr(
        "now() AS finished_at"
    )
    for batch_days in batched(pending_days, days_per_pass):
        with scratch_scope():
            graph = Graph(
                pivot_by_day(decode(register.raw_edges(*batch_days)), batch_days)
            )
            stakes_df = compute_stakes(
                graph, [stake_on(day) for day in batch_days], degree
            )
            # Stakes rarely change between days, and adjacent equal values compress well.
            ratios = F.array(*map(ratio_on, batch_days)).alias("ratios")
            sorted_df = stakes_df.sortWithinPartitions("company", "id")
            batch_df = materialize(sorted_df.select("id", "company", ratios))
            for index, day in enumerate(batch_days):
                day_df = batch_df.select(
                    "id", "company", F.col("ratios")[index].alias("ratio")
                )
                warehouse.overwrite_partition(
                    totals, day_df.where(F.col("ratio").isNotNull()), day
                )
                warehouse.overwrite_partitions(
                    progress, marker_df.withColumn("dt", F.lit(day))
                )
    return pending_days
