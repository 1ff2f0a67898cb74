"""Jobs that measure exposure over a reporting period and exposure to companies in default."""

from __future__ import annotations

from pyspark.sql import functions as F

from stakelens.days import period_ms, previous_day
from stakelens.operators.changes import parse_valid_changes
from stakelens.operators.edges import deduplicate_edges, decode
from stakelens.operators.losses import compute_default_losses
from stakelens.operators.periods import compute_period_stakes
from stakelens.operators.screening import get_watchlist_members
from stakelens.operators.walks import MAX_HOPS, validate_max_hops
from stakelens.sources.register import Register
from stakelens.sources.scratch import scratch_scope
from stakelens.sources.warehouse import DAY_PARTITION, Field, Table, Warehouse

# The watchlist whose members are written off in a stress test.
DEFAULTERS_LIST = "debt_default"


def period_table(degree: int) -> Table:
    """Return the persistent table of closed periods, partitioned by period and time zone."""
    fields = (
        Field("id", "bigint", "the holder, a person or a company"),
        Field("company", "bigint", "a company held at some time in the period"),
        Field("mean_ratio", "double", "the stake, weighted by time"),
        Field(
            "min_ratio",
            "double",
            "the lowest stake; it counts as 0 while there is none",
        ),
        Field("max_ratio", "double", "the highest stake"),
        Field(
            "first_day", "string", "the period's first day, yyyyMMdd", partition=True
        ),
        Field("last_day", "string", "its last day, included", partition=True),
        Field("zone", "string", "the time zone of these days", partition=True),
    )
    return Table(
        f"period_stakes_depth{validate_max_hops(degree)}",
        "Stakes over periods of time",
        fields,
    )


def losses_table(degree: int) -> Table:
    """Return the persistent table of stress test results, partitioned by day."""
    fields = (
        Field("id", "bigint", "the holder, a person or a company"),
        Field(
            "direct_loss", "double", "the capital lost on direct shares in defaulters"
        ),
        Field("loss", "double", "the capital lost in all"),
        Field("wiped_out", "boolean", "whether that reaches the holder's own capital"),
        DAY_PARTITION,
    )
    return Table(
        f"default_losses_depth{validate_max_hops(degree)}",
        "Losses from defaults",
        fields,
    )


@scratch_scope()
def close_period(
    register: Register,
    warehouse: Warehouse,
    first_day: str,
    last_day: str,
    zone: str,
    degree: int = MAX_HOPS,
) -> Table:
    """Write each stake's time-weighted mean, min and max over a date range in a given time zone.

    The change log is replayed on the snapshot of the day before ``first_day``. Closing a period
    again, e.g. after late-arriving changes, overwrites its partition.
    """
    table = period_table(degree)
    period = period_ms(first_day, last_day, zone)
    snapshot_df = deduplicate_edges(decode(register.raw_edges(previous_day(first_day))))
    changes_df = parse_valid_changes(register.table("edge_changes"))
    stakes_df = compute_period_stakes(snapshot_df, changes_df, period, degree)
    warehouse.overwrite_partition(table, stakes_df, first_day, last_day, zone)
    return table


@scratch_scope()
def run_stress_test(
    register: Register, warehouse: Warehouse, dt: str, degree: int = MAX_HOPS
) -> Table:
    """Compute losses from writing off companies in default and overwrite that day's partition."""
    table = losses_table(degree)
    watchlist_df = get_watchlist_members(register.table("watchlist"))
    defaulters_df = watchlist_df.where(F.col("list_name") == DEFAULTERS_LIST)
    edges_df = deduplicate_edges(decode(register.raw_edges(dt)))
    losses_df = compute_default_losses(
        edges_df, register.table("companies"), defaulters_df, degree
    )
    warehouse.overwrite_partition(table, losses_df, dt)
    return table
