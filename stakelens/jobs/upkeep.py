"""Jobs that keep the daily edge table in sync with the change log."""

from __future__ import annotations

from pyspark.sql import functions as F

from stakelens.days import day_range, end_ms, start_ms, previous_day
from stakelens.jobs.intake import COMPANY, HOLDER, RATIO
from stakelens.operators.changes import (
    apply_changes,
    apply_corrections,
    compute_late_corrections,
    parse_valid_changes,
)
from stakelens.operators.edges import deduplicate_edges, decode
from stakelens.operators.history import build_validity_periods
from stakelens.sources.register import Register
from stakelens.sources.scratch import scratch_scope, store
from stakelens.sources.warehouse import DAY_PARTITION, Field, Table, Warehouse

DAILY_EDGES = Table(
    "daily_edges",
    "One edge per pair and day",
    (
        HOLDER,
        COMPANY,
        RATIO,
        Field(
            "origin",
            "string",
            "'snapshot', 'kept', 'updated', 'inserted' or 'restated'",
        ),
        DAY_PARTITION,
    ),
)
CORRECTIONS = Table(
    "edge_corrections",
    "Edges restated for changes that were logged late",
    (
        HOLDER,
        COMPANY,
        Field("old_ratio", "double", "as stored; null if the edge was absent"),
        Field("new_ratio", "double", "as restated; null if the edge was removed"),
        Field("change_id", "bigint", "the overriding change"),
        DAY_PARTITION,
    ),
)
EDGE_HISTORY = Table(
    "edge_history",
    "Periods in which a direct holding stayed the same",
    (
        HOLDER,
        COMPANY,
        Field("valid_from", "string", "the period's first day"),
        Field("valid_to", "string", "the period's last day"),
        RATIO,
        Field("is_current", "boolean", "whether it lasts to the last day covered"),
    ),
)


def store_snapshots(
    register: Register, warehouse: Warehouse, first_day: str, last_day: str
) -> None:
    """Write the snapshots in a date range as partitions of the daily edge table."""
    days = day_range(first_day, last_day)
    edges_df = deduplicate_edges(decode(register.raw_edges(*days)), per=["dt"])
    warehouse.overwrite_days(
        DAILY_EDGES, edges_df.withColumn("origin", F.lit("snapshot")), days
    )


def roll_forward(register: Register, warehouse: Warehouse, dt: str) -> None:
    """Build a day's partition by applying the changes logged that day to the previous partition.

    The previous partition is not modified, so an interrupted run can safely be retried.
    """
    previous_df = warehouse.read_partition(DAILY_EDGES, previous_day(dt))
    is_logged_on_day = F.col("logged_ms").between(start_ms(dt), end_ms(dt) - 1)
    changes_df = parse_valid_changes(
        register.table("edge_changes").where(is_logged_on_day)
    )
    warehouse.overwrite_partition(
        DAILY_EDGES, apply_changes(previous_df, changes_df), dt
    )


@scratch_scope()
def restate(
    register: Register, warehouse: Warehouse, first_day: str, last_day: str
) -> list[str]:
    """Apply late-arriving changes to existing partitions and return the days rewritten.

    Corrections are added to :data:`CORRECTIONS` before any edge is modified. Retrying an
    interrupted run recomputes the remaining corrections; the table retains those already applied.
    """
    days = day_range(first_day, last_day)
    if missing_days := [
        day for day in days if not warehouse.has_partition(DAILY_EDGES, day)
    ]:
        raise LookupError(
            f"table {DAILY_EDGES.name} has no partition {', '.join(missing_days)}"
        )
    edges_df = warehouse.read(DAILY_EDGES).where(F.col("dt").isin(*days))
    changes_df = parse_valid_changes(register.table("edge_changes"))
    new_corrections = store(
        compute_late_corrections(edges_df, changes_df, days), days=F.collect_set("dt")
    )
    corrected_days = sorted(new_corrections.metrics["days"])
    all_corrections_df = (
        warehouse.read(CORRECTIONS).unionByName(new_corrections.rows).distinct()
    )
    warehouse.overwrite_days(CORRECTIONS, all_corrections_df, corrected_days)
    warehouse.overwrite_days(
        DAILY_EDGES, apply_corrections(edges_df, new_corrections.rows), corrected_days
    )
    return corrected_days


def build_history(
    register: Register, warehouse: Warehouse, first_day: str, last_day: str
) -> None:
    """Compact the snapshots in a date range into the SCD Type 2 history table, overwriting it."""
    edges_df = deduplicate_edges(
        decode(register.raw_edges(*day_range(first_day, last_day))), per=["dt"]
    )
    warehouse.overwrite(EDGE_HISTORY, build_validity_periods(edges_df, last_day))
