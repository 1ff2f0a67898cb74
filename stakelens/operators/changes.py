"""The register's change log: upserts and deletes of direct holdings.

Entries can be late, out of order or duplicated. The latest change for an edge is the one with the
greatest ``event_ms``, with ties broken by the greatest ``change_id``. This maximum is unaffected
by duplicates and is partially aggregated within each task, so no prior deduplication is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.days import end_ms
from stakelens.functions.dates import date_of_millis, format_day
from stakelens.functions.ratios import read_ratio

EDGE_KEYS = ("srcid", "dstid")


def parse_valid_changes(change_log: DataFrame) -> DataFrame:
    """Return ``(change_id, srcid, dstid, ratio, event_ms, logged_ms)``; a null ratio is a delete.

    Drops entries that are missing either id or the event time, and upserts with an unparseable
    ratio. Supports batch and streaming DataFrames.
    """
    ratio = F.when(~F.col("is_delete"), read_ratio(F.col("stock_ratio")))
    return (
        change_log.dropna(subset=[*EDGE_KEYS, "event_ms"])
        .withColumn("ratio", ratio)
        .where(F.col("is_delete") | F.col("ratio").isNotNull())
        .select("change_id", *EDGE_KEYS, "ratio", "event_ms", "logged_ms")
    )


def _change_sort_key() -> Column:
    return F.struct("event_ms", "change_id", "ratio", "logged_ms")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each edge, including deletes. Supports batch and streaming."""
    return (
        changes.groupBy(*EDGE_KEYS)
        .agg(F.max(_change_sort_key()).alias("last"))
        .select(*EDGE_KEYS, "last.*")
    )


def compute_logging_delays(change_log: DataFrame) -> DataFrame:
    """Return ``(change_id, event_dt, logged_dt, days_late)`` for every distinct entry."""
    event_date = date_of_millis(F.col("event_ms"))
    logged_date = date_of_millis(F.col("logged_ms"))
    return (
        change_log.select("change_id", "event_ms", "logged_ms")
        .distinct()
        .select(
            "change_id",
            format_day(event_date).alias("event_dt"),
            format_day(logged_date).alias("logged_dt"),
            F.datediff(logged_date, event_date).alias("days_late"),
        )
    )


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the latest changes into ``edges`` and return ``(srcid, dstid, ratio, origin)``.

    ``origin`` is ``kept``, ``updated`` or ``inserted``.
    """
    snapshot = edges.select(*EDGE_KEYS, F.col("ratio").alias("stored_ratio"))
    is_unchanged = F.col("change_id").isNull()
    origin = (
        F.when(is_unchanged, "kept")
        .when(F.col("stored_ratio").isNotNull(), "updated")
        .otherwise("inserted")
    )
    return (
        snapshot.join(get_latest_changes(changes), list(EDGE_KEYS), "full")
        .where(is_unchanged | F.col("ratio").isNotNull())
        .select(
            *EDGE_KEYS,
            F.coalesce("ratio", "stored_ratio").alias("ratio"),
            origin.alias("origin"),
        )
    )


def find_edge_mismatches(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return edges that disagree with their latest change; ``problem`` gives the mismatch type."""
    snapshot = edges.select(*EDGE_KEYS, F.col("ratio").alias("snapshot_ratio"))
    problem = (
        F.when(F.col("log_ratio").isNull(), "not_deleted")
        .when(F.col("snapshot_ratio").isNull(), "missing")
        .otherwise("ratio_differs")
    )
    return (
        get_latest_changes(changes)
        .withColumnRenamed("ratio", "log_ratio")
        .join(snapshot, list(EDGE_KEYS), "left")
        .where(~F.col("log_ratio").eqNullSafe(F.col("snapshot_ratio")))
        .select(
            *EDGE_KEYS,
            problem.alias("problem"),
            "snapshot_ratio",
            "log_ratio",
            "change_id",
        )
    )


def compute_late_corrections(
    daily_edges: DataFrame, changes: DataFrame, days: Sequence[str]
) -> DataFrame:
    """Return ``(dt, srcid, dstid, old_ratio, new_ratio, change_id)`` for late-arriving changes.

    An edge is corrected for a day if the change in effect at the end of that day was logged
    after the day ended and differs from the snapshot.
    """
    effective_changes = [
        F.struct(
            F.lit(day).alias("dt"),
            F.lit(end_ms(day)).cast("long").alias("day_end"),
            F.max(F.when(F.col("event_ms") < end_ms(day), _change_sort_key())).alias(
                "change"
            ),
        )
        for day in days
    ]
    late_changes = (
        changes.groupBy(*EDGE_KEYS)
        .agg(F.array(*effective_changes).alias("days"))
        .select(*EDGE_KEYS, F.inline("days"))
        .where(F.col("change.logged_ms") >= F.col("day_end"))
        .select(
            "dt",
            *EDGE_KEYS,
            F.col("change.ratio").alias("new_ratio"),
            "change.change_id",
        )
    )
    snapshots = daily_edges.select("dt", *EDGE_KEYS, F.col("ratio").alias("old_ratio"))
    return (
        late_changes.join(snapshots, ["dt", *EDGE_KEYS], "left")
        .where(~F.col("old_ratio").eqNullSafe(F.col("new_ratio")))
        .select("dt", *EDGE_KEYS, "old_ratio", "new_ratio", "change_id")
    )


def apply_corrections(daily_edges: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply late corrections to stored edges and return ``(dt, srcid, dstid, ratio, origin)``."""
    restated = corrections.where(F.col("new_ratio").isNotNull()).select(
        "dt",
        *EDGE_KEYS,
        F.col("new_ratio").alias("ratio"),
        F.lit("restated").alias("origin"),
    )
    return restated.unionByName(
        daily_edges.join(corrections, ["dt", *EDGE_KEYS], "anti")
    )
