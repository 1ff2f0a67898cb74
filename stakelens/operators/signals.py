"""Detection of threshold crossings and bursts in change events.

Both expect valid, deduplicated changes. Neither sorts all changes for a key in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.dates import floor_div
from stakelens.operators.changes import EDGE_KEYS
from stakelens.operators.skew import hot_key_join
from stakelens.sources.scratch import materialize, store

# Direct holdings must be disclosed when they cross these percentages.
DISCLOSURE_PERCENTS = (5, 25, 50)
BURST_GAP_MS = 6 * 60 * 60 * 1000
MIN_BURST_CHANGES = 4


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add a ``previous`` column holding ``value_col`` from the preceding row of the same key.

    This is a skew-tolerant ``lag``; ``order_cols`` must be unique within a key. Rows are
    range-partitioned into even chunks, and a window runs within each. The first row of a chunk gets
    its predecessor from a second window over just the first and last row of every chunk.
    """
    sort_cols = [*keys, *order_cols]
    chunked = materialize(
        df.repartitionByRange(*sort_cols).withColumn("chunk", F.spark_partition_id())
    )
    record = F.struct(*sort_cols, value_col)
    boundary_lags = (
        chunked.groupBy("chunk")
        .agg(F.array_distinct(F.array(F.min(record), F.max(record))).alias("borders"))
        .select(F.inline("borders"))
        .select(
            *sort_cols,
            F.lag(value_col).over(Window.partitionBy(*keys).orderBy(*order_cols)),
        )
        .toDF(*sort_cols, "carried")
    )
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy(*order_cols)
    previous = F.when(
        F.row_number().over(chunk_window) > 1, F.lag(value_col).over(chunk_window)
    )
    return (
        chunked.join(materialize(boundary_lags), sort_cols, "left")
        .withColumn("previous", previous.otherwise(F.col("carried")))
        .drop("chunk", "carried")
    )


def detect_threshold_crossings(
    changes: DataFrame, threshold_pcts: Sequence[int] = DISCLOSURE_PERCENTS
) -> DataFrame:
    """Return one row per change and crossed threshold, with direction ``up`` or ``down``.

    A delete sets the ratio to 0. An edge's first change has no previous ratio and yields no rows.
    """
    ratios = changes.select(
        *EDGE_KEYS,
        "event_ms",
        "change_id",
        F.coalesce("ratio", F.lit(0.0)).alias("new_ratio"),
    )
    threshold = F.col("threshold_pct") / 100
    threshold_met = F.col("new_ratio") >= threshold
    return (
        with_previous_value(ratios, EDGE_KEYS, ["event_ms", "change_id"], "new_ratio")
        .withColumn("threshold_pct", F.explode(F.lit(list(threshold_pcts))))
        .where(threshold_met != (F.col("previous") >= threshold))
        .select(
            "change_id",
            "threshold_pct",
            *EDGE_KEYS,
            F.when(threshold_met, "up").otherwise("down").alias("direction"),
            F.col("previous").alias("old_ratio"),
            "new_ratio",
        )
    )


def detect_bursts(
    changes: DataFrame, gap_ms: int = BURST_GAP_MS, min_changes: int = MIN_BURST_CHANGES
) -> DataFrame:
    """Sessionize changes into bursts of ``(company, first_ms, last_ms, n_changes, n_holders)``.

    A gap longer than ``gap_ms`` ends a burst. Time is bucketed into slots of that length, so a slot
    never spans two bursts. Changes are aggregated per company and slot; only those rows are sorted.
    """
    first_ms = F.min("first_ms").alias("first_ms")
    last_ms = F.max("last_ms").alias("last_ms")
    slot = floor_div(F.col("event_ms"), gap_ms).alias("slot")
    per_holder = store(
        changes.groupBy(F.col("dstid").alias("company"), slot, "srcid").agg(
            F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"),
            F.count(F.lit(1)).alias("n_changes"),
        )
    )
    company_window = Window.partitionBy("company").orderBy("slot")
    idle_ms = F.try_subtract(F.col("first_ms"), F.lag("last_ms").over(company_window))
    burst_ids = (
        per_holder.rows.groupBy("company", "slot")
        .agg(first_ms, last_ms)
        .withColumn("starts_burst", F.coalesce(idle_ms > gap_ms, F.lit(True)))
        .select(
            "company",
            "slot",
            F.count_if("starts_burst").over(company_window).alias("burst"),
        )
    )
    return (
        hot_key_join(per_holder, burst_ids, ["company", "slot"], spread_by="srcid")
        .groupBy("company", "burst")
        .agg(
            first_ms,
            last_ms,
            F.sum("n_changes").alias("n_changes"),
            F.count_distinct("srcid").alias("n_holders"),
        )
        .where(F.col("n_changes") >= min_changes)
        .drop("burst")
    )
