"""Runs of the streaming jobs, each processing all available data in the register's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakelens.days import end_ms
from stakelens.plans.definitions import (
    CHANGES_SQL,
    EDGE_ROWS_SQL,
    LATEST_PER_PAIR_SQL,
    utc_date_sql,
    single_day_sql,
    walks_sql,
)
from stakelens.plans.inputs import FIRST_DAY
from stakelens.sources.register import FolderRegister
from stakelens.sources.scratch import new_output_folder
from stakelens.streaming.holdings import CurrentEdges, CurrentStakes
from stakelens.streaming.ingest import SnapshotIngest
from stakelens.streaming.monitors import (
    ChangeBursts,
    DailyChangeCounts,
    OwnerNotices,
    ThresholdAlerts,
)


def stream_snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the snapshot files exactly once, and count accepted and quarantined rows."""
    return SnapshotIngest(FolderRegister(spark, folder), new_output_folder(spark)).run()


STREAM_SNAPSHOT_INGEST_SQL = f"""{EDGE_ROWS_SQL}
SELECT dt, holder_kind, count(*) FILTER (usable) AS accepted,
       count(*) FILTER (NOT usable) AS quarantined,
       coalesce(sum(ratio) FILTER (usable), 0) AS ratio_sum
FROM (SELECT *, srcid IS NOT NULL AND dstid IS NOT NULL AND ratio IS NOT NULL AS usable FROM raw)
GROUP BY dt, holder_kind
"""


def stream_current_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain current direct holdings from upserts and deletes that may arrive out of order."""
    return CurrentEdges(FolderRegister(spark, folder), new_output_folder(spark)).run()


STREAM_CURRENT_EDGES_SQL = f"""WITH {CHANGES_SQL}
SELECT srcid, dstid, ratio, event_ms, change_id
FROM (SELECT * FROM changes {LATEST_PER_PAIR_SQL}) WHERE ratio IS NOT NULL
"""


def stream_daily_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count changes, deletes and late arrivals per event date, deduplicating redeliveries."""
    return DailyChangeCounts(
        FolderRegister(spark, folder), new_output_folder(spark)
    ).run()


STREAM_DAILY_CHANGE_COUNTS_SQL = f"""
SELECT strftime(event_day, '%Y%m%d') AS event_dt, coalesce(holder_kind, 'unknown') AS holder_kind,
       count(*) AS n_changes, count(*) FILTER (is_delete) AS n_deletes,
       count(*) FILTER (logged_ms >= epoch_ms(event_day + INTERVAL 1 DAY)) AS n_late
FROM (SELECT DISTINCT *, {utc_date_sql("event_ms")} AS event_day FROM edge_changes)
WHERE event_day IS NOT NULL GROUP BY ALL
"""


def stream_threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit alerts when a direct holding crosses 5%, 25% or 50%, correcting for late changes."""
    return ThresholdAlerts(
        FolderRegister(spark, folder), new_output_folder(spark)
    ).run()


STREAM_THRESHOLD_ALERTS_SQL = f"""WITH {CHANGES_SQL},
steps AS (
    SELECT change_id, srcid, dstid, coalesce(ratio, 0) AS new_ratio,
           lag(coalesce(ratio, 0))
               OVER (PARTITION BY srcid, dstid ORDER BY event_ms, change_id) AS old_ratio
    FROM changes
)
SELECT change_id, threshold_pct, srcid, dstid,
       if(new_ratio >= threshold_pct / 100, 'up', 'down') AS direction, old_ratio, new_ratio
FROM (SELECT *, unnest([5, 25, 50]) AS threshold_pct FROM steps)
WHERE (old_ratio >= threshold_pct / 100) <> (new_ratio >= threshold_pct / 100)
"""


def stream_change_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of shareholder changes in a company, a sign of restructuring or takeover."""
    return ChangeBursts(FolderRegister(spark, folder), new_output_folder(spark)).run()


STREAM_CHANGE_BURSTS_SQL = f"""WITH {CHANGES_SQL},
pauses AS (
    SELECT *, CAST(event_ms AS HUGEINT)
              - lag(event_ms) OVER (PARTITION BY dstid ORDER BY event_ms) AS pause
    FROM changes
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 6 * 3600 * 1000)
                  OVER (PARTITION BY dstid ORDER BY event_ms) AS burst
    FROM pauses
)
SELECT dstid AS company, min(event_ms) AS first_ms, max(event_ms) AS last_ms,
       count(*) AS n_changes, count(DISTINCT srcid) AS n_holders
FROM numbered GROUP BY dstid, burst HAVING count(*) >= 4
"""


def stream_holdings_refresh(
    spark: SparkSession, folder: str, dt: str = FIRST_DAY
) -> DataFrame:
    """Maintain total stakes within five hops from a snapshot and the changes logged after it."""
    return CurrentStakes(
        FolderRegister(spark, folder), new_output_folder(spark), dt
    ).run()


STREAM_HOLDINGS_REFRESH_SQL = f"""{EDGE_ROWS_SQL}, {CHANGES_SQL},
deciding AS (SELECT * FROM changes WHERE logged_ms >= {end_ms(FIRST_DAY)} {LATEST_PER_PAIR_SQL}),
edges AS (
    SELECT dt, srcid, dstid, ratio FROM daily ANTI JOIN deciding USING (srcid, dstid)
    WHERE dt = '{FIRST_DAY}'
    UNION ALL
    SELECT '{FIRST_DAY}', srcid, dstid, ratio FROM deciding WHERE ratio IS NOT NULL
),
{walks_sql()}
SELECT id, company, ratio FROM stakes
"""


def stream_affected_owners(
    spark: SparkSession, folder: str, dt: str = FIRST_DAY
) -> DataFrame:
    """Emit a notice per shareholder change to the company's large owners as of snapshot ``dt``."""
    return OwnerNotices(
        FolderRegister(spark, folder), new_output_folder(spark), dt
    ).run()


STREAM_AFFECTED_OWNERS_SQL = f"""{single_day_sql(FIRST_DAY)}, {CHANGES_SQL}
SELECT change_id, id AS owner_id, company, stakes.ratio
FROM changes JOIN stakes ON company = dstid WHERE id <> srcid AND round(stakes.ratio, 12) >= 0.25
"""
