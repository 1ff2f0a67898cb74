"""Reports on business dates and day-over-day changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.days import day_range, end_ms, previous_day
from stakelens.functions.dates import shift_day
from stakelens.jobs import upkeep
from stakelens.operators import changes, history
from stakelens.operators.edges import pivot_by_day
from stakelens.operators.graph import Graph
from stakelens.plans.definitions import (
    CHANGES_SQL,
    ALL_DAYS_SQL,
    LATEST_PER_PAIR_SQL,
    REPORT_DAY_SQL,
    utc_date_sql,
)
from stakelens.plans.inputs import (
    FIRST_DAY,
    LAST_DAY,
    REPORT_DAY,
    load_day_edges,
    load_decoded_edges,
    table,
)
from stakelens.sources.register import FolderRegister
from stakelens.sources.warehouse import Warehouse


def date_shift(spark: SparkSession, folder: str, days: int = -40) -> DataFrame:
    """Return each company's founding date and that date shifted by -1, +1 and ``days`` days."""
    founded = F.col("founded")
    return table(spark, folder, "companies").select(
        "company_id",
        shift_day(founded, 0).alias("founded_day"),
        (shift_day(founded, 0) != founded).alias("rolled"),
        shift_day(founded, -1).alias("yesterday"),
        shift_day(founded, 1).alias("tomorrow"),
        shift_day(founded, days).alias("shifted"),
    )


DATE_SHIFT_SQL = """
WITH digits AS (
    SELECT company_id, founded,
           CAST(CASE WHEN regexp_full_match(founded, '[0-9]{8}')
                      AND founded[1:4] BETWEEN '1600' AND '9000' THEN founded END AS INT) AS n
    FROM companies
),
meant AS (
    SELECT *,
           make_date(n // 10000, 1, 1) + to_months(n // 100 % 100 - 1) + to_days(n % 100 - 1) AS d
    FROM digits
)
SELECT company_id, strftime(d, '%Y%m%d') AS founded_day, strftime(d, '%Y%m%d') <> founded AS rolled,
       strftime(d - INTERVAL 1 DAY, '%Y%m%d') AS yesterday,
       strftime(d + INTERVAL 1 DAY, '%Y%m%d') AS tomorrow,
       strftime(d - INTERVAL 40 DAY, '%Y%m%d') AS shifted
FROM meant
"""


def millis_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each change log entry's event date, logged date and logging delay in days."""
    return changes.compute_logging_delays(table(spark, folder, "edge_changes"))


MILLIS_TO_DATE_SQL = f"""
SELECT DISTINCT change_id, strftime(event_day, '%Y%m%d') AS event_dt,
       strftime(logged_day, '%Y%m%d') AS logged_dt, CAST(logged_day - event_day AS INT) AS days_late
FROM (
    SELECT change_id, {utc_date_sql("event_ms")} AS event_day, {utc_date_sql("logged_ms")} AS logged_day
    FROM edge_changes
)
"""


def edge_daily_diff(
    spark: SparkSession,
    folder: str,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Return the direct holdings added, removed or changed between consecutive snapshots."""
    decoded_df = load_decoded_edges(spark, folder)
    spans = history.split_into_overlapping_spans(day_range(first_day, last_day))
    diff_dfs = [
        history.diff_edges(pivot_by_day(decoded_df, days), days) for days in spans
    ]
    return reduce(DataFrame.unionByName, diff_dfs)


EDGE_DAILY_DIFF_SQL = f"""{ALL_DAYS_SQL},
earlier AS (
    SELECT days.dt, srcid, dstid, ratio AS old_ratio FROM edges JOIN days ON edges.dt = day_before
),
later AS (SELECT dt, srcid, dstid, ratio AS new_ratio FROM edges WHERE dt > '{FIRST_DAY}')
SELECT dt, srcid, dstid,
       CASE WHEN old_ratio IS NULL THEN 'added' WHEN new_ratio IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_ratio, new_ratio
FROM earlier FULL JOIN later USING (dt, srcid, dstid) WHERE old_ratio IS DISTINCT FROM new_ratio
"""


def edge_history_intervals(
    spark: SparkSession,
    folder: str,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Write and return the SCD Type 2 history table: one row per holding and validity interval."""
    warehouse = Warehouse.fresh(spark)
    upkeep.build_history(FolderRegister(spark, folder), warehouse, first_day, last_day)
    return warehouse.read(upkeep.EDGE_HISTORY)


EDGE_HISTORY_INTERVALS_SQL = f"""{ALL_DAYS_SQL},
marked AS (
    SELECT *, coalesce(lag(dt) OVER pair = day_before AND lag(ratio) OVER pair = ratio, false)
              AS goes_on
    FROM edges JOIN days USING (dt) WINDOW pair AS (PARTITION BY srcid, dstid ORDER BY dt)
),
runs AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY srcid, dstid ORDER BY dt) AS run
    FROM marked
)
SELECT srcid, dstid, min(dt) AS valid_from, max(dt) AS valid_to, max(ratio) AS ratio,
       max(dt) = '{LAST_DAY}' AS is_current
FROM runs GROUP BY srcid, dstid, run
"""


def stake_daily_moves(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Find look-through stakes that changed by at least one percentage point since the previous day."""
    days = [previous_day(dt), dt]
    return history.find_stake_changes(
        Graph(pivot_by_day(load_decoded_edges(spark, folder), days)), *days
    )


STAKE_DAILY_MOVES_SQL = f"""{ALL_DAYS_SQL},
earlier AS (
    SELECT id, company, ratio AS old_ratio FROM stakes WHERE dt = '{previous_day(REPORT_DAY)}'
),
later AS (SELECT id, company, ratio AS new_ratio FROM stakes WHERE dt = '{REPORT_DAY}'),
traders AS (
    SELECT srcid FROM edges WHERE dt IN ('{previous_day(REPORT_DAY)}', '{REPORT_DAY}')
    GROUP BY srcid, dstid, ratio HAVING count(*) = 1
)
SELECT id, company, old_ratio, new_ratio, id NOT IN (SELECT srcid FROM traders) AS passive
FROM earlier FULL JOIN later USING (id, company)
WHERE round(abs(coalesce(new_ratio, 0) - coalesce(old_ratio, 0)), 12) >= 0.01
"""


def beneficial_owner_changes(
    spark: SparkSession,
    folder: str,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Find the persons who gained or lost beneficial ownership of a company on each day."""
    spans = history.split_into_overlapping_spans(day_range(first_day, last_day))
    change_dfs = [
        history.find_owner_changes(load_decoded_edges(spark, folder, *days), days)
        for days in spans
    ]
    return reduce(DataFrame.unionByName, change_dfs)


BENEFICIAL_OWNER_CHANGES_SQL = f"""{ALL_DAYS_SQL},
owners AS (
    SELECT dt, company, id AS person, ratio FROM stakes s
    WHERE round(ratio, 12) >= 0.25
      AND EXISTS (FROM kept WHERE holder_kind = 'person' AND kept.dt = s.dt AND srcid = id)
),
earlier AS (SELECT days.dt, company, person, ratio FROM owners JOIN days ON owners.dt = day_before),
later AS (SELECT * FROM owners WHERE dt > '{FIRST_DAY}')
SELECT dt, company, person, if(earlier.ratio IS NULL, 'gained', 'lost') AS change_kind,
       coalesce(earlier.ratio, later.ratio) AS ratio
FROM earlier FULL JOIN later USING (dt, company, person)
WHERE earlier.ratio IS NULL OR later.ratio IS NULL
"""


def snapshot_feed_reconcile(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Find direct holdings that differ between a day's snapshot and the change log as of that day."""
    change_log_df = table(spark, folder, "edge_changes").where(
        F.col("logged_ms") < end_ms(dt)
    )
    return changes.find_edge_mismatches(
        load_day_edges(spark, folder, dt), changes.parse_valid_changes(change_log_df)
    )


SNAPSHOT_FEED_RECONCILE_SQL = f"""{REPORT_DAY_SQL}, {CHANGES_SQL},
deciding AS (SELECT * FROM changes WHERE logged_ms < {end_ms(REPORT_DAY)} {LATEST_PER_PAIR_SQL})
SELECT srcid, dstid,
       CASE WHEN d.ratio IS NULL THEN 'not_deleted' WHEN e.ratio IS NULL THEN 'missing'
            ELSE 'ratio_differs' END AS problem,
       e.ratio AS snapshot_ratio, d.ratio AS log_ratio, change_id
FROM deciding d LEFT JOIN edges e USING (srcid, dstid) WHERE d.ratio IS DISTINCT FROM e.ratio
"""
