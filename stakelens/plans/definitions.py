"""Shared fragments of the reference SQL that defines each report's expected result.

The queries use the DuckDB dialect and read views named after the register's tables. They favor
clarity over speed and enumerate every walk. The tests compare each report with its reference query.
"""

from __future__ import annotations

from stakelens.days import day_range
from stakelens.plans.inputs import FIRST_DAY, LAST_DAY, REPORT_DAY

# Matches a decimal number with optional ASCII padding; the capture group excludes a d or f suffix.
_DECIMAL_PATTERN = r"^[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$"
_NUMBER_SQL = (
    f"TRY_CAST(regexp_extract(stock_ratio, '{_DECIMAL_PATTERN}', 1) AS DOUBLE)"
)
RATIO_SQL = f"CASE WHEN stock_ratio IS NULL THEN 0 WHEN isfinite({_NUMBER_SQL}) THEN {_NUMBER_SQL} END"

# raw: all rows with their ratio, if parseable. kept: valid rows. daily: one row per day and pair.
EDGE_ROWS_SQL = f"""
WITH RECURSIVE raw AS (
    SELECT 'person' AS holder_kind, dt, srcid, dstid, stock_ratio, {RATIO_SQL} AS ratio
    FROM person_edges
    UNION ALL
    SELECT 'company', dt, srcid, dstid, stock_ratio, {RATIO_SQL} FROM company_edges
),
kept AS (SELECT * FROM raw WHERE srcid IS NOT NULL AND dstid IS NOT NULL AND ratio IS NOT NULL),
daily AS (SELECT dt, srcid, dstid, max(ratio) AS ratio FROM kept GROUP BY ALL)"""

# Valid, deduplicated change log entries; deletes have a null ratio.
CHANGES_SQL = f"""
changes AS (
    SELECT DISTINCT change_id, srcid, dstid, event_ms, logged_ms,
           CASE WHEN NOT is_delete THEN {RATIO_SQL} END AS ratio
    FROM edge_changes
    WHERE srcid IS NOT NULL AND dstid IS NOT NULL AND event_ms IS NOT NULL
      AND (is_delete OR {RATIO_SQL} IS NOT NULL)
)"""

# Keeps the latest change for each (srcid, dstid) pair.
LATEST_PER_PAIR_SQL = """
QUALIFY row_number() OVER (PARTITION BY srcid, dstid ORDER BY event_ms DESC, change_id DESC) = 1"""

# Each day of the default period, with its previous day and exclusive end in epoch milliseconds.
DAYS_SQL = f"""
days AS (
    SELECT dt, lag(dt) OVER (ORDER BY dt) AS day_before,
           epoch_ms(strptime(dt, '%Y%m%d') + INTERVAL 1 DAY) AS end_ms
    FROM unnest({day_range(FIRST_DAY, LAST_DAY)}) AS listed(dt)
)"""


def utc_date_sql(millis: str) -> str:
    """Build SQL converting epoch milliseconds to a UTC date, null outside years 1600 to 9000."""
    start_ms, end_ms = (f"epoch_ms(TIMESTAMP '{year}-01-01')" for year in (1600, 9001))
    return f"CAST(epoch_ms(if({millis} >= {start_ms} AND {millis} < {end_ms}, {millis}, NULL)) AS DATE)"


def walks_sql(max_hops: int = 5) -> str:
    """Build the ``walks`` and ``stakes`` CTEs over ``edges``, computed separately per ``dt``."""
    return f"""
walks AS (
    SELECT dt, srcid AS id, dstid AS child, dstid AS company, [srcid, dstid] AS ids,
           1 AS hops, ratio
    FROM edges
    UNION ALL
    SELECT w.dt, id, child, dstid, list_append(ids, dstid), hops + 1, w.ratio * e.ratio
    FROM walks w JOIN edges e ON e.dt = w.dt AND e.srcid = w.company
    WHERE hops < {max_hops}
),
stakes AS (
    SELECT dt, id, company, sum(ratio) AS ratio, max(ratio) FILTER (hops = 1) AS direct_ratio,
           min(hops) AS min_hops
    FROM walks GROUP BY ALL
)"""


def single_day_sql(dt: str = REPORT_DAY, only: str = "true", max_hops: int = 5) -> str:
    """Build one day's CTEs: ``edges`` matching ``only``, ``ids``, ``persons`` and :func:`walks_sql`."""
    return f"""{EDGE_ROWS_SQL},
edges AS (SELECT * FROM daily WHERE dt = '{dt}' AND {only}),
ids AS (SELECT DISTINCT unnest([srcid, dstid]) AS id FROM edges),
persons AS (SELECT DISTINCT srcid AS id FROM kept WHERE dt = '{dt}' AND holder_kind = 'person'),
{walks_sql(max_hops)}"""


REPORT_DAY_SQL = single_day_sql()

ALL_DAYS_SQL = f"""{EDGE_ROWS_SQL}, {DAYS_SQL},
edges AS (SELECT * FROM daily WHERE dt IN (SELECT dt FROM days)),
{walks_sql()}"""

ROUTES_SQL = "SELECT id, child, company, sum(ratio) AS ratio FROM walks GROUP BY ALL"


def map_agg_sql(key: str, value: str) -> str:
    """Build a SQL aggregate that returns a non-null map sorted by key, skipping null keys."""
    entries = f"list(({key}, {value}) ORDER BY {key}) FILTER ({key} IS NOT NULL)"
    return f"coalesce(map_from_entries({entries}), MAP {{}})"


# Append to single_day_sql() to produce the nested result.
NESTED_SQL = f""",
branches AS (SELECT id, child, {map_agg_sql("company", "ratio")} AS below FROM ({ROUTES_SQL}) GROUP BY ALL)
SELECT id, {map_agg_sql("child", "below")} AS "values" FROM ids LEFT JOIN branches USING (id) GROUP BY id
"""
