"""Due diligence reports: pairwise party checks and watchlist screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakelens.operators import screening
from stakelens.operators.connections import find_shortest_paths
from stakelens.operators.edges import decode
from stakelens.operators.owners import find_large_stakes
from stakelens.plans.definitions import (
    EDGE_ROWS_SQL,
    REPORT_DAY_SQL,
    utc_date_sql,
    walks_sql,
)
from stakelens.plans.inputs import REPORT_DAY, load_day_edges, load_day_graph, table
from stakelens.sources.register import FolderRegister


def stake_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stake for each requested pair in the snapshot from the day before the request."""
    register = FolderRegister(spark, folder)
    requests = screening.add_request_dates(register.table("pair_checks"))
    days = screening.get_available_request_days(requests, register.raw_edges())
    return screening.look_up_stakes(requests, decode(register.raw_edges()), days)


STAKE_LOOKUP_SQL = f"""{EDGE_ROWS_SQL},
edges AS (SELECT * FROM daily),
{walks_sql()},
requests AS (
    SELECT check_id, left_id AS id, right_id AS company,
           strftime({utc_date_sql("asked_ms")} - 1, '%Y%m%d') AS dt
    FROM pair_checks
)
SELECT check_id, dt, ratio IS NOT NULL AS linked, ratio
FROM requests LEFT JOIN stakes USING (dt, id, company)
"""


def related_party_check(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Check whether one party of each requested pair owns the other, or both share an owner."""
    checks = table(spark, folder, "pair_checks")
    ownership = find_large_stakes(
        load_day_graph(spark, folder, dt), into=screening.get_parties(checks)
    )
    return screening.classify_related_parties(checks, ownership)


RELATED_PARTY_CHECK_SQL = f"""{REPORT_DAY_SQL},
owns AS (SELECT id, company FROM stakes WHERE round(ratio, 12) >= 0.25),
examined AS (
    SELECT check_id,
           (SELECT min(id) FROM owns l JOIN owns r USING (id)
            WHERE l.company = left_id AND r.company = right_id
              AND id <> left_id AND id <> right_id) AS third,
           CASE WHEN left_id IS NULL OR right_id IS NULL THEN 'invalid'
                WHEN left_id = right_id THEN 'same'
                WHEN EXISTS (FROM owns WHERE id = left_id AND company = right_id) THEN 'left_owns'
                WHEN EXISTS (FROM owns WHERE id = right_id AND company = left_id) THEN 'right_owns'
           END AS tie
    FROM pair_checks
)
SELECT check_id, coalesce(tie, if(third IS NULL, 'none', 'common_owner')) AS relation,
       if(tie IS NULL, third, NULL) AS common_owner
FROM examined
"""


def party_connection_paths(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Find the shortest undirected path over significant holdings for each requested pair."""
    return find_shortest_paths(
        load_day_edges(spark, folder, dt), table(spark, folder, "pair_checks")
    )


def watchlist_exposure(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Compute each company's exposure to owners on each watchlist within five hops."""
    members = screening.get_watchlist_members(table(spark, folder, "watchlist"))
    return screening.compute_watchlist_exposure(
        load_day_graph(spark, folder, dt), members
    )


WATCHLIST_EXPOSURE_SQL = f"""{REPORT_DAY_SQL}
SELECT list_name, company, count(*) AS members, max(ratio) AS max_stake, min(min_hops) AS min_hops
FROM stakes JOIN (SELECT DISTINCT entity_id, list_name FROM watchlist) ON entity_id = id
WHERE list_name IS NOT NULL AND id <> company GROUP BY ALL
"""


def watchlist_blocked_companies(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Transitively find companies owned 50% or more in total by watchlisted or blocked parties."""
    members = screening.get_watchlist_members(table(spark, folder, "watchlist"))
    return screening.find_blocked_companies(load_day_edges(spark, folder, dt), members)
