"""End-to-end runs of the table jobs in a fresh warehouse, each returning its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.days import end_ms, start_ms, previous_day
from stakelens.functions.dates import is_day_text
from stakelens.jobs import holdings, intake, upkeep
from stakelens.operators.checksums import find_mismatched_holders
from stakelens.operators.nested import explode_holdings, merge_routes
from stakelens.operators.walks import MAX_HOPS
from stakelens.plans.definitions import (
    CHANGES_SQL,
    EDGE_ROWS_SQL,
    ALL_DAYS_SQL,
    LATEST_PER_PAIR_SQL,
    NESTED_SQL,
    REPORT_DAY_SQL,
    ROUTES_SQL,
    single_day_sql,
    walks_sql,
)
from stakelens.plans.inputs import (
    FIRST_DAY,
    LAST_DAY,
    REPORT_DAY,
    SECOND_DAY,
    load_day_graph,
    table,
)
from stakelens.sources.register import FolderRegister
from stakelens.sources.warehouse import Warehouse


def daily_holdings_job(
    spark: SparkSession, folder: str, dt: str = LAST_DAY, degree: int = MAX_HOPS
) -> DataFrame:
    """Run the daily job, which writes one day's stakes in nested form to that day's table."""
    warehouse = Warehouse.fresh(spark)
    return warehouse.read(
        holdings.run_daily(FolderRegister(spark, folder), warehouse, dt, degree)
    )


DAILY_HOLDINGS_JOB_SQL = single_day_sql(LAST_DAY) + NESTED_SQL


def save_roundtrip(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Save a day's nested result, skipping malformed rows, and read it back as flat rows."""
    warehouse = Warehouse.fresh(spark)
    holdings_table = holdings.run_daily(
        FolderRegister(spark, folder), warehouse, dt, strict=False
    )
    return explode_holdings(warehouse.read(holdings_table))


SAVE_ROUNDTRIP_SQL = f"{REPORT_DAY_SQL} {ROUTES_SQL}"


def stored_holdings_flattened(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Flatten the saved nested table to one stake per holder and company, with its main route."""
    return merge_routes(save_roundtrip(spark, folder, dt))


STORED_HOLDINGS_FLATTENED_SQL = f"""{REPORT_DAY_SQL}
SELECT id, company, sum(ratio) AS ratio, count(*) AS routes,
       first(child ORDER BY round(ratio, 12) DESC, child) AS main_child
FROM ({ROUTES_SQL}) GROUP BY id, company
"""


def holdings_daily_partitions(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY, degree: int = 3
) -> DataFrame:
    """Publish partition ``dt``, backfill the previous day, then rerun ``dt`` on the same table."""
    register = FolderRegister(spark, folder)
    warehouse = Warehouse.fresh(spark)
    for day in (dt, previous_day(dt), dt):
        holdings.publish_day(register, warehouse, day, degree)
    routes = warehouse.read(holdings.routes_table(degree))
    return routes.select("dt", "id", "child", "company", "ratio")


HOLDINGS_DAILY_PARTITIONS_SQL = f"""{EDGE_ROWS_SQL},
edges AS (SELECT * FROM daily WHERE dt IN ('{previous_day(REPORT_DAY)}', '{REPORT_DAY}')),
{walks_sql(3)}
SELECT dt, id, child, company, sum(ratio) AS ratio FROM walks GROUP BY ALL
"""


def holdings_backfill_resume(
    spark: SparkSession,
    folder: str,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Backfill total stakes for two days, then resume the backfill for the remaining days."""
    register = FolderRegister(spark, folder)
    warehouse = Warehouse.fresh(spark)
    holdings.backfill(register, warehouse, first_day, last_day, max_days=2)
    holdings.backfill(register, warehouse, first_day, last_day)
    return warehouse.read(holdings.totals_table(MAX_HOPS)).select(
        "dt", "id", "company", "ratio"
    )


HOLDINGS_BACKFILL_RESUME_SQL = (
    f"{ALL_DAYS_SQL} SELECT dt, id, company, ratio FROM stakes"
)


def holdings_incremental_refresh(
    spark: SparkSession, folder: str, dt: str = LAST_DAY
) -> DataFrame:
    """Publish the previous day in full, then compute ``dt`` incrementally from changed edges."""
    register = FolderRegister(spark, folder)
    warehouse = Warehouse.fresh(spark)
    holdings.publish_day(register, warehouse, previous_day(dt))
    return warehouse.read_partition(holdings.refresh_day(register, warehouse, dt), dt)


HOLDINGS_INCREMENTAL_REFRESH_SQL = f"{single_day_sql(LAST_DAY)} {ROUTES_SQL}"


def holdings_outdated(
    spark: SparkSession, folder: str, dt: str = LAST_DAY
) -> DataFrame:
    """Publish the previous day, then use checksums to find holders with stale stakes on ``dt``."""
    warehouse = Warehouse.fresh(spark)
    previous_dt = previous_day(dt)
    routes_table = holdings.publish_day(
        FolderRegister(spark, folder), warehouse, previous_dt
    )
    previous_routes = warehouse.read_partition(routes_table, previous_dt)
    return find_mismatched_holders(previous_routes, load_day_graph(spark, folder, dt))


def insert_partition(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Load company edges by day, then overwrite partition ``dt`` with the previous day's rows."""
    company_edges = table(spark, folder, "company_edges")
    warehouse = Warehouse.fresh(spark)
    warehouse.overwrite_partitions(
        intake.RAW_EDGES, company_edges.where(is_day_text(F.col("dt")))
    )
    replacement_edges = company_edges.where(F.col("dt") == previous_day(dt))
    warehouse.overwrite_partition(
        intake.RAW_EDGES,
        replacement_edges.select("stock_ratio", "dt", "dstid", "srcid"),
        dt,
    )
    return warehouse.read(intake.RAW_EDGES)


INSERT_PARTITION_SQL = f"""
SELECT srcid, dstid, stock_ratio, dt FROM company_edges
WHERE regexp_full_match(dt, '[0-9]{{8}}') AND dt <> '{REPORT_DAY}'
UNION ALL
SELECT srcid, dstid, stock_ratio, '{REPORT_DAY}' FROM company_edges
WHERE dt = '{previous_day(REPORT_DAY)}'
"""


def insert_partition_multi(
    spark: SparkSession, folder: str, dt: str = SECOND_DAY
) -> DataFrame:
    """Load both sources, overwrite one day's person partition and clear its company partition."""
    register = FolderRegister(spark, folder)
    warehouse = Warehouse.fresh(spark)
    target_table = intake.RAW_EDGES_BY_KIND
    warehouse.overwrite_partitions(
        target_table, register.raw_edges().where(is_day_text(F.col("dt")))
    )
    replacement_edges = register.table("person_edges").where(
        F.col("dt") == previous_day(dt)
    )
    warehouse.overwrite_partition(target_table, replacement_edges, dt, "person")
    warehouse.clear_partition(target_table, dt, "company")
    return warehouse.read(target_table)


INSERT_PARTITION_MULTI_SQL = f"""{EDGE_ROWS_SQL}
SELECT srcid, dstid, stock_ratio, dt, holder_kind FROM raw
WHERE regexp_full_match(dt, '[0-9]{{8}}') AND dt <> '{SECOND_DAY}'
UNION ALL
SELECT srcid, dstid, stock_ratio, '{SECOND_DAY}', 'person' FROM person_edges
WHERE dt = '{FIRST_DAY}'
"""


def edge_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid edges with parsed types, and return quarantined rows with rejection reasons."""
    warehouse = Warehouse.fresh(spark)
    intake.validate(FolderRegister(spark, folder), warehouse)
    return warehouse.read(intake.QUARANTINE)


EDGE_VALIDATION_QUARANTINE_SQL = f"""{EDGE_ROWS_SQL}
SELECT holder_kind, dt, srcid, dstid, stock_ratio,
       if(srcid IS NULL OR dstid IS NULL, 'null_id', 'unreadable_ratio') AS reason
FROM raw WHERE srcid IS NULL OR dstid IS NULL OR ratio IS NULL
"""


def edges_merge_changes(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Store the previous day's edge snapshot, then merge it with the changes logged on ``dt``."""
    register = FolderRegister(spark, folder)
    warehouse = Warehouse.fresh(spark)
    upkeep.store_snapshots(register, warehouse, previous_day(dt), previous_day(dt))
    upkeep.roll_forward(register, warehouse, dt)
    return warehouse.read_partition(upkeep.DAILY_EDGES, dt)


EDGES_MERGE_CHANGES_SQL = f"""{single_day_sql(previous_day(REPORT_DAY))}, {CHANGES_SQL},
deciding AS (
    SELECT * FROM changes
    WHERE logged_ms >= {start_ms(REPORT_DAY)} AND logged_ms < {end_ms(REPORT_DAY)} {LATEST_PER_PAIR_SQL}
)
SELECT srcid, dstid, ratio, 'kept' AS origin FROM edges ANTI JOIN deciding USING (srcid, dstid)
UNION ALL
SELECT srcid, dstid, d.ratio, if(e.ratio IS NULL, 'inserted', 'updated')
FROM deciding d LEFT JOIN edges e USING (srcid, dstid) WHERE d.ratio IS NOT NULL
"""


def late_changes_restatement(
    spark: SparkSession,
    folder: str,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Store daily edges, restate them for late-arriving changes, and return the corrections."""
    register = FolderRegister(spark, folder)
    warehouse = Warehouse.fresh(spark)
    upkeep.store_snapshots(register, warehouse, first_day, last_day)
    upkeep.restate(register, warehouse, first_day, last_day)
    return warehouse.read(upkeep.CORRECTIONS).select("dt", *upkeep.CORRECTIONS.columns)


LATE_CHANGES_RESTATEMENT_SQL = f"""{ALL_DAYS_SQL}, {CHANGES_SQL},
in_force AS (
    SELECT * FROM changes JOIN days ON event_ms < end_ms
    QUALIFY row_number()
        OVER (PARTITION BY dt, srcid, dstid ORDER BY event_ms DESC, change_id DESC) = 1
)
SELECT dt, srcid, dstid, e.ratio AS old_ratio, c.ratio AS new_ratio, change_id
FROM in_force c LEFT JOIN edges e USING (dt, srcid, dstid)
WHERE logged_ms >= end_ms AND c.ratio IS DISTINCT FROM e.ratio
"""
