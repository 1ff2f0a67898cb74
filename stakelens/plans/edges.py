"""Reports on the direct holdings in the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.operators import edges, shareholders
from stakelens.operators.voting import compute_banzhaf_power
from stakelens.plans.definitions import EDGE_ROWS_SQL, REPORT_DAY_SQL, single_day_sql
from stakelens.plans.inputs import REPORT_DAY, load_day_edges, load_decoded_edges
from stakelens.sources.register import FolderRegister


def edges_by_dt(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Return one day's raw rows from both sources, reading only that day's partitions."""
    return FolderRegister(spark, folder).raw_edges(dt)


EDGES_BY_DT_SQL = f"""{EDGE_ROWS_SQL}
SELECT holder_kind, dt, srcid, dstid, stock_ratio FROM raw WHERE dt = '{REPORT_DAY}'
"""


def edges_human(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Return one day's raw edges whose holder is a natural person."""
    person_edges_df = edges_by_dt(spark, folder, dt).where(
        F.col("holder_kind") == "person"
    )
    return person_edges_df.select("srcid", "dstid", "stock_ratio")


EDGES_HUMAN_SQL = (
    f"SELECT srcid, dstid, stock_ratio FROM person_edges WHERE dt = '{REPORT_DAY}'"
)


def edges_company(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Return one day's raw edges whose holder is a company."""
    company_edges_df = edges_by_dt(spark, folder, dt).where(
        F.col("holder_kind") == "company"
    )
    return company_edges_df.select("srcid", "dstid", "stock_ratio")


EDGES_COMPANY_SQL = (
    f"SELECT srcid, dstid, stock_ratio FROM company_edges WHERE dt = '{REPORT_DAY}'"
)


def edges_union(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Return one day's typed edge list from both sources, without deduplication."""
    return load_decoded_edges(spark, folder, dt).select("srcid", "dstid", "ratio")


EDGES_UNION_SQL = (
    f"{EDGE_ROWS_SQL} SELECT srcid, dstid, ratio FROM kept WHERE dt = '{REPORT_DAY}'"
)


def edges_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid rows from both sources for all days, with numeric ratios."""
    return load_decoded_edges(spark, folder)


EDGES_DECODED_SQL = (
    f"{EDGE_ROWS_SQL} SELECT holder_kind, dt, srcid, dstid, ratio FROM kept"
)


def edges_collapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's daily ratio under both deduplication policies (max and sum)."""
    return edges.compare_policies(load_decoded_edges(spark, folder))


EDGES_COLLAPSED_SQL = f"""{EDGE_ROWS_SQL}
SELECT dt, srcid, dstid, count(*) AS n_rows, max(ratio) AS ratio_max, sum(ratio) AS ratio_sum,
       count(DISTINCT holder_kind) = 2 AS in_both
FROM kept GROUP BY ALL
"""


def edges_collapsed_sum(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Return one day's edges with duplicates summed, for sources that list each lot separately."""
    return edges.deduplicate_edges(load_decoded_edges(spark, folder, dt), repeats="sum")


EDGES_COLLAPSED_SUM_SQL = f"""{EDGE_ROWS_SQL}
SELECT srcid, dstid, sum(ratio) AS ratio FROM kept WHERE dt = '{REPORT_DAY}' GROUP BY ALL
"""


def edge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the data quality issues in each daily load, by type."""
    return edges.count_defects(FolderRegister(spark, folder).raw_edges())


EDGE_AUDIT_SQL = f"""{EDGE_ROWS_SQL}
SELECT dt, holder_kind, count(*) AS n_rows,
       count(*) FILTER (NOT has_ids) AS null_ids,
       count(*) FILTER (stock_ratio IS NULL) AS null_ratios,
       count(*) FILTER (ratio IS NULL) AS unreadable_ratios,
       count(*) FILTER (ratio NOT BETWEEN 0 AND 1) AS out_of_range,
       count(*) FILTER (srcid = dstid) AS self_loops,
       count(*) FILTER (has_ids) - count(DISTINCT (srcid, dstid)) FILTER (has_ids) AS surplus_rows
FROM (SELECT *, srcid IS NOT NULL AND dstid IS NOT NULL AS has_ids FROM raw) GROUP BY ALL
"""


def vertices(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Return every person and company in one day's graph."""
    return edges.get_vertices(load_decoded_edges(spark, folder, dt))


VERTICES_SQL = f"{REPORT_DAY_SQL} SELECT id FROM ids"


def vertex_degrees(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Return each vertex's out-degree (direct holdings) and in-degree (direct holders)."""
    return edges.compute_degrees(load_decoded_edges(spark, folder, dt))


VERTEX_DEGREES_SQL = f"""{REPORT_DAY_SQL}
SELECT id, id IN (SELECT id FROM persons) AS is_person,
       (SELECT count(*) FROM edges WHERE srcid = id) AS holds,
       (SELECT count(*) FROM edges WHERE dstid = id) AS held_by
FROM ids
"""


def cap_table_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the direct stakes in each company sum to 100% on each day."""
    return shareholders.summarize_cap_tables(
        edges.deduplicate_edges(load_decoded_edges(spark, folder), per=["dt"])
    )


CAP_TABLE_CHECK_SQL = f"""{EDGE_ROWS_SQL}
SELECT dt, dstid AS company, count(*) AS holders, sum(ratio) AS ratio_sum, max(ratio) AS ratio_max,
       sum(ratio * ratio) AS concentration,
       CASE WHEN round(sum(ratio), 12) > 1.001 THEN 'over'
            WHEN round(sum(ratio), 12) < 0.999 THEN 'under' ELSE 'complete' END AS status
FROM daily GROUP BY dt, dstid
"""


def co_investor_pairs(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Find holder pairs with significant stakes in several shared companies, who may act in concert."""
    return shareholders.find_co_investors(load_day_edges(spark, folder, dt))


CO_INVESTOR_PAIRS_SQL = f"""{single_day_sql(only="ratio >= 0.05 AND srcid <> dstid")},
positions AS (SELECT srcid, dstid, count(*) OVER (PARTITION BY srcid) AS size FROM edges)
SELECT a.srcid AS holder_a, b.srcid AS holder_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM positions a JOIN positions b ON a.dstid = b.dstid AND a.srcid < b.srcid
GROUP BY a.srcid, b.srcid, a.size, b.size HAVING count(*) >= 2
"""


def voting_power(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Compute each direct shareholder's Banzhaf power, which reveals control without a majority."""
    return compute_banzhaf_power(load_day_edges(spark, folder, dt))
