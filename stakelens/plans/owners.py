"""Ownership reports: beneficial owners, ultimate owners and ownership chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.jobs import disclosure
from stakelens.operators import chains, owners, undisclosed
from stakelens.operators.edges import deduplicate_with_flags, decode, get_persons
from stakelens.plans.definitions import (
    EDGE_ROWS_SQL,
    REPORT_DAY_SQL,
    single_day_sql,
    walks_sql,
)
from stakelens.plans.inputs import (
    REPORT_DAY,
    load_day_graph,
    load_edges_and_persons,
    load_graph_and_persons,
)
from stakelens.sources.register import FolderRegister
from stakelens.sources.warehouse import Warehouse


def beneficial_owners(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Publish and return the table of persons who own at least 25% of a company."""
    warehouse = Warehouse.fresh(spark)
    disclosure.publish_beneficial_owners(FolderRegister(spark, folder), warehouse, dt)
    return warehouse.read(disclosure.BENEFICIAL_OWNERS).drop("dt")


BENEFICIAL_OWNERS_SQL = f"""{REPORT_DAY_SQL}
SELECT company, id AS person, company_name, ratio,
       round(coalesce(direct_ratio, 0), 12) < 0.25 AS needs_look_through
FROM stakes JOIN persons USING (id) LEFT JOIN companies ON company_id = company
WHERE round(ratio, 12) >= 0.25
"""


def possible_beneficial_owners(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Find persons whose disclosed stake is below 25% but may reach it with undisclosed ratios."""
    raw_edges = FolderRegister(spark, folder).raw_edges(dt)
    return undisclosed.find_possible_owners(
        deduplicate_with_flags(raw_edges), get_persons(decode(raw_edges))
    )


# Store the bound ('min' or 'max') in dt so that walks are computed separately for each bound.
POSSIBLE_BENEFICIAL_OWNERS_SQL = f"""{EDGE_ROWS_SQL},
today AS (SELECT * FROM kept WHERE dt = '{REPORT_DAY}'),
pairs AS (
    SELECT srcid, dstid, least(greatest(max(ratio), 0), 1) AS ratio, count(stock_ratio) > 0 AS known
    FROM today GROUP BY ALL
),
edges AS (
    SELECT 'min' AS dt, srcid, dstid, ratio FROM pairs
    UNION ALL
    SELECT 'max', srcid, dstid,
           if(known, ratio, greatest(1 - sum(ratio) OVER (PARTITION BY dstid), 0))
    FROM pairs
),
{walks_sql()}
SELECT company, id AS person, max(ratio) FILTER (dt = 'min') AS ratio_min,
       max(ratio) FILTER (dt = 'max') AS ratio_max
FROM stakes WHERE id IN (SELECT srcid FROM today WHERE holder_kind = 'person')
GROUP BY company, id HAVING round(ratio_min, 12) < 0.25 AND round(ratio_max, 12) >= 0.25
"""


def top_ultimate_owners(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Return each company's three largest ultimate owners (owners not held by another party)."""
    return owners.top_ultimate_owners(load_day_graph(spark, folder, dt))


TOP_ULTIMATE_OWNERS_SQL = f"""{REPORT_DAY_SQL}
SELECT company,
       CAST(row_number() OVER (PARTITION BY company ORDER BY round(ratio, 12) DESC, id) AS INT)
           AS place,
       id AS owner_id, ratio
FROM stakes
WHERE id <> company AND round(ratio, 12) > 0
  AND id NOT IN (SELECT dstid FROM edges WHERE srcid <> dstid)
QUALIFY place <= 3
"""


def owners_by_last_hop(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Break down each owner's stake in a company by the direct shareholder it is held through."""
    return owners.owners_by_last_hop(load_day_graph(spark, folder, dt))


OWNERS_BY_LAST_HOP_SQL = f"""{REPORT_DAY_SQL}
SELECT company, ids[-2] AS shareholder, id AS owner_id, sum(ratio) AS ratio FROM walks GROUP BY ALL
"""


def look_through_coverage(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Compute the share of each company traceable to natural persons within five hops."""
    return owners.compute_person_coverage(*load_graph_and_persons(spark, folder, dt))


LOOK_THROUGH_COVERAGE_SQL = f"""{REPORT_DAY_SQL}
SELECT company, count(id) AS persons, coalesce(sum(ratio), 0) AS traced, max(ratio) AS largest
FROM (SELECT DISTINCT dstid AS company FROM edges)
LEFT JOIN (SELECT * FROM stakes JOIN persons USING (id)) USING (company) GROUP BY company
"""


def conduit_companies(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Aggregate the indirect stakes that persons hold through each intermediate company."""
    return owners.find_conduits(*load_graph_and_persons(spark, folder, dt))


CONDUIT_COMPANIES_SQL = f"""{REPORT_DAY_SQL}
SELECT conduit AS company, count(DISTINCT id) AS persons, count(DISTINCT target) AS targets,
       sum(ratio) AS throughput
FROM (
    SELECT id, company AS target, ratio, unnest(ids[2:hops]) AS conduit
    FROM walks JOIN persons USING (id) WHERE hops >= 2
) GROUP BY conduit
"""


def strongest_chain(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Find the ownership chain that contributes the most to each person's stake in a company."""
    return chains.find_strongest_chains(*load_edges_and_persons(spark, folder, dt))


def owner_evidence_chains(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """List all ownership chains for each beneficial owner as audit evidence."""
    return chains.find_evidence_chains(*load_graph_and_persons(spark, folder, dt))


OWNER_EVIDENCE_CHAINS_SQL = f"""{REPORT_DAY_SQL}
SELECT id AS person, company, array_to_string(ids, '>') AS chain, hops, walks.ratio
FROM walks JOIN persons USING (id) JOIN stakes USING (id, company)
WHERE round(stakes.ratio, 12) >= 0.25
"""


def ownership_chart_export(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Export each company's chart of significant owners as JSON, and return the edges written."""
    warehouse = Warehouse.fresh(spark)
    disclosure.export_charts(FolderRegister(spark, folder), warehouse, dt)
    edges = warehouse.read(disclosure.CHARTS).select("company", F.inline("edges"))
    return edges.select("company", "srcid", "dstid", "ratio", "tier")


OWNERSHIP_CHART_EXPORT_SQL = f"""{single_day_sql(only="ratio >= 0.05")}
SELECT company, srcid, dstid, edges.ratio, min(hops) AS tier
FROM walks JOIN edges ON srcid = id AND dstid = child GROUP BY ALL
"""
