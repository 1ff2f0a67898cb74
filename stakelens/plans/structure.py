"""Reports on the structure of the ownership graph: control, cycles, components and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakelens.operators import communities, components, control, loops, network
from stakelens.plans.definitions import REPORT_DAY_SQL
from stakelens.plans.inputs import (
    REPORT_DAY,
    load_day_edges,
    load_day_graph,
    load_edges_and_persons,
    table,
)

# CTEs for each company's direct parent and, where the parent chain is acyclic, its ultimate parent.
_TOPS = f"""{REPORT_DAY_SQL},
parents AS (
    SELECT dstid AS company, srcid AS parent_id, ratio FROM edges
    WHERE ratio > 0.5 AND srcid <> dstid
    QUALIFY row_number() OVER (PARTITION BY dstid ORDER BY ratio DESC, srcid) = 1
),
tops AS (
    SELECT company, parent_id AS top_id, 1 AS depth, ratio AS chain_ratio
    FROM parents WHERE parent_id NOT IN (SELECT company FROM parents)
    UNION ALL
    SELECT p.company, top_id, depth + 1, chain_ratio * ratio
    FROM tops t JOIN parents p ON p.parent_id = t.company
)"""


def ultimate_parent(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Find the person or company at the root of each company's majority ownership chain."""
    return control.find_ultimate_parents(load_day_edges(spark, folder, dt))


ULTIMATE_PARENT_SQL = f"""{_TOPS}
SELECT company, parent_id, top_id, depth, chain_ratio, top_id IS NULL AS in_loop
FROM parents LEFT JOIN tops USING (company)
"""


def group_consolidation(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Aggregate member count, depth and capital of majority-owned groups by ultimate parent."""
    companies = table(spark, folder, "companies")
    return control.consolidate_groups(load_day_edges(spark, folder, dt), companies)


GROUP_CONSOLIDATION_SQL = f"""{_TOPS}
SELECT top_id, count(*) AS members, max(depth) AS max_depth,
       sum(if(isfinite(capital), capital, 0)) AS capital,
       sum(if(isfinite(capital), capital, 0) * chain_ratio) AS capital_owned
FROM tops LEFT JOIN companies ON company_id = company GROUP BY top_id
"""


def control_closure(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Find each company's controllers, including the votes of companies they already control."""
    return control.compute_control_closure(load_day_edges(spark, folder, dt))


def self_ownership(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Find companies that own part of themselves, and compute the resulting circular capital."""
    return loops.compute_self_ownership(
        load_day_graph(spark, folder, dt), table(spark, folder, "companies")
    )


SELF_OWNERSHIP_SQL = f"""{REPORT_DAY_SQL}
SELECT company, ratio, min_hops AS shortest_loop,
       if(isfinite(capital), ratio * capital, NULL) AS circular_capital
FROM stakes LEFT JOIN companies ON company_id = company WHERE id = company
"""


def ownership_cycles(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Find all simple ownership cycles of two to five companies."""
    return loops.find_cycles(load_day_edges(spark, folder, dt))


OWNERSHIP_CYCLES_SQL = f"""{REPORT_DAY_SQL}
SELECT array_to_string(ids[1:hops], '>') AS ring, hops, ratio FROM walks
WHERE id = company AND hops >= 2 AND list_unique(ids) = hops AND id = list_min(ids)
"""


def loop_free_stakes(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Compute stakes within five hops, both with and without the contribution of cycles."""
    return loops.compute_cycle_free_stakes(load_day_graph(spark, folder, dt))


LOOP_FREE_STAKES_SQL = f"""{REPORT_DAY_SQL}
SELECT id, company, count(*) FILTER (list_unique(ids) = hops + 1) AS paths,
       sum(ratio) FILTER (list_unique(ids) = hops + 1) AS path_ratio, sum(ratio) AS walk_ratio
FROM walks WHERE id <> company GROUP BY id, company
"""


def cross_holding_groups(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Find cross-holding groups (strongly connected components), with no limit on cycle length."""
    return components.find_cross_holding_groups(load_day_edges(spark, folder, dt))


CROSS_HOLDING_GROUPS_SQL = f"""{REPORT_DAY_SQL},
reached AS (
    SELECT srcid AS id, dstid AS company FROM edges
    UNION
    SELECT id, dstid FROM reached JOIN edges ON srcid = company
),
mutual AS (SELECT id, company FROM reached INTERSECT SELECT company, id FROM reached)
SELECT company, min(id) AS group_id, count(*) AS members, sum(ratio) AS inside_ratio
FROM mutual LEFT JOIN edges ON srcid = id AND dstid = company AND srcid <> dstid
GROUP BY company HAVING count(*) >= 2
"""


def ownership_components(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Find the weakly connected components of the ownership graph."""
    return components.connected_components(load_day_edges(spark, folder, dt))


def ownership_communities(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Detect densely connected communities in the ownership graph."""
    return communities.detect_communities(load_day_edges(spark, folder, dt))


def layers_to_person(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Count the hops between each company and its nearest natural person, if there is one."""
    return network.find_nearest_person(*load_edges_and_persons(spark, folder, dt))


LAYERS_TO_PERSON_SQL = f"""{REPORT_DAY_SQL},
placed(id, layers, nearest_person) USING KEY (id) AS (
    SELECT id, 0, id FROM persons
    UNION ALL
    SELECT dstid, min(layers) + 1, min(nearest_person) FROM placed JOIN edges ON srcid = id
    WHERE dstid NOT IN (SELECT id FROM recurring.placed) GROUP BY dstid
)
SELECT id AS company, layers, nearest_person FROM ids LEFT JOIN placed USING (id)
WHERE id NOT IN (SELECT id FROM persons)
"""


def influence_rank(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Score holders' influence with PageRank, so stakes in influential companies weigh more."""
    return network.compute_pagerank(load_day_edges(spark, folder, dt))


INFLUENCE_RANK_SQL = f"""{REPORT_DAY_SQL},
weights AS (
    SELECT srcid, dstid, ratio / sum(ratio) OVER (PARTITION BY dstid) AS weight
    FROM edges WHERE ratio > 0
    UNION ALL
    SELECT id, id, 0 FROM ids
),
scores AS (
    SELECT id, 0 AS iteration, CAST(1 AS DOUBLE) AS score FROM ids
    UNION ALL
    SELECT srcid, iteration + 1, 0.15 + 0.85 * sum(weight * score)
    FROM scores JOIN weights ON dstid = id WHERE iteration < 20 GROUP BY srcid, iteration
)
SELECT id, score FROM scores WHERE iteration = 20
"""
