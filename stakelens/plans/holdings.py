"""Reports on direct and indirect stakes by holder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakelens.operators import closure, nested, valuation
from stakelens.operators.edges import deduplicate_edges
from stakelens.operators.graph import Graph
from stakelens.operators.walks import (
    DIRECT_RATIO,
    HOPS,
    MIN_HOPS,
    STAKE,
    WALKS,
    compute_pruned_stakes,
    compute_routes,
    compute_stakes,
)
from stakelens.plans.definitions import (
    EDGE_ROWS_SQL,
    NESTED_SQL,
    REPORT_DAY_SQL,
    ROUTES_SQL,
    map_agg_sql,
    single_day_sql,
    walks_sql,
)
from stakelens.plans.inputs import (
    REPORT_DAY,
    load_day_edges,
    load_day_graph,
    load_decoded_edges,
    table,
)


def holdings_5hop(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Compute every holder's stakes up to five hops, split by the first company on each walk."""
    return compute_routes(load_day_graph(spark, folder, dt))


HOLDINGS_5HOP_SQL = f"{REPORT_DAY_SQL} {ROUTES_SQL}"


def holdings_khop(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY, degree: int = 3
) -> DataFrame:
    """Compute stakes up to ``degree`` hops, split by the first company on each walk."""
    return compute_routes(load_day_graph(spark, folder, dt), max_hops=degree)


HOLDINGS_KHOP_SQL = f"{single_day_sql(max_hops=3)} {ROUTES_SQL}"


def holdings_1step(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Compute stakes after one look-through step: direct holdings and their direct holdings."""
    return holdings_khop(spark, folder, dt, degree=2)


HOLDINGS_1STEP_SQL = f"{single_day_sql(max_hops=2)} {ROUTES_SQL}"


def holdings_summed_lots(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Compute five-hop stakes with duplicate edges summed, for sources that list each lot separately."""
    return compute_routes(
        Graph(deduplicate_edges(load_decoded_edges(spark, folder, dt), repeats="sum"))
    )


HOLDINGS_SUMMED_LOTS_SQL = f"""{EDGE_ROWS_SQL},
edges AS (
    SELECT dt, srcid, dstid, sum(ratio) AS ratio FROM kept WHERE dt = '{REPORT_DAY}' GROUP BY ALL
),
{walks_sql()}
{ROUTES_SQL}
"""


def holdings_total(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Compute the total stake, direct ratio and minimum hop count for each holder and company."""
    return compute_stakes(
        load_day_graph(spark, folder, dt), (STAKE, DIRECT_RATIO, MIN_HOPS)
    )


HOLDINGS_TOTAL_SQL = (
    f"{REPORT_DAY_SQL} SELECT id, company, ratio, direct_ratio, min_hops FROM stakes"
)


def stake_by_hop(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Break down each stake by hop count."""
    return compute_stakes(load_day_graph(spark, folder, dt), (HOPS, WALKS, STAKE))


STAKE_BY_HOP_SQL = f"""{REPORT_DAY_SQL}
SELECT id, company, hops, count(*) AS walks, sum(ratio) AS ratio FROM walks GROUP BY ALL
"""


def direct_holdings(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Return each id's direct holdings as a nested map, the initial state of the look-through."""
    return nested.nest_edges(load_day_edges(spark, folder, dt))


DIRECT_HOLDINGS_SQL = single_day_sql(max_hops=1) + NESTED_SQL


def holdings_map(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Return five-hop stakes as nested maps, one row per id."""
    return nested.build_nested_holdings(load_day_graph(spark, folder, dt))


HOLDINGS_MAP_SQL = REPORT_DAY_SQL + NESTED_SQL


def holdings_exploded(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Explode the nested maps into flat rows, as a consumer of the daily job's table would."""
    return nested.explode_holdings(holdings_map(spark, folder, dt))


HOLDINGS_EXPLODED_SQL = HOLDINGS_5HOP_SQL


def map_add(spark: SparkSession, folder: str, dt: str = REPORT_DAY) -> DataFrame:
    """Return each holder's direct and indirect stakes as two maps, along with their sum by key."""
    return nested.build_stake_maps(load_day_graph(spark, folder, dt))


MAP_ADD_SQL = f"""{REPORT_DAY_SQL},
parts AS (
    SELECT id, company, sum(ratio) AS total,
           sum(ratio) FILTER (hops = 1) AS direct, max(company) FILTER (hops = 1) AS near,
           sum(ratio) FILTER (hops > 1) AS indirect, max(company) FILTER (hops > 1) AS far
    FROM walks GROUP BY id, company
)
SELECT id, {map_agg_sql("near", "direct")} AS direct, {map_agg_sql("far", "indirect")} AS indirect,
       {map_agg_sql("company", "total")} AS total
FROM parts GROUP BY id
"""


def holdings_pruned(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY, cutoff: float = 0.0001
) -> DataFrame:
    """Compute five-hop stakes with small contributions pruned; every walk above the cutoff counts."""
    return compute_pruned_stakes(load_day_edges(spark, folder, dt), cutoff)


def holdings_converged(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Compute total stakes up to 50 hops, flagging those that have not converged due to cycles."""
    return closure.compute_converged_stakes(load_day_edges(spark, folder, dt))


HOLDINGS_CONVERGED_SQL = f"""{single_day_sql(only="ratio BETWEEN 0 AND 1")},
levels AS (
    SELECT srcid AS id, dstid AS company, 1 AS hops, ratio FROM edges
    UNION ALL
    SELECT id, dstid, hops + 1, sum(l.ratio * e.ratio)
    FROM levels l JOIN edges e ON srcid = company WHERE hops < 50 GROUP BY id, dstid, hops
)
SELECT id, company, sum(ratio) AS ratio,
       round(coalesce(sum(ratio) FILTER (hops > 40), 0), 12) <= 0.001 AS settled
FROM levels GROUP BY id, company
"""


def holdings_beyond_depth(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Find the companies that each holder can reach only in six or more hops."""
    return closure.find_links_beyond_depth(load_day_graph(spark, folder, dt))


HOLDINGS_BEYOND_DEPTH_SQL = f"""{REPORT_DAY_SQL},
reached(id, company, min_hops) USING KEY (id, company) AS (
    SELECT srcid, dstid, 1 FROM edges
    UNION ALL
    SELECT DISTINCT id, dstid, min_hops + 1
    FROM reached r JOIN edges ON srcid = company
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached s WHERE s.id = r.id AND s.company = dstid)
)
SELECT id, company, min_hops FROM reached WHERE min_hops > 5 AND id <> company
"""


def portfolio_by_industry(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Aggregate each holder's look-through portfolio by industry, valued at registered capital."""
    companies_df = table(spark, folder, "companies")
    return valuation.portfolio_by_industry(
        load_day_graph(spark, folder, dt), companies_df
    )


PORTFOLIO_BY_INDUSTRY_SQL = f"""{REPORT_DAY_SQL}
SELECT id, coalesce(industry, 'unknown') AS industry, count(*) AS n_companies,
       sum(ratio * if(isfinite(capital), capital, 0)) AS capital_held
FROM stakes LEFT JOIN companies ON company_id = company WHERE id <> company GROUP BY ALL
"""


def province_capital_flows(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Aggregate the capital held by companies, by holder province and investee province."""
    return valuation.compute_province_flows(
        load_day_graph(spark, folder, dt), table(spark, folder, "companies")
    )


PROVINCE_CAPITAL_FLOWS_SQL = f"""{REPORT_DAY_SQL},
located AS (
    SELECT company_id, province, if(isfinite(capital), capital, 0) AS capital
    FROM companies WHERE province IS NOT NULL
)
SELECT h.province AS holder_province, c.province AS company_province, count(*) AS pairs,
       sum(coalesce(direct_ratio, 0) * c.capital) AS direct_capital,
       sum(ratio * c.capital) AS total_capital
FROM stakes JOIN located h ON h.company_id = id JOIN located c ON c.company_id = company
WHERE id <> company GROUP BY ALL
"""
