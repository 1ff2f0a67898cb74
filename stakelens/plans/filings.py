"""Reports on the stakes that holders declare in their filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakelens.operators import filings
from stakelens.plans.definitions import REPORT_DAY_SQL, map_agg_sql
from stakelens.plans.inputs import REPORT_DAY, load_day_graph, table

# filed: deduplicated filings. listed: exploded branches. claims: exploded stake entries.
# declared: totals per holder and company.
_CLAIMS = """
filed AS (SELECT DISTINCT ON (filing_id) * FROM stake_filings),
listed AS (SELECT filing_id, holder_id, unnest(branches) AS branch FROM filed),
claims AS (
    SELECT filing_id, holder_id, child, entry.company AS company,
           if(isfinite(entry.ratio), entry.ratio, 0) AS ratio
    FROM (SELECT filing_id, holder_id, branch.child, unnest(branch.stakes) AS entry FROM listed)
    WHERE entry.company IS NOT NULL
),
declared AS (
    SELECT holder_id, company, sum(ratio) AS declared FROM claims
    WHERE holder_id IS NOT NULL GROUP BY ALL
)"""


def filings_flattened(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each filing into a map from company to total declared stake."""
    return filings.flatten_filings(table(spark, folder, "stake_filings"))


FILINGS_FLATTENED_SQL = f"""WITH {_CLAIMS},
sums AS (SELECT filing_id, company, sum(ratio) AS ratio FROM claims GROUP BY ALL)
SELECT filing_id, holder_id, {map_agg_sql("company", "ratio")} AS totals
FROM filed LEFT JOIN sums USING (filing_id) GROUP BY filing_id, holder_id
"""


def filings_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each holder's filings into one nested map, summing values by key."""
    return filings.merge_filings(table(spark, folder, "stake_filings"))


FILINGS_MERGED_SQL = f"""WITH {_CLAIMS},
sums AS (SELECT holder_id, child, company, sum(ratio) AS ratio FROM claims GROUP BY ALL),
children AS (
    SELECT holder_id, child, {map_agg_sql("company", "ratio")} AS below
    FROM (SELECT DISTINCT holder_id, branch.child FROM listed)
    LEFT JOIN sums USING (holder_id, child) GROUP BY holder_id, child
)
SELECT holder_id, n_filings, {map_agg_sql("child", "below")} AS "values"
FROM (SELECT holder_id, count(*) AS n_filings FROM filed WHERE holder_id IS NOT NULL GROUP BY ALL)
LEFT JOIN children USING (holder_id) GROUP BY holder_id, n_filings
"""


def holdings_one_step(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Propagate each company's declared stakes to its direct holders, scaled by their share."""
    filings_df = table(spark, folder, "stake_filings")
    return filings.look_through_filings(load_day_graph(spark, folder, dt), filings_df)


HOLDINGS_ONE_STEP_SQL = f"""{REPORT_DAY_SQL}, {_CLAIMS}
SELECT id, child, company, sum(ratio) AS ratio
FROM (
    SELECT srcid AS id, dstid AS child, dstid AS company, ratio FROM edges
    UNION ALL
    SELECT srcid, dstid, company, ratio * declared FROM edges JOIN declared ON holder_id = dstid
) GROUP BY ALL
"""


def declared_vs_computed(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Find discrepancies between declared stakes and those computed from the register."""
    filings_df = table(spark, folder, "stake_filings")
    return filings.find_discrepancies(load_day_graph(spark, folder, dt), filings_df)


DECLARED_VS_COMPUTED_SQL = f"""{REPORT_DAY_SQL}, {_CLAIMS},
computed AS (
    SELECT id AS holder_id, company, ratio AS computed FROM stakes
    WHERE id IN (SELECT holder_id FROM filed)
)
SELECT holder_id, company, declared, computed
FROM declared FULL JOIN computed USING (holder_id, company)
WHERE round(abs(coalesce(declared, 0) - coalesce(computed, 0)), 12) > 0.05
"""
