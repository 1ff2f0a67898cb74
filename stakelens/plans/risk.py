"""End-to-end runs of the exposure jobs in a fresh warehouse, each returning its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakelens.days import period_ms
from stakelens.jobs import risk
from stakelens.operators.walks import MAX_HOPS
from stakelens.plans.definitions import CHANGES_SQL, EDGE_ROWS_SQL, single_day_sql
from stakelens.plans.inputs import (
    FIRST_DAY,
    LAST_DAY,
    REPORT_DAY,
    REPORT_ZONE,
    SECOND_DAY,
)
from stakelens.sources.register import FolderRegister
from stakelens.sources.warehouse import Warehouse


def time_weighted_stakes(
    spark: SparkSession,
    folder: str,
    first_day: str = SECOND_DAY,
    last_day: str = LAST_DAY,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Compute each stake's time-weighted mean, minimum and maximum over a reporting period."""
    warehouse = Warehouse.fresh(spark)
    period_table = risk.close_period(
        FolderRegister(spark, folder), warehouse, first_day, last_day, zone
    )
    return warehouse.read_partition(period_table, first_day, last_day, zone)


_PERIOD = period_ms(SECOND_DAY, LAST_DAY, REPORT_ZONE)

TIME_WEIGHTED_STAKES_SQL = f"""{EDGE_ROWS_SQL}, {CHANGES_SQL},
entries AS (
    SELECT srcid, dstid, ratio, event_ms, change_id FROM changes
    UNION ALL
    SELECT srcid, dstid, ratio, NULL, NULL FROM daily WHERE dt = '{FIRST_DAY}'
),
spans AS (
    SELECT srcid, dstid, ratio, greatest(event_ms, {_PERIOD.start}) AS since,
           least(lead(event_ms) OVER in_order, {_PERIOD.stop}) AS until
    FROM entries
    WINDOW in_order AS (PARTITION BY srcid, dstid ORDER BY event_ms NULLS FIRST, change_id)
    QUALIFY ratio IS NOT NULL AND since < until
),
walks AS (
    SELECT srcid AS id, dstid AS company, 1 AS hops, ratio, since, until FROM spans
    UNION ALL
    SELECT id, dstid, hops + 1, w.ratio * s.ratio,
           greatest(w.since, s.since), least(w.until, s.until)
    FROM walks w JOIN spans s ON srcid = company AND s.since < w.until AND w.since < s.until
    WHERE hops < {MAX_HOPS}
),
moments AS (SELECT DISTINCT id, company, unnest([{_PERIOD.start}, since, until]) AS ms FROM walks),
levels AS (
    SELECT id, company, sum(if(ms >= since AND ms < until, ratio, 0)) AS ratio,
           lead(ms, 1, {_PERIOD.stop}) OVER (PARTITION BY id, company ORDER BY ms) - ms AS lasts
    FROM moments JOIN walks USING (id, company)
    WHERE ms < {_PERIOD.stop} GROUP BY id, company, ms
)
SELECT id, company, sum(ratio * lasts) / {len(_PERIOD)} AS mean_ratio,
       min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM levels GROUP BY ALL
"""


def default_stress_test(
    spark: SparkSession, folder: str, dt: str = REPORT_DAY
) -> DataFrame:
    """Compute holders' losses from writing off all defaulted companies; flag total capital loss."""
    warehouse = Warehouse.fresh(spark)
    losses_table = risk.run_stress_test(FolderRegister(spark, folder), warehouse, dt)
    return warehouse.read_partition(losses_table, dt)


_LOSS_ROUNDS = ",".join(f"""
losses{level} AS (
    SELECT srcid AS id,
           sum(least(ratio, 1) * if(in_default, capital, least(capital, coalesce(loss, 0)))) AS loss
    FROM edges JOIN funded f ON f.id = dstid LEFT JOIN losses{level - 1} l ON l.id = dstid
    GROUP BY srcid
)""" for level in range(1, MAX_HOPS + 1))

DEFAULT_STRESS_TEST_SQL = f"""{single_day_sql(only="ratio > 0 AND srcid <> dstid")},
funded AS (
    SELECT company_id AS id, capital,
           EXISTS (FROM watchlist WHERE entity_id = company_id AND list_name = 'debt_default')
               AS in_default
    FROM companies WHERE isfinite(capital) AND capital > 0
),
losses0 AS (SELECT id, 0 AS loss FROM ids), {_LOSS_ROUNDS}
SELECT id, losses1.loss AS direct_loss, l.loss,
       coalesce(round(l.loss / capital, 12) >= 1, false) AS wiped_out
FROM losses{MAX_HOPS} l JOIN losses1 USING (id) LEFT JOIN funded USING (id) WHERE l.loss > 0
"""
