"""Due diligence screening: related-party checks and watchlist exposure."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.dates import date_of_millis, format_day
from stakelens.functions.ratios import meets_threshold
from stakelens.operators.edges import pivot_by_day
from stakelens.operators.graph import Graph
from stakelens.operators.history import DAYS_PER_PASS, compute_daily_stakes
from stakelens.operators.skew import HotKeys, hot_key_join
from stakelens.operators.walks import MAX_HOPS, MIN_HOPS, STAKE, compute_stakes
from stakelens.sources.scratch import Stored, materialize, store

# A company is blocked once the combined stake of blocked parties reaches this ratio.
BLOCKING_RATIO = 0.5


def add_request_dates(checks: DataFrame) -> DataFrame:
    """Return ``(check_id, dt, id, company)``; ``dt`` is the last full day before the request."""
    return checks.select(
        "check_id",
        format_day(F.date_sub(date_of_millis(F.col("asked_ms")), 1)).alias("dt"),
        F.col("left_id").alias("id"),
        F.col("right_id").alias("company"),
    )


def get_available_request_days(requests: DataFrame, raw_edges: DataFrame) -> list[str]:
    """Return the requested calendar days that have a snapshot, in ascending order."""
    snapshots = raw_edges.select("dt").distinct().withColumn("asked", F.lit(False))
    days = (
        snapshots.unionByName(requests.selectExpr("dt", "true AS asked"))
        .groupBy("dt")
        .agg((F.bool_or("asked") & ~F.bool_and("asked")).alias("in_both"))
        .where("in_both")
    )
    return sorted(row.dt for row in days.collect())


def look_up_stakes(
    requests: DataFrame,
    decoded_edges: DataFrame,
    days: Sequence[str],
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return ``(check_id, dt, linked, ratio)``: each request's stake on its day, if in ``days``.

    The look-through runs once per requested holder and is restricted to walks that end at a
    requested company.
    """
    keys = ["dt", "id", "company"]
    stored_requests = store(requests)
    stakes = [stored_requests.rows.select(*keys, F.lit(0.0).alias("ratio")).limit(0)]
    for batch_days in batched(days, DAYS_PER_PASS):
        graph = Graph(pivot_by_day(decoded_edges, batch_days))
        batch_requests = stored_requests.rows.where(F.col("dt").isin(*batch_days))
        first_hop = graph.held_by(batch_requests.select("id").distinct()).stored()
        companies = materialize(batch_requests.selectExpr("company AS id").distinct())
        stakes.append(
            compute_daily_stakes(graph, batch_days, max_hops, first_hop, into=companies)
        )
    return hot_key_join(
        stored_requests, reduce(DataFrame.union, stakes), keys, "check_id", "left"
    ).select("check_id", "dt", F.col("ratio").isNotNull().alias("linked"), "ratio")


def get_parties(checks: DataFrame) -> DataFrame:
    """Materialize and return ``(id)`` for the distinct parties named in the requests."""
    parties = checks.select(F.explode(F.array("left_id", "right_id")).alias("id"))
    return materialize(parties.dropna().distinct())


def classify_related_parties(checks: DataFrame, ownership: DataFrame) -> DataFrame:
    """Return ``(check_id, relation, common_owner)``, given ``(id, company)`` ownership rows.

    The relation is the first match among ``invalid``, ``same``, ``left_owns``, ``right_owns``,
    ``common_owner`` and ``none``. Each distinct pair is evaluated once.
    """
    pair_keys = ["left_id", "right_id"]
    left, right = map(F.col, pair_keys)
    requests = store(checks.select("check_id", *pair_keys))
    owners = store(
        ownership.where(F.col("id") != F.col("company")).select("id", "company")
    )
    pairs = store(requests.rows.where(left != right).select(*pair_keys).distinct())
    direct_links = [
        pairs.rows.join(owners.rows.toDF(*columns), pair_keys, "semi").withColumn(
            "tie", F.lit(label)
        )
        for columns, label in (
            (pair_keys, "left_owns"),
            (pair_keys[::-1], "right_owns"),
        )
    ]
    links = (
        reduce(DataFrame.unionByName, direct_links)
        .unionByName(_find_common_owners(pairs, owners), allowMissingColumns=True)
        .groupBy(*pair_keys)
        .agg(F.min("tie").alias("tie"), F.min("id").alias("common_owner"))
    )
    relation = (
        F.when(left.isNull() | right.isNull(), "invalid")
        .when(left == right, "same")
        .when(F.col("tie").isNotNull(), F.col("tie"))
        .when(F.col("common_owner").isNotNull(), "common_owner")
        .otherwise("none")
    )
    return hot_key_join(requests, links, pair_keys, "check_id", "left").select(
        "check_id",
        relation.alias("relation"),
        F.when(F.col("tie").isNull(), F.col("common_owner")).alias("common_owner"),
    )


def _find_common_owners(pairs: Stored, owners: Stored) -> DataFrame:
    """Return ``(left_id, right_id, id)`` for every id that owns both sides.

    Expands the side with fewer owners and semi-joins those against the other side, so a frequently
    requested company with many owners is never expanded once per request.
    """
    counts = materialize(owners.rows.groupBy("company").agg(F.count(F.lit(1))))
    with_counts = hot_key_join(
        pairs, counts.toDF("left_id", "left_owners"), ["left_id"], "right_id"
    )
    with_counts = HotKeys.of(pairs, ["right_id"], spread_by="left_id").join(
        with_counts, counts.toDF("right_id", "right_owners")
    )
    left_has_fewer = F.col("left_owners") <= F.col("right_owners")
    oriented_pairs = with_counts.select(
        "left_id",
        "right_id",
        F.when(left_has_fewer, F.col("left_id"))
        .otherwise(F.col("right_id"))
        .alias("company"),
        F.when(left_has_fewer, F.col("right_id"))
        .otherwise(F.col("left_id"))
        .alias("other"),
    )
    return (
        hot_key_join(owners, oriented_pairs, ["company"], spread_by="id")
        .join(owners.rows.toDF("id", "other"), ["id", "other"], "semi")
        .select("left_id", "right_id", "id")
    )


def get_watchlist_members(watchlist: DataFrame) -> DataFrame:
    """Return ``(list_name, id)`` for the distinct members of each watchlist."""
    return (
        watchlist.select("list_name", F.col("entity_id").alias("id"))
        .dropna()
        .distinct()
    )


def compute_watchlist_exposure(
    graph: Graph, members: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Aggregate members' stakes into ``(list_name, company, members, max_stake, min_hops)``."""
    first_hop = graph.held_by(members.select("id").distinct()).stored()
    stakes = compute_stakes(graph, (STAKE, MIN_HOPS), max_hops, first_hop)
    return (
        graph.join_derived(stakes.where(F.col("id") != F.col("company")), members, "id")
        .groupBy("list_name", "company")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.max("ratio").alias("max_stake"),
            F.min("min_hops").alias("min_hops"),
        )
    )


def find_blocked_companies(
    edges: DataFrame, members: DataFrame, threshold: float = BLOCKING_RATIO
) -> DataFrame:
    """Return ``(list_name, company, wave, blocked_ratio)`` for transitively blocked companies.

    ``wave`` is the iteration number, 0 for list members. Each iteration adds only the shares of
    newly blocked parties to the running totals, so each edge is counted once per list.
    """
    graph = Graph(edges.where(F.col("ratio") > 0))
    seeds = members.selectExpr(
        "list_name", "id AS company", "0 AS wave", "0D AS blocked_ratio"
    )
    state = store(seeds.selectExpr("*", "true AS is_blocked", "true AS is_new"))
    holdings, num_newly_blocked = graph, state.size
    while num_newly_blocked:
        previous_state = state
        state = store(
            _propagate_blocking(state.rows, holdings, threshold),
            new=F.count_if("is_new"),
        )
        previous_state.release()
        holdings = graph.inner
        num_newly_blocked = state.metrics["new"]
    return state.rows.where("is_blocked AND wave > 0").select(seeds.columns)


def _propagate_blocking(state: DataFrame, graph: Graph, threshold: float) -> DataFrame:
    """Add newly blocked parties' shares. A company's wave and ratio are frozen once blocked."""
    frontier = state.where("is_new").selectExpr(
        "list_name", "company AS srcid", "wave + 1 AS wave"
    )
    shares = graph.join_on_holder(frontier).selectExpr(
        "list_name",
        "dstid AS company",
        "wave",
        "ratio AS blocked_ratio",
        "false AS is_blocked",
    )
    agg_exprs = [
        F.expr(
            f"coalesce(max({name}) FILTER (WHERE is_blocked), {agg_func}({name})) AS {name}"
        )
        for name, agg_func in (("wave", "max"), ("blocked_ratio", "sum"))
    ]
    was_blocked = F.col("is_blocked")
    threshold_met = meets_threshold(F.col("blocked_ratio"), threshold)
    return (
        shares.unionByName(state.drop("is_new"))
        .groupBy("list_name", "company")
        .agg(*agg_exprs, F.bool_or("is_blocked").alias("is_blocked"))
        .withColumns(
            {
                "is_new": threshold_met & ~was_blocked,
                "is_blocked": threshold_met | was_blocked,
            }
        )
    )
