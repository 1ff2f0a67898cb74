"""Corporate control, based on voting majorities rather than multiplied ownership ratios."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratios import exceeds_threshold, finite_or_zero
from stakelens.operators.closure import compute_distances
from stakelens.operators.graph import Graph
from stakelens.operators.skew import HotKeys, hot_key_join
from stakelens.sources.scratch import Stored, materialize, store

# More than this share of the votes gives control.
MAJORITY_THRESHOLD = 0.5
_CONTROL_KEYS = ["controller", "company"]


def parents(edges: DataFrame) -> DataFrame:
    """Return ``(id, parent, ratio)``: each company's majority holder, ignoring self-loops.

    Dirty data can contain two majorities; the larger is used, with ties broken by the smaller id.
    """
    majority_edges = edges.where(
        (F.col("ratio") > MAJORITY_THRESHOLD) & (F.col("srcid") != F.col("dstid"))
    )
    return majority_edges.groupBy(F.col("dstid").alias("id")).agg(
        F.min_by("srcid", F.struct(-F.col("ratio"), "srcid")).alias("parent"),
        F.max("ratio").alias("ratio"),
    )


def resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve ``(id, parent, ratio)`` links to roots: ``(id, parent, top, depth, ratio, ends)``.

    Uses pointer jumping, so the number of iterations is logarithmic in the depth. While an acyclic
    chain is unresolved, every iteration resolves at least one id. The ids left when an iteration
    resolves none are in or downstream of a cycle, and ``ends`` is false for them.
    """
    pointers = store(
        links.selectExpr(
            "id", "parent", "parent AS top", "1 AS depth", "ratio", "false AS ends"
        )
    )
    unresolved_count = pointers.size
    while unresolved_count:
        previous = pointers
        pointers = store(_jump(pointers), open=F.count_if(~F.col("ends")))
        previous.release()
        if pointers.metrics["open"] == unresolved_count:
            break
        unresolved_count = pointers.metrics["open"]
    return pointers.rows


def _jump(pointers: Stored) -> DataFrame:
    """Replace each unresolved pointer with its target's pointer; a target with none is a root."""
    targets = pointers.rows.selectExpr(
        "id AS top", "struct(top, depth, ratio, ends) AS next"
    )
    advanced = (
        HotKeys.of(pointers, ["top"], spread_by="id")
        .join(pointers.rows.where("NOT ends"), targets, "left")
        .selectExpr(
            "id",
            "parent",
            "coalesce(next.top, top) AS top",
            "depth + coalesce(next.depth, 0) AS depth",
            "ratio * coalesce(next.ratio, 1D) AS ratio",
            "coalesce(next.ends, true) AS ends",
        )
    )
    return pointers.rows.where("ends").unionByName(advanced)


def find_ultimate_parents(edges: DataFrame) -> DataFrame:
    """Return ``(company, parent_id, top_id, depth, chain_ratio, in_loop)`` for each subsidiary."""
    has_root = F.col("ends")
    return resolve_roots(parents(edges)).select(
        F.col("id").alias("company"),
        F.col("parent").alias("parent_id"),
        F.when(has_root, F.col("top")).alias("top_id"),
        F.when(has_root, F.col("depth")).alias("depth"),
        F.when(has_root, F.col("ratio")).alias("chain_ratio"),
        (~has_root).alias("in_loop"),
    )


def consolidate_groups(edges: DataFrame, companies: DataFrame) -> DataFrame:
    """Return ``(top_id, members, max_depth, capital, capital_owned)`` per majority-held group."""
    capital = finite_or_zero(F.col("capital"))
    return (
        find_ultimate_parents(edges)
        .where(~F.col("in_loop"))
        .join(
            companies.select(F.col("company_id").alias("company"), "capital"),
            "company",
            "left",
        )
        .groupBy("top_id")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.max("depth").alias("max_depth"),
            F.sum(capital).alias("capital"),
            F.sum(capital * F.col("chain_ratio")).alias("capital_owned"),
        )
    )


def compute_control_closure(edges: DataFrame) -> DataFrame:
    """Return ``(controller, company, votes)``: majorities, counting controlled companies' votes.

    Control is transitive, so gaining control of a company adds all its majority-held descendants
    in the same iteration. Extra iterations are needed only for control that combines several
    holders' votes. A controller that gains nothing in an iteration is excluded from later ones.
    """
    graph = Graph(
        edges.where((F.col("ratio") > 0) & (F.col("srcid") != F.col("dstid")))
    )
    majority_graph = graph.where(exceeds_threshold(F.col("ratio"), MAJORITY_THRESHOLD))
    subsidiaries = compute_distances(majority_graph).selectExpr(
        "id AS controller", "company"
    )
    self_pairs = majority_graph.holders().selectExpr(
        "id AS controller", "id AS company"
    )
    tallies = [_count_votes(graph, subsidiaries.unionByName(self_pairs))]
    while tallies[-1].metrics["won"]:
        tally = tallies[-1]
        newly_controlled = tally.rows.where("is_won").select(*_CONTROL_KEYS)
        inherited = graph.join_derived(
            newly_controlled.toDF("controller", "via"),
            subsidiaries.toDF("via", "company"),
            "via",
        )
        new_voters = materialize(
            newly_controlled.unionByName(inherited.drop("via"))
            .distinct()
            .join(tally.rows.where("is_voter"), _CONTROL_KEYS, "anti")
        )
        active_controllers = newly_controlled.select("controller").distinct()
        prior_votes = hot_key_join(
            tally, active_controllers, ["controller"], spread_by="company", how="semi"
        )
        tallies.append(_count_votes(graph, new_voters, prior_votes.drop("is_won")))
    # Vote totals never decrease, so each pair's maximum is its final total.
    return (
        reduce(DataFrame.unionByName, (tally.rows for tally in tallies))
        .where("is_voter AND controller <> company")
        .groupBy(*_CONTROL_KEYS)
        .agg(F.max("votes").alias("votes"))
    )


def _count_votes(
    graph: Graph, new_voters: DataFrame, prior_votes: DataFrame | None = None
) -> Stored:
    """Return ``(controller, company, votes, is_voter, is_won)`` with the new voters' shares added.

    ``is_won`` marks companies where the controller has a majority but that are not yet voters.
    """
    new_votes = graph.multiply(
        new_voters.selectExpr("controller", "company AS srcid"), ["srcid"]
    )
    vote_rows = new_voters.selectExpr(
        "*", "0D AS votes", "true AS is_voter"
    ).unionByName(
        new_votes.selectExpr(
            "controller", "dstid AS company", "ratio AS votes", "false AS is_voter"
        )
    )
    tally = (
        (vote_rows if prior_votes is None else vote_rows.unionByName(prior_votes))
        .groupBy(*_CONTROL_KEYS)
        .agg(F.sum("votes").alias("votes"), F.bool_or("is_voter").alias("is_voter"))
        .withColumn(
            "is_won",
            exceeds_threshold(F.col("votes"), MAJORITY_THRESHOLD) & ~F.col("is_voter"),
        )
    )
    return store(tally, won=F.count_if("is_won"))
