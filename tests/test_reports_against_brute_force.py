"""Check reports that have no reference SQL against brute-force results or error bounds."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from stakelens.plans import (
    edges,
    estimates,
    holdings,
    owners,
    screening,
    structure,
    tables,
)
from tests import brute_force
from tests.brute_force import enumerate_walks, fetch_rows, read_edges
from tests.compare import assert_rows_equal
from tests.registers import DAYS


def test_control_closure(spark, folder):
    assert_rows_equal(
        structure.control_closure(spark, folder),
        brute_force.compute_control(read_edges(folder)),
    )


def test_blocked_companies(spark, folder):
    watchlist_sql = (
        "SELECT list_name, entity_id FROM watchlist WHERE COLUMNS(*) IS NOT NULL"
    )
    members = fetch_rows(folder, watchlist_sql)
    expected = list(brute_force.compute_blocked(read_edges(folder), members))
    assert max(iteration for _, _, iteration, _ in expected) > 1
    assert_rows_equal(screening.watchlist_blocked_companies(spark, folder), expected)


def test_connected_components(spark, folder):
    expected = brute_force.compute_components(read_edges(folder))
    assert_rows_equal(structure.ownership_components(spark, folder), expected)


def test_communities_are_connected_and_retain_most_edge_weight(spark, folder):
    edge_rows = read_edges(folder)
    rows = structure.ownership_communities(spark, folder).collect()
    community_by_id = {row.id: row.community for row in rows}
    internal_edges = [
        edge
        for edge in edge_rows
        if community_by_id[edge[0]] == community_by_id[edge[1]]
    ]
    self_loops = [(node, node, 0.0) for edge in edge_rows for node in edge[:2]]
    assert_rows_equal(
        [row[:3] for row in rows],
        brute_force.compute_components(internal_edges + self_loops),
    )
    assert all(0 <= row.inside_share <= 1 for row in rows)
    assert max(row.members for row in rows) < len(rows) / 2
    assert sum(ratio for *_, ratio in internal_edges) > 0.7 * sum(
        ratio for *_, ratio in edge_rows
    )


def test_strongest_chain(spark, folder):
    positive_edges = [edge for edge in read_edges(folder) if edge[2] > 0]
    persons = {person for (person,) in fetch_rows(folder, "SELECT id FROM persons")}
    max_ratios = defaultdict(float)
    for walk, product in enumerate_walks(positive_edges):
        if walk[0] in persons:
            max_ratios[walk[0], walk[-1]] = max(max_ratios[walk[0], walk[-1]], product)
    rows = owners.strongest_chain(spark, folder).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*pair, ratio) for pair, ratio in max_ratios.items()],
    )
    edge_ratios = {
        (holder, company): ratio for holder, company, ratio in positive_edges
    }
    for person, company, ratio, chain in rows:
        assert (chain[0], chain[-1]) == (person, company) and 2 <= len(chain) <= 6
        assert math.prod(edge_ratios[hop] for hop in pairwise(chain)) == pytest.approx(
            ratio
        )


def test_pruned_stakes_include_all_walks_above_threshold(spark, folder):
    unpruned, above_threshold = Counter(), Counter()
    for walk, product in enumerate_walks(
        [edge for edge in read_edges(folder) if 0 <= edge[2] <= 1]
    ):
        unpruned[walk[0], walk[-1]] += product
        if round(product, 12) > 0.0001:
            above_threshold[walk[0], walk[-1]] += product
    rows = holdings.holdings_pruned(spark, folder).collect()
    pruned = {(row.id, row.company): row.ratio for row in rows}
    assert len(rows) == len(pruned) < len(unpruned)
    assert set(above_threshold) <= set(pruned)
    for pair, ratio in pruned.items():
        assert round(unpruned[pair], 12) >= 0.0001
        assert above_threshold[pair] - 1e-9 <= ratio <= unpruned[pair] + 1e-9


def test_outdated_holders(spark, folder):
    deltas, abs_totals = Counter(), Counter()
    for sign, day in ((-1, DAYS[-2]), (1, DAYS[-1])):
        for holder, company, ratio in fetch_rows(
            folder, "SELECT id, company, ratio FROM stakes", day
        ):
            deltas[holder, company] += sign * ratio
            abs_totals[holder] += abs(ratio)
    required_ids, allowed_ids = (
        {
            holder
            for (holder, _), delta in deltas.items()
            if abs(delta) > rel_tol * abs_totals[holder]
        }
        for rel_tol in (1e-6, 1e-12)
    )
    actual_ids = {row.id for row in tables.holdings_outdated(spark, folder).collect()}
    assert required_ids and required_ids <= actual_ids <= allowed_ids < set(abs_totals)


def test_voting_power(spark, folder):
    shareholders = defaultdict(dict)
    for holder, company, ratio in read_edges(folder):
        if ratio > 0 and holder != company:
            shareholders[company][holder] = ratio
    expected = {
        (company, holder): power
        for company, ratios in shareholders.items()
        for holder, power in zip(
            ratios, brute_force.compute_banzhaf(list(ratios.values()))
        )
    }
    rows = edges.voting_power(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {row[:2]: row.power for row in rows} == pytest.approx(expected, abs=0.02)


def test_reach_counts(spark, folder):
    pairs = fetch_rows(folder, "SELECT id, company FROM stakes")
    downstream, upstream = (Counter(ids) for ids in zip(*pairs))
    rows = estimates.approx_reach_counts(spark, folder).collect()
    assert sorted(row.id for row in rows) == sorted(downstream.keys() | upstream.keys())
    for row in rows:
        for estimate, exact in (
            (row.reaches, downstream[row.id]),
            (row.reached_by, upstream[row.id]),
        ):
            assert estimate == pytest.approx(exact, rel=0.1, abs=2)
            assert (estimate == 0) == (exact == 0)


def test_stake_quantiles(spark, folder):
    ratios_sql = (
        "SELECT min_hops, list(ratio ORDER BY ratio) FROM stakes GROUP BY min_hops"
    )
    ratios_by_hops = dict(fetch_rows(folder, ratios_sql))
    rows = sorted(estimates.approx_stake_quantiles(spark, folder).collect())
    percentiles = (10, 25, 50, 75, 90, 99)
    assert [row[:2] for row in rows] == [
        (h, pct) for h in sorted(ratios_by_hops) for pct in percentiles
    ]
    for hops, pct, num_pairs, ratio in rows:
        assert num_pairs == len(ratios_by_hops[hops])
        lower = ratios_by_hops[hops][
            max(math.floor((pct - 1) * num_pairs / 100), 1) - 1
        ]
        upper = ratios_by_hops[hops][
            min(math.ceil((pct + 1) * num_pairs / 100), num_pairs) - 1
        ]
        assert lower - 1e-9 * abs(lower) <= ratio <= upper + 1e-9 * abs(upper)


def test_distinct_holders(spark, folder):
    holders_sql = (
        "SELECT industry, id FROM stakes JOIN companies ON company_id = company"
    )
    holders = defaultdict(set)
    for day in DAYS:
        for industry, holder in fetch_rows(
            folder, f"{holders_sql} WHERE industry IS NOT NULL", day
        ):
            holders[industry, day].add(holder)
            holders[industry, "all"].add(holder)
    rows = estimates.approx_distinct_holders(spark, folder).collect()
    exact_counts = {key: len(ids) for key, ids in holders.items()}
    assert len(rows) == len(exact_counts)
    assert {row[:2]: row.holders for row in rows} == pytest.approx(
        exact_counts, rel=0.1, abs=2
    )
