"""Tests for unbounded-depth operators on long chains, long cycles and densely connected graphs."""

import random
from itertools import combinations, pairwise, permutations

import pytest

from stakelens.operators import closure, components
from stakelens.operators.communities import detect_communities
from stakelens.operators.components import (
    connected_components,
    find_cross_holding_groups,
)
from stakelens.operators.control import compute_control_closure, find_ultimate_parents
from stakelens.operators.graph import Graph
from stakelens.operators.loops import compute_cycle_free_stakes, find_cycles
from stakelens.operators.network import find_nearest_person
from tests.compare import assert_rows_equal


def shuffled_ids(size):
    return random.Random(size).sample(range(-10 * size, 10 * size), size)


def make_chain(ids, ratio=1.0):
    return [(*pair, ratio) for pair in pairwise(ids)]


def test_ultimate_parents_on_long_chain_and_long_cycle(edges):
    ids = shuffled_ids(400)
    chain, cycle = ids[:300], ids[300:]
    result_df = find_ultimate_parents(
        edges(make_chain(chain) + make_chain([cycle[49], *cycle]))
    )
    expected = [
        (c, p, chain[0], n + 1, 1.0, False) for n, (p, c) in enumerate(pairwise(chain))
    ]
    expected += [
        (c, p, None, None, None, True) for p, c in pairwise([cycle[49], *cycle])
    ]
    assert_rows_equal(result_df, expected)


def test_long_chain_is_single_connected_component(edges):
    chain = list(range(2000))
    assert_rows_equal(
        connected_components(edges(make_chain(chain))), [(n, 0, 2000) for n in chain]
    )


def test_control_propagates_through_long_chain(edges):
    chain = shuffled_ids(70)
    expected = [(*pair, 0.6) for pair in combinations(chain, 2)]
    assert_rows_equal(compute_control_closure(edges(make_chain(chain, 0.6))), expected)


def test_nearest_person_distance_on_long_chain(spark, edges):
    edges_df = edges(make_chain(range(22)) + [(21, 3, 1.0), (9, 2, 1.0), (50, 51, 1.0)])
    expected = [(n, n, 0) for n in range(1, 22)] + [(50, None, None), (51, None, None)]
    assert_rows_equal(find_nearest_person(edges_df, spark.range(1)), expected)


def test_nearest_person_breaks_ties_by_smallest_id_on_long_chain(spark, edges):
    chain = range(100, 400)
    tied_branch = range(500, 537)
    shortcut = range(600, 650)
    rows = (
        make_chain([2, *chain])
        + make_chain([1, *tied_branch, chain[37]])
        + make_chain([3, *shortcut, chain[200]])
    )
    expected = [(chain[n], n + 1, 2 if n < 37 else 1) for n in range(200)]
    expected += [(chain[n], n - 149, 3) for n in range(200, 300)]
    assert_rows_equal(
        find_nearest_person(edges(rows), spark.range(1, 4)).where("company < 500"),
        expected,
    )


@pytest.mark.parametrize(
    "pairs_per_edge", [0, 10, 10_000], ids=["labels", "both", "pairs"]
)
def test_chained_cycles_form_separate_cross_holding_groups(
    edges, monkeypatch, pairs_per_edge
):
    monkeypatch.setattr(components, "_PAIRS_PER_EDGE", pairs_per_edge)
    ids = shuffled_ids(100)
    groups = [ids[:60], *(ids[start : start + 4] for start in range(60, 100, 4))]
    cycle_edges = [
        edge for group in groups for edge in make_chain([*group, group[0]], 0.5)
    ]
    bridge_edges = make_chain([group[0] for group in groups])
    expected = [
        (member, min(group), len(group), 0.5) for group in groups for member in group
    ]
    assert_rows_equal(
        find_cross_holding_groups(edges(cycle_edges + bridge_edges)), expected
    )


@pytest.mark.parametrize("doubling", [True, False])
def test_closure_results_match_with_and_without_path_doubling(
    edges, monkeypatch, doubling
):
    if not doubling:
        monkeypatch.setattr(closure, "_JOINED_ROWS_PER_STORED_ROW", 0)
    cycle_df = edges(make_chain([*range(7), 0], 0.5))
    expected = [(a, b, (b - a) % 7) for a, b in permutations(range(7), 2)]
    assert_rows_equal(closure.compute_distances(Graph(cycle_df)), expected)
    stakes_df = closure.compute_converged_stakes(
        cycle_df, max_hops=11, last_hops=3
    ).where("id = 0")
    totals = {
        c: sum(0.5**hops for hops in range(1, 12) if hops % 7 == c) for c in range(7)
    }
    assert_rows_equal(
        stakes_df,
        [(0, company, total, company != 2) for company, total in totals.items()],
    )


def test_wholly_owned_cycle_does_not_converge(edges):
    result_df = closure.compute_converged_stakes(
        edges([(1, 2, 1.0), (2, 1, 1.0), (3, 3, 0.5)])
    )
    divergent_rows = [(a, b, 25.0, False) for a in (1, 2) for b in (1, 2)]
    assert_rows_equal(result_df, [*divergent_rows, (3, 3, 1.0, True)])


def test_path_and_cycle_counts_in_complete_graph(edges):
    edges_df = edges((*pair, 1.0) for pair in permutations(range(6), 2))
    assert_rows_equal(
        find_cycles(edges_df).groupBy("hops").count(),
        [(2, 15), (3, 40), (4, 90), (5, 144)],
    )
    path_count = 1 + 4 + 12 + 24 + 24
    counts_df = (
        compute_cycle_free_stakes(Graph(edges_df))
        .groupBy("paths", "path_ratio")
        .count()
    )
    assert_rows_equal(counts_df, [(path_count, float(path_count), 30)])


def test_recovers_planted_communities(edges):
    rng = random.Random(4)
    communities = [range(start, start + 10) for start in range(0, 300, 10)]
    # Minority holdings only: ten-member communities, linked to each other by low-weight edges.
    internal_pairs = {pair for community in communities for pair in pairwise(community)}
    internal_pairs |= {
        tuple(rng.sample(community, 2)) for community in communities for _ in range(12)
    }
    rows = [(*pair, rng.uniform(0.1, 0.4)) for pair in sorted(internal_pairs)]
    rows += [
        (rng.choice(left), rng.choice(right), 0.03)
        for left, right in pairwise(communities)
    ]
    rows += [(member, 1000, 1e-5) for member in range(0, 300, 3)]
    result_df = detect_communities(edges(rows)).select("id", "community", "members")
    assert_rows_equal(
        result_df, [(n, n - n % 10, 10) for n in range(300)] + [(1000, 1000, 1)]
    )


def test_single_large_holding_does_not_merge_dense_communities(edges):
    communities = [range(start, start + 6) for start in range(0, 120, 6)]
    rows = [
        (*pair, 0.15)
        for community in communities
        for pair in permutations(community, 2)
    ]
    rows += [(left[0], right[3], 0.2) for left, right in pairwise(communities)]
    result_df = detect_communities(edges(rows)).select("id", "community", "members")
    assert_rows_equal(result_df, [(n, n - n % 6, 6) for n in range(120)])


def test_communities_merge_until_convergence(edges):
    # Build a hierarchy of nested pairs whose edge weights decrease slightly at each higher level.
    rows = [
        (n, n ^ 1 << level, 0.9 - level / 100) for n in range(32) for level in range(5)
    ]
    result_df = detect_communities(edges(rows)).select("id", "community", "members")
    assert_rows_equal(result_df, [(n, 0, 32) for n in range(32)])
