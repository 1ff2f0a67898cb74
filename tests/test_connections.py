"""Tests that paths between parties are valid and match breadth-first search distances."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from stakelens.operators import connections
from stakelens.operators.connections import MAX_HUBS, find_shortest_paths
from stakelens.plans.screening import party_connection_paths
from stakelens.sources.scratch import store
from tests.brute_force import compute_distances, fetch_rows, read_edges
from tests.compare import assert_rows_equal

CHECKS_SCHEMA = "check_id bigint, left_id bigint, right_id bigint"


def assert_shortest_routes(result_df, holdings, checks):
    adjacency = defaultdict(set)
    for holder, company, ratio in holdings:
        if ratio >= 0.05:
            adjacency[holder].add(company)
            adjacency[company].add(holder)
    endpoints = {check_id: (left, right) for check_id, left, right in checks}
    rows = result_df.collect()
    assert result_df.dtypes == [
        ("check_id", "bigint"),
        ("hops", "int"),
        ("chain", "array<bigint>"),
    ]
    assert sorted(row.check_id for row in rows) == sorted(endpoints)
    for check_id, hops, chain in rows:
        left, right = endpoints[check_id]
        assert hops == (
            None if left is None else compute_distances(adjacency, left).get(right)
        )
        if hops is None:
            assert chain is None
        else:
            assert (chain[0], chain[-1], len(chain)) == (left, right, hops + 1)
            assert all(dst in adjacency[src] for src, dst in pairwise(chain))


def test_report_matches_brute_force(spark, folder):
    checks = fetch_rows(folder, "SELECT check_id, left_id, right_id FROM pair_checks")
    assert_shortest_routes(
        party_connection_paths(spark, folder), read_edges(folder), checks
    )


def test_shortest_paths_match_known_results(edges, frame):
    alternating_edges = [
        (1, 2, 0.05),
        (3, 2, 1.5),
        (3, 4, 0.5),
        (5, 4, 0.5),
        (5, 6, 0.5),
        (7, 6, 0.5),
    ]
    holdings_df = edges([*alternating_edges, (1, 7, 0.049), (2, 2, 1.0), (2, 1, 0.5)])
    cases = [
        ((1, 6), (5, [1, 2, 3, 4, 5, 6])),
        ((6, 1), (5, [6, 5, 4, 3, 2, 1])),
        ((2, 1), (1, [2, 1])),
        ((2, 1), (1, [2, 1])),
        ((99, 99), (0, [99])),
        ((1, 7), (None, None)),
        ((1, 99), (None, None)),
        ((1, None), (None, None)),
        ((None, None), (None, None)),
    ]
    checks_df = frame([(n, *pair) for n, (pair, _) in enumerate(cases)], CHECKS_SCHEMA)
    expected = [(n, *result) for n, (_, result) in enumerate(cases)]
    assert_rows_equal(find_shortest_paths(holdings_df, checks_df), expected)


@pytest.mark.parametrize("hub_degree", [0, 7])
def test_hub_selection_does_not_affect_distances(edges, frame, hub_degree):
    rng = random.Random(3)
    pairs = {tuple(rng.sample(range(400), 2)) for _ in range(300)}
    for fund in range(MAX_HUBS + 4):
        pairs |= {(fund, company) for company in rng.sample(range(400), 3 + fund // 4)}
    holdings = [(*pair, 0.5) for pair in sorted(pairs)]
    checks = [(n, rng.randrange(60), rng.randrange(400)) for n in range(600)]
    result_df = find_shortest_paths(
        edges(holdings), frame(checks, CHECKS_SCHEMA), hub_degree=hub_degree
    )
    assert_shortest_routes(result_df, holdings, checks)


def test_hubs_are_not_expanded_per_request(edges, frame, monkeypatch):
    tables = []

    def spy_store(df):
        tables.append(store(df))
        return tables[-1]

    monkeypatch.setattr(connections, "store", spy_store)
    holdings = [
        (fund, fund * company, 0.1) for fund in (-1, 1) for company in range(2, 1002)
    ]
    holdings += [(-1, 0, 0.1), (1, 0, 0.1)]
    checks = [(company, company, -company) for company in range(2, 1002)]
    result_df = find_shortest_paths(edges(holdings), frame(checks, CHECKS_SCHEMA))
    assert_rows_equal(
        result_df,
        [(company, 4, [company, 1, 0, -1, -company]) for company, _, _ in checks],
    )
    assert max(table.size for table in tables) < 3 * len(holdings)
