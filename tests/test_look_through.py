"""Tests for look-through ownership on graphs small enough to verify by hand."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stakelens.operators.checksums import find_mismatched_holders
from stakelens.operators.edges import deduplicate_edges, decode
from stakelens.operators.graph import Graph
from stakelens.operators.nested import (
    explode_holdings,
    merge_routes,
    build_nested_holdings,
)
from stakelens.operators.refresh import refresh_routes
from stakelens.operators.undisclosed import find_possible_owners
from stakelens.operators.walks import compute_routes, compute_stakes
from tests.brute_force import enumerate_walks
from tests.compare import assert_rows_equal

RAW_EDGE_SCHEMA = "srcid bigint, dstid bigint, stock_ratio string"

EXPECTED_CASES = {
    "diamond": (
        [(1, 2, 0.6), (1, 3, 0.4), (2, 4, 0.5), (3, 4, 0.5)],
        {
            1: {2: {2: 0.6, 4: 0.3}, 3: {3: 0.4, 4: 0.2}},
            2: {4: {4: 0.5}},
            3: {4: {4: 0.5}},
            4: {},
        },
    ),
    "mutual holding": (
        [(1, 2, 0.5), (2, 1, 0.5)],
        {1: {2: {2: 0.65625, 1: 0.3125}}, 2: {1: {1: 0.65625, 2: 0.3125}}},
    ),
    "self-loop": ([(1, 1, 0.1)], {1: {1: {1: 0.11111}}}),
    "zero ratio": (
        [(1, 2, 0.0), (2, 3, 0.5)],
        {1: {2: {2: 0.0, 3: 0.0}}, 2: {3: {3: 0.5}}, 3: {}},
    ),
}


def generate_random_edges(seed, ids=25, size=45):
    rng = random.Random(seed)
    pairs = {(rng.randrange(ids), rng.randrange(ids)) for _ in range(size)}
    return [
        (*pair, rng.choice([0.0, 0.25, 0.5, 1.0, -0.5, 1.5])) for pair in sorted(pairs)
    ]


def compute_expected_path_ratios(rows, max_hops):
    route_ratios = Counter()
    for walk, product in enumerate_walks(rows, max_hops):
        route_ratios[walk[0], walk[1], walk[-1]] += product
    return [(*key, ratio) for key, ratio in route_ratios.items()]


@pytest.mark.parametrize("name", EXPECTED_CASES)
def test_nested_holdings_match_expected(edges, name):
    rows, expected = EXPECTED_CASES[name]
    assert_rows_equal(build_nested_holdings(Graph(edges(rows))), expected.items())


def test_stakes_exclude_companies_beyond_five_hops(edges):
    chain = Graph(edges((n, n + 1, 0.5) for n in range(1, 7)))
    assert_rows_equal(
        compute_stakes(chain).where("id = 1"), [(1, n + 1, 0.5**n) for n in range(1, 6)]
    )


@pytest.mark.parametrize("max_hops", [1, 2, 4, 7])
def test_routes_match_enumerated_walks_at_each_depth(edges, max_hops):
    rows = generate_random_edges(max_hops)
    graph = Graph(edges(rows))
    assert_rows_equal(
        compute_routes(graph, max_hops=max_hops),
        compute_expected_path_ratios(rows, max_hops),
    )
    assert_rows_equal(
        explode_holdings(build_nested_holdings(graph, max_hops)),
        compute_expected_path_ratios(rows, max_hops),
    )


@pytest.mark.parametrize("holders", [2, 20])
def test_routes_for_holder_subset_match_full_graph(spark, edges, holders):
    rows = generate_random_edges(holders)
    graph = Graph(edges(rows))
    expected = [
        row for row in compute_expected_path_ratios(rows, 7) if row[0] < holders
    ]
    assert_rows_equal(
        compute_routes(graph, max_hops=7, first=graph.held_by(spark.range(holders))),
        expected,
    )


@pytest.mark.parametrize("depth", [0, -1, 2.5])
def test_invalid_depth_is_rejected(edges, depth):
    with pytest.raises(ValueError, match="depth"):
        compute_routes(Graph(edges([(1, 2, 0.5)])), max_hops=depth)


def test_duplicate_edges_follow_deduplication_policy(frame):
    decoded_df = decode(
        frame(
            [(1, 2, "0.25"), (1, 2, ".5"), (1, 2, ".5"), (1, 2, None)], RAW_EDGE_SCHEMA
        )
    )
    assert_rows_equal(deduplicate_edges(decoded_df), [(1, 2, 0.5)])
    assert_rows_equal(deduplicate_edges(decoded_df, "sum"), [(1, 2, 1.25)])
    with pytest.raises(ValueError, match="repeats"):
        deduplicate_edges(decoded_df, "first")


def test_strict_decoding_raises_on_invalid_ratio_only_for_non_null_ids(frame):
    assert_rows_equal(
        decode(frame([(None, 2, "50%"), (1, 2, None)], RAW_EDGE_SCHEMA), strict=True),
        [(1, 2, 0.0)],
    )
    with pytest.raises(Exception, match="unreadable stock_ratio 'NaN' on edge 1 -> 2"):
        decode(frame([(1, 2, "NaN")], RAW_EDGE_SCHEMA), strict=True).collect()


def test_main_route_selection_ignores_floating_point_error(frame):
    routes_df = frame(
        [(1, 9, 5, 0.1 + 0.2), (1, 8, 5, 0.3)],
        "id long, child long, company long, ratio double",
    )
    assert_rows_equal(merge_routes(routes_df), [(1, 5, 0.6, 2, 8)])


@pytest.mark.parametrize("max_hops", [1, 2, 5])
def test_incremental_refresh_matches_full_recompute(edges, max_hops):
    old_rows = generate_random_edges(11, ids=60, size=80)
    new_rows = [
        (*old_rows[0][:2], 0.125),
        *old_rows[3:],
        (70, old_rows[5][0], 0.5),
        (old_rows[9][1], 71, 0.5),
    ]
    stored_df = compute_routes(Graph(edges(old_rows)), max_hops=max_hops)
    refreshed_df = refresh_routes(
        stored_df,
        Graph(edges(new_rows)),
        edges(set(old_rows) ^ set(new_rows)),
        max_hops,
    )
    assert_rows_equal(refreshed_df, compute_expected_path_ratios(new_rows, max_hops))


def test_incremental_refresh_recomputes_only_affected_branches(edges):
    chain = [(n, n + 1, 1.0) for n in range(1, 8)] + [(5, 20, 1.0)]
    graph = Graph(edges(chain))
    sentinel_df = compute_routes(graph).withColumn("ratio", F.lit(-1.0))
    recomputed_df = refresh_routes(sentinel_df, graph, edges([(7, 8, 1.0)])).where(
        "ratio > 0"
    )
    assert_rows_equal(
        recomputed_df.select("id", "child").distinct(),
        [(n, n + 1) for n in range(3, 8)],
    )


@pytest.mark.parametrize("max_hops", [1, 5])
def test_checksums_detect_altered_missing_duplicate_and_miskeyed_stakes(
    frame, edges, max_hops
):
    rows = [(holder, company, 0.5) for holder, company, _ in generate_random_edges(5)]
    correct_rows = compute_expected_path_ratios(rows, max_hops)
    altered, missing, duplicate, miskeyed, *_ = {
        row[0]: row for row in correct_rows
    }.values()
    corrupted_rows = [
        row for row in correct_rows if row not in (altered, missing, miskeyed)
    ]
    corrupted_rows += [
        (*altered[:3], altered[3] * 1.001),
        duplicate,
        (*miskeyed[:2], 99, miskeyed[3]),
    ]
    published_df = frame(
        corrupted_rows, "id long, child long, company long, ratio double"
    )
    mismatched_df = find_mismatched_holders(
        published_df, Graph(edges(rows)), max_hops
    ).select("id")
    assert_rows_equal(
        mismatched_df, [row[:1] for row in (altered, missing, duplicate, miskeyed)]
    )


def test_undisclosed_ratio_upper_bound_is_the_unallocated_share(spark, frame):
    # Company 10 has 60% unaccounted for, and company 20 only 10%.
    rows = [(1, 5, 0.5, True), (5, 10, 0.0, False), (2, 10, 0.4, True)]
    rows += [(1, 20, 0.0, False), (2, 20, 0.9, True)]
    edges_df = frame(rows, "srcid long, dstid long, ratio double, is_disclosed boolean")
    assert_rows_equal(
        find_possible_owners(edges_df, persons=spark.range(1, 3)), [(10, 1, 0.0, 0.3)]
    )
