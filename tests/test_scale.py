"""Tests for skew handling and query plan scalability."""

import math
import random

import pytest
from pyspark.sql import functions as F

from stakelens.operators import shareholders
from stakelens.operators.components import find_cross_holding_groups
from stakelens.operators.filings import merge_filings
from stakelens.operators.graph import Graph
from stakelens.operators.loops import find_cycles, compute_self_ownership
from stakelens.operators.nested import (
    build_branch_maps,
    build_stake_maps,
    explode_holdings,
    build_nested_holdings,
)
from stakelens.operators.signals import with_previous_value
from stakelens.operators.skew import (
    DEFAULT_SLICE_ROWS,
    SLICE_ROWS_SETTING,
    HotKeys,
    hot_key_join,
    grid_join,
)
from stakelens.operators.voting import compute_banzhaf_power
from stakelens.operators.walks import (
    STAKE,
    compute_inner_stakes,
    find_candidate_holders,
    prepend_edges,
    compute_routes,
    compute_stakes,
    compute_threshold_stakes,
)
from stakelens.plans import history
from stakelens.plans.inputs import REPORT_DAY, load_day_edges
from stakelens.plans.owners import top_ultimate_owners
from stakelens.sources.register import get_schema_ddl
from stakelens.sources.scratch import materialize, store
from tests.brute_force import compute_banzhaf
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def separate_tasks(configure):
    """Disable partition coalescing and automatic broadcast joins to expose row distribution."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_hot_key_join_matches_plain_join(frame, as_if_large, how):
    keys = [1] * 40 + [2] * 20 + [None] * 20 + [3, 4]
    left_df = frame([(key, n) for n, key in enumerate(keys)], "k int, n int")
    right_df = frame(
        [(1, "a"), (1, "b"), (3, "c"), (5, "d"), (None, "e")], "k int, v string"
    )
    joined_df = hot_key_join(store(left_df), right_df, ["k"], "n", how)
    assert_rows_equal(joined_df, left_df.join(right_df, "k", how).collect())


def test_null_join_keys_are_distributed_across_partitions(spark, separate_tasks):
    stored_left = store(
        spark.range(40_000).selectExpr("if(id < 10, id, NULL) AS k", "id")
    )
    joined_df = hot_key_join(stored_left, spark.range(5).toDF("k"), ["k"], "id", "left")
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000


def test_hot_key_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        hot_key_join(store(spark.range(1)), spark.range(1), ["id"], "id", "full")


def test_routes_through_widely_held_company_are_distributed_across_partitions(
    edges, configure, separate_tasks
):
    configure(SLICE_ROWS_SETTING, 50)
    graph = Graph(
        edges([(n, 0, 0.001) for n in range(10, 4010)] + [(0, 1, 1.0), (1, 2, 1.0)])
    )
    partition_sizes = [
        n
        for _, n in compute_routes(graph)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 4000 * 3 + 3
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_grid_join_matches_plain_join(frame, as_if_large, how):
    sizes = {
        1: (60, 1),
        2: (1, 90),
        3: (30, 30),
        4: (60, 0),
        5: (0, 60),
        6: (2, 2),
        None: (60, 3),
    }
    left_df = frame(
        [(k, n) for k, (count, _) in sizes.items() for n in range(count)],
        "k int, n int",
    )
    # The right side has duplicate rows per key, so some of a key's grid columns receive no rows.
    right_df = frame(
        [(k, n % 2) for k in sizes for n in range(sizes[k][1])], "k int, v int"
    )
    assert_rows_equal(
        grid_join(store(left_df), right_df, ["k"], how),
        left_df.join(right_df, "k", how).collect(),
    )


@pytest.mark.parametrize("adaptive", [False, True])
def test_high_fan_out_joins_are_balanced_by_output_size(
    spark, configure, request, adaptive
):
    configure(SLICE_ROWS_SETTING, 1000)
    if not adaptive:
        request.getfixturevalue("separate_tasks")
    holders_df = spark.range(1, 301).selectExpr(
        "-id AS srcid", "0L AS dstid", "0.001D AS ratio"
    )
    graph = Graph(holders_df.union(spark.range(1, 5001).selectExpr("0L", "id", "0.5D")))
    joined_dfs = [
        compute_routes(graph, max_hops=2).withColumn("n", F.lit(1)),
        prepend_edges(graph, compute_inner_stakes(graph, (STAKE,), 1)).withColumn(
            "n", F.lit(1)
        ),
        build_branch_maps(graph, max_hops=2).withColumn("n", F.size("stakes")),
    ]
    for joined_df in joined_dfs:
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).sum("n").collect()
        ]
        assert sum(partition_sizes) >= 300 * 5000
        assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("max_hops", [1, 3])
def test_nested_holdings_have_one_row_for_large_holder(edges, as_if_large, max_hops):
    fund_edges = [(0, company, 0.5) for company in range(10, 3010)]
    graph = Graph(edges([*fund_edges, (1, 0, 0.5), (10, 2, 0.5), (3, 10, 0.5)]))
    nested_df = materialize(build_nested_holdings(graph, max_hops))
    assert_rows_equal(
        explode_holdings(nested_df), compute_routes(graph, max_hops=max_hops).collect()
    )
    assert sorted(row.id for row in nested_df.collect()) == [
        0,
        1,
        2,
        3,
        *range(10, 3010),
    ]


def test_stake_maps_have_one_row_for_large_holder(edges, as_if_large):
    graph = Graph(
        edges([(1, 0, 0.5), *((0, company, 0.5) for company in range(10, 3010))])
    )
    size_cols = map(F.size, ("direct", "indirect", "total"))
    result_df = build_stake_maps(graph, max_hops=2).select("id", *size_cols)
    assert_rows_equal(result_df, [(0, 3000, 0, 3000), (1, 1, 3000, 3001)])


def test_merge_filings_returns_one_row_for_frequent_filer(frame, as_if_large):
    filings = [(n, 7, [(n % 3, [(n, 0.5), (n + 3, 0.25)])]) for n in range(3000)]
    (row,) = merge_filings(frame(filings, get_schema_ddl("stake_filings"))).collect()
    assert (row.holder_id, row.n_filings) == (7, 3000)
    assert row.values[0] == {
        0: 0.5,
        **dict.fromkeys(range(3, 3000, 3), 0.75),
        3000: 0.25,
    }


def test_prunes_holders_that_cannot_reach_threshold(edges):
    hub_edges = [(holder, 0, 0.001) for holder in range(100, 600)]
    hub_edges += [(0, company, 0.9) for company in range(1000, 1200)]
    negative_edges = [(2, 20, -0.5), (20, 21, -0.5)]
    excess_ratio_edges = [(3, 30, 0.05), (30, 31, 5.0)]
    multi_path_edges = [(4, 40, 0.1), (4, 41, 0.15), (40, 41, 1.0)]
    self_loop_edges = [(5, 50, 0.05), (50, 50, 1.0)]
    graph = Graph(
        edges(
            [
                *hub_edges,
                (1, 0, 0.25),
                *negative_edges,
                *excess_ratio_edges,
                *multi_path_edges,
                *self_loop_edges,
            ]
        )
    )
    candidates_df = find_candidate_holders(
        graph, compute_inner_stakes(graph, (STAKE,), 4), 0.25
    )
    assert {row.id for row in candidates_df.collect()} == {
        0,
        1,
        2,
        3,
        4,
        5,
        20,
        30,
        40,
        50,
    }
    owners_df = compute_threshold_stakes(graph, 0.25).where("id BETWEEN 1 AND 5")
    assert_rows_equal(
        owners_df,
        [(1, 0, 0.25), (2, 21, 0.25), (3, 31, 0.25), (4, 41, 0.25), (5, 50, 0.25)],
    )


@pytest.mark.parametrize("holders", [[0], range(30)], ids=["few", "all"])
def test_stakes_in_target_companies_match_filtered_full_result(edges, frame, holders):
    graph = Graph(
        edges([(n, (n + step) % 30, 0.5) for n in range(30) for step in (1, 3)])
    )
    first_hop = graph.held_by(frame([(n,) for n in holders], "id bigint")).stored()
    result_df = compute_stakes(
        graph, first=first_hop, into=frame([(1,), (7,), (None,)], "id bigint")
    )
    assert_rows_equal(
        result_df,
        compute_stakes(graph, first=first_hop).where("company IN (1, 7)").collect(),
    )


def test_previous_value_carries_across_chunk_boundaries(frame, separate_tasks):
    rows = [(0, n, n) for n in range(3)] + [
        (1, n, n if n % 7 else None) for n in range(500)
    ]
    rows += [(key, 0, key) for key in range(2, 100)]
    values = {(key, position): value for key, position, value in rows}
    random.Random(1).shuffle(rows)
    result_df = with_previous_value(
        frame(rows, "k int, position int, v int"), ["k"], ["position"], "v"
    )
    assert_rows_equal(
        result_df,
        [(k, position, v, values.get((k, position - 1))) for k, position, v in rows],
    )


def test_widely_held_company_alone_yields_no_co_investor_pairs(spark):
    holders_df = spark.range(1, 200_001)
    hub_edges_df = holders_df.select("id", F.lit(0), F.lit(0.1))
    pair_edges_df = holders_df.select("id", F.expr("-((id + 1) div 2)"), F.lit(0.1))
    pairs_df = shareholders.find_co_investors(
        hub_edges_df.union(pair_edges_df).toDF("srcid", "dstid", "ratio")
    )
    assert_rows_equal(
        pairs_df.groupBy("shared", "overlap").count(), [(2, 1.0, 100_000)]
    )


def test_co_investors_are_unchanged_by_small_block_size(edges, monkeypatch):
    monkeypatch.setattr(shareholders, "_BLOCK", 3)
    edges_df = edges(
        (holder, company, 0.1) for holder in range(12) for company in (20, 21, 22)
    )
    expected = [(a, b, 3, 1.0) for b in range(12) for a in range(b)]
    assert_rows_equal(shareholders.find_co_investors(edges_df), expected)


def test_cycle_detection_avoids_row_explosion_on_star_graph(spark):
    spokes_df = spark.range(1, 100_001)
    bidirectional_df = spokes_df.select("id", F.lit(0)).union(
        spokes_df.select(F.lit(0), "id")
    )
    cycles_df = find_cycles(
        bidirectional_df.toDF("srcid", "dstid").withColumn("ratio", F.lit(0.5))
    )
    assert_rows_equal(cycles_df.groupBy("hops", "ratio").count(), [(2, 0.25, 100_000)])


def test_self_ownership_avoids_row_explosion_on_star_graph(spark, frame):
    num_spokes = 2**17
    to_hub_ratio = 2.0**-17
    from_hub_ratio = 0.5
    spokes_df = spark.range(1, num_spokes + 1)
    bidirectional_df = spokes_df.select("id", F.lit(0), F.lit(to_hub_ratio)).union(
        spokes_df.select(F.lit(0), "id", F.lit(from_hub_ratio))
    )
    companies_df = frame([], "company_id bigint, capital double")
    result_df = compute_self_ownership(
        Graph(bidirectional_df.toDF("srcid", "dstid", "ratio")), companies_df
    )
    expected = [
        (0.5 + 0.25, 2, 1),
        (to_hub_ratio * from_hub_ratio * (1 + 0.5), 2, num_spokes),
    ]
    assert_rows_equal(result_df.groupBy("ratio", "shortest_loop").count(), expected)


def test_finds_large_cross_holding_group_without_enumerating_pairs(spark):
    spokes_df = spark.range(1, 50_001)
    bidirectional_df = spokes_df.select("id", F.lit(0)).union(
        spokes_df.select(F.lit(0), "id")
    )
    groups_df = find_cross_holding_groups(
        bidirectional_df.toDF("srcid", "dstid").withColumn("ratio", F.lit(0.5))
    )
    assert_rows_equal(
        groups_df.groupBy("group_id", "members").count(), [(0, 50_001, 50_001)]
    )


def test_estimated_slice_count_matches_hot_key_size(spark):
    skewed_df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id div 1000) k", "id"
    )
    ((key, num_slices),) = HotKeys.of(
        store(skewed_df), ["k"], spread_by="id"
    ).slices.collect()
    assert (key, num_slices) == (
        -1,
        pytest.approx(200_000 / DEFAULT_SLICE_ROWS, rel=0.1),
    )


def test_voting_power_approximates_reference_for_hundreds_of_holders(edges):
    ratios_by_company = {
        -1: [0.02, 0.01] + [0.001] * 900,
        -2: [0.001] * 601,
        -3: [0.3, 0.3] + [1e-6] * 700,
    }
    rows = [
        (n, company, r)
        for company, ratios in ratios_by_company.items()
        for n, r in enumerate(ratios)
    ]
    expected = {
        (c, n): power
        for c, r in ratios_by_company.items()
        for n, power in enumerate(compute_banzhaf(r))
    }
    actual = compute_banzhaf_power(edges([*rows, (0, -4, 1e-15)])).collect()
    assert len(actual) == len(rows) + 1
    expected[-4, 0] = 1
    assert {row[:2]: row.power for row in actual} == pytest.approx(expected, abs=0.02)


def test_voting_power_of_equal_holders_is_independent_of_chunk_size(edges):
    edges_df = edges(
        [(holder, -size, 1e-4) for size in (513, 5000) for holder in range(size)]
    )
    actual = compute_banzhaf_power(edges_df).collect()
    assert len(actual) == 5513
    for size in (513, 5000):
        exact_power = math.comb(size - 1, size // 2) / 2 ** (size - 1)
        assert all(
            abs(row.power - exact_power) < 0.006
            for row in actual
            if row.company == -size
        )
    assert_rows_equal(compute_banzhaf_power(edges_df, bench_size=200), actual)


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (history.edge_daily_diff, history.EDGE_DAILY_DIFF_SQL),
        (history.beneficial_owner_changes, history.BENEFICIAL_OWNER_CHANGES_SQL),
    ],
    ids=["edges", "owners"],
)
def test_date_range_diff_in_multiple_passes_matches_sql(
    spark, odd_folder, monkeypatch, report, sql
):
    monkeypatch.setattr("stakelens.operators.history.DAYS_PER_PASS", 4)
    assert_matches_sql(report(spark, odd_folder), sql, odd_folder)


def test_day_filter_is_pushed_down_to_both_scans(spark, odd_folder, plan_of):
    assert (
        plan_of(load_day_edges(spark, odd_folder, REPORT_DAY)).count(
            f"EqualTo(dt,{REPORT_DAY})"
        )
        == 2
    )


def test_routes_plan_uses_equi_joins_and_no_python_udfs(edges, plan_of):
    plan = plan_of(compute_routes(Graph(edges([(1, 2, 0.5), (2, 3, 0.5)]))))
    for forbidden in ("Cartesian", "NestedLoop", "Python", "SinglePartition"):
        assert forbidden not in plan


def test_rank_limit_is_applied_before_shuffle(spark, odd_folder, plan_of):
    assert "row_number(), 3, Partial" in plan_of(top_ultimate_owners(spark, odd_folder))
