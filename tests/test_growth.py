"""Scalability tests: only necessary data is stored or shuffled, and task sizes stay bounded."""

import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from stakelens.jobs.holdings import backfill, routes_table
from stakelens.operators.chains import find_evidence_chains
from stakelens.operators.closure import compute_converged_stakes
from stakelens.operators.communities import detect_communities
from stakelens.operators.connections import find_shortest_paths
from stakelens.operators.edges import count_defects
from stakelens.operators.graph import Graph
from stakelens.operators.loops import compute_cycle_free_stakes
from stakelens.operators.owners import compute_person_coverage
from stakelens.operators.periods import compute_period_stakes
from stakelens.operators.refresh import refresh_routes
from stakelens.operators.skew import TASK_ROWS_SETTING
from stakelens.operators.walks import compute_routes
from stakelens.sources import scratch
from stakelens.sources.register import FolderRegister
from stakelens.streaming.tables import BatchTable
from tests.compare import assert_rows_equal


@pytest.fixture
def stored_sizes(monkeypatch):
    """Record the row count of each intermediate table as it is written."""
    sizes, stored_cls = [], scratch.Stored

    def spy_stored(rows, size, *args):
        sizes.append(size)
        return stored_cls(rows, size, *args)

    monkeypatch.setattr(scratch, "Stored", spy_stored)
    return sizes


def test_leaves_downstream_of_cycle_are_excluded_from_deep_iterations(
    edges, stored_sizes
):
    rows = [(0, 1, 1.0), (1, 0, 1.0), (2, 0, 0.5), (3, 2, 0.5)]
    rows += [(1, leaf, 0.00001 * leaf) for leaf in range(4, 104)]
    adjacency = np.zeros((104, 104))
    for holder, company, ratio in rows:
        adjacency[holder, company] = ratio
    powers = [np.linalg.matrix_power(adjacency, hops) for hops in range(1, 51)]
    total = sum(powers)
    tail_sum = sum(powers[40:]).round(12)
    reachable_pairs = np.argwhere(total).tolist()
    expected = [
        (a, b, float(total[a, b]), bool(tail_sum[a, b] <= 0.001))
        for a, b in reachable_pairs
    ]
    assert_rows_equal(compute_converged_stakes(edges(rows)), expected)
    assert max(stored_sizes) <= len(rows)


def test_inner_edges_are_materialized_once(edges, as_if_large, monkeypatch):
    sizes = []

    def spy_store(df):
        stored = scratch.store(df)
        sizes.append(stored.size)
        return stored

    monkeypatch.setattr("stakelens.operators.skew.store", spy_store)
    graph = Graph(edges((n, n + 1, 0.5) for n in range(30)))
    expected = [
        (n, n + 1, n + hops, 0.5**hops) for hops in (1, 2, 3) for n in range(31 - hops)
    ]
    assert_rows_equal(compute_routes(graph, max_hops=3), expected)
    assert sizes and graph.inner.size not in sizes


def test_published_ids_and_ratios_are_not_dictionary_encoded(frame, warehouse):
    table = routes_table(3)
    rows = [(n // 50, 7, n % 50, 0.5) for n in range(500)]
    schema = "id long, child long, company long, ratio double"
    warehouse.overwrite_partition(table, frame(rows, schema), "20240301")
    published_df = warehouse.read_partition(table, "20240301")
    assert_rows_equal(published_df, rows)
    for path in published_df.inputFiles():
        row_group = pq.read_metadata(urlparse(path).path).row_group(0)
        assert not any(
            row_group.column(n).has_dictionary_page
            for n in range(row_group.num_columns)
        )


@pytest.fixture
def most_tasks(configure, capsys):
    """Target ten rows per task; return a helper for a plan's max shuffle partitions on a column."""
    configure(TASK_ROWS_SETTING, 10)

    def get_max_shuffle_partitions(df, column):
        df.explain()
        partition_counts = re.findall(
            rf"hashpartitioning\({column}#.*?, (\d+)\)", capsys.readouterr().out
        )
        return max(map(int, partition_counts))

    return get_max_shuffle_partitions


def test_period_shuffle_partitions_scale_with_stake_count(
    edges, frame, as_if_large, most_tasks
):
    schema = "srcid long, dstid long, ratio double, event_ms long, change_id long, logged_ms long"
    changes_df = frame([(n, -n, 0.75, 50, n, 50) for n in range(1, 21)], schema)
    result_df = compute_period_stakes(
        edges((n, -n, 0.25) for n in range(1, 21)), changes_df, range(100)
    )
    assert most_tasks(result_df, "id") >= 40
    assert_rows_equal(result_df, [(n, -n, 0.5, 0.25, 0.75) for n in range(1, 21)])


def test_backfilled_partitions_are_sorted_and_compressed(spark, odd_folder, warehouse):
    backfill(
        FolderRegister(spark, odd_folder), warehouse, "20240227", "20240228", degree=2
    )
    files = list(
        Path(warehouse.location.removeprefix("file:")).glob("*depth2/dt=*/*.parquet")
    )
    assert len({file.parent for file in files}) == 2
    for file in map(pq.ParquetFile, files):
        companies = file.read()["company"].to_pylist()
        assert companies == sorted(companies)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_shortest_path_search_prunes_dead_ends(edges, frame, stored_sizes):
    rows = [(0, leaf, 0.5) for leaf in range(100, 160)] + [(0, 1, 0.5), (1, 2, 0.5)]
    rows += [(2, leaf, 0.5) for leaf in range(200, 260)]
    checks_df = frame(
        [(n, 100 + n, 200 + n) for n in range(20)],
        "check_id long, left_id long, right_id long",
    )
    result_df = find_shortest_paths(edges(rows), checks_df)
    assert_rows_equal(
        result_df, [(n, 4, [100 + n, 0, 1, 2, 200 + n]) for n in range(20)]
    )
    assert max(stored_sizes) <= len(rows)


def test_converged_communities_are_excluded_from_later_iterations(edges, stored_sizes):
    rows = [
        (n, n + step, 1 / step) for step in (1, 2, 4) for n in range(0, 8, 2 * step)
    ]
    rows += [
        (1, 5, 0.25),
        (2, 6, 0.25),
        *((holder, 0, 1e-6) for holder in range(100, 600)),
    ]
    result_df = detect_communities(edges(rows)).select("id", "community")
    assert_rows_equal(
        result_df, [(n, 0) for n in range(8)] + [(n, n) for n in range(100, 600)]
    )
    assert sum(size >= 500 for size in stored_sizes) <= 7


def test_latest_batch_of_streaming_table_skips_anti_join(
    spark, frame, tmp_path, capsys
):
    schema = "id bigint, version int"
    table = BatchTable(spark, str(tmp_path), schema, ["id"])
    for batch_id, ids in enumerate([(1, 2, 3), (2, 3), (3,)]):
        batch_df = frame([(n, batch_id) for n in ids], schema)
        table.write(batch_id, batch_df, replacing=batch_df)
    assert_rows_equal(table.read(), [(1, 0), (2, 1), (3, 2)])
    table.read().explain("formatted")
    assert "LessThan(_batch,2)" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("few", "join"), [(0, "ShuffledHashJoin"), (9, "BroadcastHashJoin")]
)
def test_refresh_uses_hash_join_for_unchanged_stakes(
    edges, configure, capsys, monkeypatch, few, join
):
    monkeypatch.setattr("stakelens.operators.refresh.MAX_BROADCAST_IDS", few)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    unchanged = [(1, 2, 0.5), (4, 5, 0.5)]
    changed = [(2, 3, 0.5)]
    previous_df = scratch.materialize(
        compute_routes(Graph(edges(unchanged)), max_hops=2)
    )
    result_df = refresh_routes(
        previous_df, Graph(edges(unchanged + changed)), edges(changed), max_hops=2
    )
    result_df.explain()
    assert re.findall(r"(\w+Join) .*LeftAnti", capsys.readouterr().out) == [join]
    assert_rows_equal(
        result_df, [(1, 2, 2, 0.5), (1, 2, 3, 0.25), (2, 3, 3, 0.5), (4, 5, 5, 0.5)]
    )


def test_coverage_shuffle_partitions_scale_with_person_count(edges, frame, most_tasks):
    graph = Graph(edges([(0, -1, 0.5), *((n, 0, 0.01) for n in range(1, 51))]))
    result_df = compute_person_coverage(
        graph, frame([(n,) for n in range(1, 51)], "id bigint"), max_hops=2
    )
    assert most_tasks(result_df, "id") >= 20
    assert_rows_equal(result_df, [(0, 50, 0.5, 0.01), (-1, 50, 0.25, 0.005)])


def test_evidence_chains_are_not_materialized_for_negligible_stakes(
    edges, frame, stored_sizes
):
    rows = [(1, 0, 0.5), *((holder, 0, 0.001) for holder in range(2, 100))]
    rows += [(0, -n, 0.5) for n in range(1, 21)]
    persons_df = frame([(n,) for n in range(1, 100)], "id bigint")
    result_df = find_evidence_chains(Graph(edges(rows)), persons_df, max_hops=2).select(
        "chain", "ratio"
    )
    assert_rows_equal(
        result_df, [("1>0", 0.5), *((f"1>0>{-n}", 0.25) for n in range(1, 21))]
    )
    assert max(stored_sizes) <= len(rows)


def test_audit_shuffle_partitions_scale_with_row_count(frame, most_tasks):
    rows = [("person", "20240301", n % 150, 0, "0.5") for n in range(200)]
    schema = "holder_kind string, dt string, srcid long, dstid long, stock_ratio string"
    result_df = count_defects(
        frame([*rows, ("company", "20240301", None, 1, None)], schema)
    )
    assert most_tasks(result_df, "dt") >= 20
    expected = [("person", 200, 0, 0, 0, 0, 2, 50), ("company", 1, 1, 1, 0, 0, 0, 0)]
    assert_rows_equal(result_df.drop("dt"), expected)


def test_visited_ids_are_tracked_only_for_companies_in_cycles(edges, stored_sizes):
    leaves = range(10, 210)
    rows = [(0, 1, 0.5), (2, 3, 0.5), (3, 2, 0.5), *((1, leaf, 0.5) for leaf in leaves)]
    expected = [*rows, *((0, leaf, 0.25) for leaf in leaves)]
    result_df = compute_cycle_free_stakes(Graph(edges(rows)), max_hops=2)
    assert_rows_equal(result_df, [(a, b, 1, ratio, ratio) for a, b, ratio in expected])
    assert max(stored_sizes) < 3 * len(leaves)
