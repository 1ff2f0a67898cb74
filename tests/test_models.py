"""Tests for model quality on held-out rows and for leakage from those rows into training."""

import statistics
from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from stakelens.days import DAY_MS, start_ms
from stakelens.models.anomalies import build_company_profiles
from stakelens.models.missing_ratios import estimate_ratios
from stakelens.models.shells import score_shells
from stakelens.operators.changes import parse_valid_changes
from stakelens.plans import estimates
from stakelens.plans.inputs import (
    REPORT_DAY,
    load_decoded_edges,
    load_graph_and_persons,
    table,
)
from stakelens.sources.register import COLUMNS, FolderRegister
from tests.brute_force import fetch_rows
from tests.compare import assert_rows_equal, to_tuples
from tests.registers import DAYS, make_edge_case_tables, write_register

DISCLOSURE_SQL = f"""
SELECT srcid, dstid, max(ratio), count(stock_ratio) > 0 FROM kept WHERE dt = '{REPORT_DAY}'
GROUP BY ALL"""


def test_ratio_estimates_outperform_median_baseline(spark, data_root):
    folder = str(data_root / "sf0.01")
    disclosed = {
        (s, d): ratio
        for s, d, ratio, is_disclosed in fetch_rows(folder, DISCLOSURE_SQL)
        if is_disclosed
    }
    median = statistics.median(
        ratio for (srcid, _), ratio in disclosed.items() if srcid % 10
    )
    scored = estimate_ratios(FolderRegister(spark, folder).raw_edges(REPORT_DAY))
    held_out = scored.rows.where("held_out").collect()
    eval_pairs = [(disclosed[row[:2]], row.predicted) for row in held_out]
    eval_pairs = [
        (actual, predicted) for actual, predicted in eval_pairs if 0 <= actual <= 1
    ]
    model_mae = statistics.mean(
        abs(actual - predicted) for actual, predicted in eval_pairs
    )
    baseline_mae = statistics.mean(abs(actual - median) for actual, _ in eval_pairs)
    assert len(eval_pairs) >= 100 and model_mae < 0.5 * baseline_mae
    assert scored.report["held_out_error"] == pytest.approx(model_mae)
    assert scored.report["baseline_error"] == pytest.approx(baseline_mae, rel=0.01)


def test_held_out_ratios_do_not_leak_into_estimates(spark, odd_folder, tmp_path):
    rows = estimates.missing_ratio_model(spark, odd_folder).collect()
    pairs = fetch_rows(odd_folder, DISCLOSURE_SQL)
    expected = [
        (s, d, is_disclosed)
        for s, d, _, is_disclosed in pairs
        if not is_disclosed or s % 10 == 0
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(0 <= row.predicted <= 1 for row in rows)

    tables = make_edge_case_tables(seed=1)
    for name in ("person_edges", "company_edges"):
        tables[name] = [
            (
                s,
                d,
                (
                    "0.77"
                    if s and s % 10 == 0 and ratio in ("0.1", "0.9", "0.3")
                    else ratio
                ),
                dt,
            )
            for s, d, ratio, dt in tables[name]
        ]
    assert_rows_equal(
        estimates.missing_ratio_model(spark, write_register(tmp_path, **tables)), rows
    )


def test_shell_scores_meet_held_out_auc_threshold(spark, data_root):
    folder = str(data_root / "sf0.1")
    companies_df, reviews_df = (
        table(spark, folder, name) for name in ("companies", "company_reviews")
    )
    graph, persons_df = load_graph_and_persons(spark, folder, REPORT_DAY)
    scored = score_shells(graph, persons_df, companies_df, reviews_df, REPORT_DAY)
    held_out = scored.rows.where("held_out AND label IS NOT NULL").collect()
    negatives = sorted(row.score for row in held_out if not row.label)
    positives = [row.score for row in held_out if row.label]
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    auc = u_statistic / (len(positives) * len(negatives))
    assert len(positives) >= 100 and auc >= 0.75
    assert scored.report["held_out_auc"] == pytest.approx(auc, abs=0.005)


def test_held_out_labels_do_not_leak_into_scores(spark, odd_folder, tmp_path):
    rows = estimates.shell_company_model(spark, odd_folder).collect()
    labels_sql = """
        SELECT company_id, arg_max(is_shell, review_id), company_id % 5 = 0
        FROM companies LEFT JOIN company_reviews USING (company_id) GROUP BY company_id"""
    assert_rows_equal([row[:3] for row in rows], fetch_rows(odd_folder, labels_sql))
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and len({row.score for row in rows}) > 1
    )

    tables = make_edge_case_tables(seed=1)
    tables["company_reviews"] += [(1000 + n, 5 * n, True) for n in range(100)]
    rescored_df = estimates.shell_company_model(
        spark, write_register(tmp_path, **tables)
    )
    assert_rows_equal(
        rescored_df.select("company_id", "score"),
        [(row.company_id, row.score) for row in rows],
    )


def test_models_fall_back_when_training_data_is_insufficient(spark, tmp_path):
    folder = write_register(
        tmp_path,
        person_edges=[(1, 2, None, REPORT_DAY), (10, 2, "0.9", REPORT_DAY)],
        companies=[(2, None, None, None, None, None)],
        company_reviews=[(1, 2, False)],
    )
    equal_shares = [(1, 2, False, 0.5), (10, 2, True, 0.5)]
    assert_rows_equal(estimates.missing_ratio_model(spark, folder), equal_shares)
    assert_rows_equal(
        estimates.shell_company_model(spark, folder), [(2, False, False, 1 / 3)]
    )


def test_injected_anomaly_ranks_in_top_three(spark, data_root, tmp_path):
    tables = {
        n: to_tuples(pq.read_table(data_root / "sf0.001" / f"{n}.parquet"))
        for n in COLUMNS
    }
    # Inject a synthetic company whose stakes total 180% and whose holders change daily.
    anomaly_id = -1
    for i, day in enumerate(DAYS * 2):
        holder, event_ms = -10 - i, start_ms(DAYS[0]) + i
        tables["person_edges"].append((holder, anomaly_id, "0.9", day))
        change = (
            -i,
            "person",
            holder,
            anomaly_id,
            "0.9",
            False,
            event_ms,
            start_ms(DAYS[-1]),
        )
        tables["edge_changes"].append(change)
    rows = estimates.ownership_anomalies(
        spark, write_register(tmp_path, **tables)
    ).collect()
    (anomaly,) = (row for row in rows if row.company == anomaly_id)
    assert anomaly.rank <= 3
    assert {"held_total", "ratio_moved", "edges_changed"} & set(anomaly.reasons)


def test_profiles_count_historical_and_late_arriving_changes(spark, tmp_path):
    last_day_ms = start_ms(DAYS[-1])
    historical_ms = start_ms("20200101")
    folder = write_register(
        tmp_path,
        person_edges=[(1, company, "0.5", DAYS[-1]) for company in (2, 3)],
        edge_changes=[
            (1, "person", 1, 2, "0.5", False, historical_ms, historical_ms),
            (2, "person", 1, 3, "0.5", False, last_day_ms, last_day_ms + 4 * DAY_MS),
        ],
    )
    changes_df = parse_valid_changes(table(spark, folder, "edge_changes"))
    companies_df = table(spark, folder, "companies")
    profiles_df = build_company_profiles(
        load_decoded_edges(spark, folder), companies_df, changes_df, DAYS
    )
    counts_df = profiles_df.select("company_id", "logged_changes", "late_changes")
    assert_rows_equal(counts_df, [(2, 1, 0), (3, 1, 1)])


def test_anomalies_are_ranked_by_descending_score(spark, odd_folder, as_if_large):
    rows = estimates.ownership_anomalies(spark, odd_folder).collect()
    registered_ids = {
        company
        for (company,) in fetch_rows(odd_folder, "SELECT company_id FROM companies")
    }
    assert len({row.company for row in rows}) == len(rows)
    assert registered_ids <= {row.company for row in rows}
    assert all(
        row.rank == 1 + sum(other.score > row.score for other in rows) for row in rows
    )
