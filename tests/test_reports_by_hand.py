"""Check reports on small registers against hand-computed results.

The cases cover each report's boundary conditions: ties, nulls, zero ratios and values exactly at
a threshold. All ids, names and malformed ratios are synthetic.
"""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from stakelens.days import DAY_MS, start_ms
from stakelens.plans import get_reports
from tests.compare import assert_rows_equal
from tests.registers import DAYS, write_register

BEFORE, DAY, AFTER = DAYS[2:]
NOON_MS = start_ms(DAY) + DAY_MS // 2


def make_edge_rows(*edges, on=(DAY,)):
    raw_edges = [(s, d, None if ratio is None else str(ratio)) for s, d, ratio in edges]
    return [(*edge, day) for edge in raw_edges for day in on]


def company(company_id, capital=None, industry=None, province=None):
    return company_id, None, industry, province, None, capital


def make_filing_row(filing_id, holder, *branches):
    branch_structs = [
        {
            "child": child,
            "stakes": [{"company": c, "ratio": ratio} for c, ratio in stakes],
        }
        for child, stakes in branches
    ]
    return filing_id, holder, branch_structs


def make_change_row(change_id, company_id, ratio, event=NOON_MS, logged=NOON_MS):
    return change_id, "person", 1, company_id, ratio, ratio is None, event, logged


# Maps each report name to (input register tables, expected rows).
CASES = {
    "edge_audit": (
        {
            "person_edges": make_edge_rows(
                (1, 2, 1),
                (1, 2, "NaN"),
                (1, 2, None),
                (3, 3, -0.1),
                (None, 2, ""),
                (None, 2, 1.5),
            ),
            "company_edges": make_edge_rows((1, 2, 0)),
        },
        [(DAY, "person", 6, 2, 1, 2, 2, 1, 2), (DAY, "company", 1, 0, 0, 0, 0, 0, 0)],
    ),
    "cap_table_check": (
        {
            "person_edges": make_edge_rows(
                (1, 5, 0.501), (2, 5, 0.5), (1, 6, 0.999), (1, 7, 0.998)
            ),
            "company_edges": make_edge_rows((7, 7, None), (1, 8, 1.002)),
        },
        [
            (DAY, 5, 2, 1.001, 0.501, 0.501001, "complete"),
            (DAY, 6, 1, 0.999, 0.999, 0.998001, "complete"),
            (DAY, 7, 2, 0.998, 0.998, 0.996004, "under"),
            (DAY, 8, 1, 1.002, 1.002, 1.004004, "over"),
        ],
    ),
    "edges_collapsed": (
        {
            "person_edges": make_edge_rows(
                (1, 2, "9E-2"), (1, 2, 0.1), (1, 2, 0.1), (2, 1, None)
            ),
            "company_edges": make_edge_rows((1, 2, "50%"), (2, 1, -0.5)),
        },
        [(DAY, 1, 2, 3, 0.1, 0.29, False), (DAY, 2, 1, 2, 0.0, -0.5, True)],
    ),
    "portfolio_by_industry": (
        {
            "company_edges": make_edge_rows(
                (1, 2, 0.5), (2, 3, 0.5), (2, 4, None), (1, 5, 1), (6, 6, 1)
            ),
            "companies": [
                company(2, 100.0, "ore"),
                company(3, 40.0, "ore"),
                company(5, math.inf),
            ],
        },
        [
            (1, "ore", 2, 60.0),
            (1, "unknown", 2, 0.0),
            (2, "ore", 1, 20.0),
            (2, "unknown", 1, 0.0),
        ],
    ),
    "province_capital_flows": (
        {
            "company_edges": make_edge_rows(
                (1, 2, 0.5), (2, 3, 0.5), (1, 3, 0.1), (1, 4, 0), (4, 4, 0.5)
            ),
            "companies": [
                company(1, province="A"),
                company(2, 7.0),
                company(3, 100.0, province="B"),
                company(4, 50.0, province="A"),
            ],
        },
        [("A", "B", 1, 10.0, 35.0), ("A", "A", 1, 0.0, 0.0)],
    ),
    "top_ultimate_owners": (
        {
            "person_edges": make_edge_rows(
                (1, 9, 0.3),
                (2, 9, 0.1),
                (2, 8, 1),
                (8, 9, 0.2),
                (3, 9, 0.4),
                (4, 9, 0.3),
            ),
            "company_edges": make_edge_rows((3, 3, 0), (5, 7, None)),
        },
        [(9, 1, 3, 0.4), (9, 2, 1, 0.3), (9, 3, 2, 0.3), (8, 1, 2, 1.0)],
    ),
    "owners_by_last_hop": (
        {"person_edges": make_edge_rows((1, 2, 0.5), (2, 3, 0.4), (1, 3, None))},
        [(2, 1, 1, 0.5), (3, 2, 2, 0.4), (3, 2, 1, 0.2), (3, 1, 1, 0.0)],
    ),
    "look_through_coverage": (
        {
            "person_edges": make_edge_rows(
                (1, 5, 0.8), (2, 5, 0.4), (3, 5, None), (4, 7, "?")
            ),
            "company_edges": make_edge_rows((5, 6, 0.5), (4, 7, 1)),
        },
        [(5, 3, 1.2, 0.8), (6, 3, 0.6, 0.4), (7, 0, 0.0, None)],
    ),
    "conduit_companies": (
        {
            "person_edges": make_edge_rows((1, 5, 0.5), (2, 5, 0), (3, 8, 1)),
            "company_edges": make_edge_rows((5, 6, 0.5), (6, 7, 0.5), (8, 8, 0.5)),
        },
        # Company 8 appears as an intermediate node 1, 2, 3 and 4 times in successive walks.
        [(5, 2, 2, 0.375), (6, 2, 1, 0.125), (8, 1, 1, 1 / 2 + 2 / 4 + 3 / 8 + 4 / 16)],
    ),
    "owner_evidence_chains": (
        {
            "person_edges": make_edge_rows(
                (1, 9, 0.1), (1, 5, 0.2), (1, 6, None), (2, 9, 0.249)
            ),
            "company_edges": make_edge_rows((5, 9, 0.75), (6, 9, 1)),
        },
        [(1, 9, "1>9", 1, 0.1), (1, 9, "1>5>9", 2, 0.15), (1, 9, "1>6>9", 2, 0.0)],
    ),
    "group_consolidation": (
        {
            "company_edges": make_edge_rows(
                (1, 3, 0.6),
                (2, 3, 0.6),
                (3, 4, 0.75),
                (3, 5, 0.5),
                (4, 6, 1),
                (7, 8, 1),
                (8, 7, 1),
            ),
            "companies": [
                company(1, 1e6),
                company(3, 100.0),
                company(4, 40.0),
                company(5, 9.0),
            ],
        },
        [(1, 3, 3, 140.0, 78.0)],
    ),
    "influence_rank": (
        {
            "person_edges": make_edge_rows(
                (1, 3, 0.3), (2, 3, 0.1), (3, 4, 0.01), (5, 4, None), (6, 4, -1)
            )
        },
        [
            (1, 0.15 + 0.85 * 0.75 * 0.2775),
            (2, 0.15 + 0.85 * 0.25 * 0.2775),
            (3, 0.2775),
            *((leaf, 0.15) for leaf in (4, 5, 6)),
        ],
    ),
    "filings_flattened": (
        {
            "stake_filings": [
                make_filing_row(
                    1, 7, (2, [(3, 0.25), (3, 0.25), (4, math.nan)]), (None, [(3, 0.5)])
                ),
                make_filing_row(2, None, (2, [(None, 0.5)])),
                *[make_filing_row(3, 7, (2, [(5, 0.5)]))] * 2,
                (4, 7, None),
            ]
        },
        [(1, 7, {3: 1.0, 4: 0.0}), (2, None, {}), (3, 7, {5: 0.5}), (4, 7, {})],
    ),
    "holdings_one_step": (
        {
            "person_edges": make_edge_rows((1, 2, 0.5), (2, 9, 1)),
            "stake_filings": [
                make_filing_row(1, 2, (3, [(3, 0.4), (2, 0.1), (4, None)]))
            ]
            * 2,
        },
        [(1, 2, 2, 0.55), (1, 2, 3, 0.2), (1, 2, 4, 0.0), (2, 9, 9, 1.0)],
    ),
    "declared_vs_computed": (
        {
            "person_edges": make_edge_rows(
                (1, 5, 0.35), (1, 6, 0.35), (2, 5, 0.1), (3, 5, 0.5)
            ),
            "stake_filings": [
                make_filing_row(1, 1, (5, [(5, 0.4), (6, 0.41), (7, 0.06)])),
                make_filing_row(2, 2),
            ],
        },
        [(1, 6, 0.41, 0.35), (1, 7, 0.06, None), (2, 5, None, 0.1)],
    ),
    "stake_lookup": (
        {
            "person_edges": make_edge_rows((1, 2, 0.5), (2, 3, None), (2, 4, 0.5)),
            "pair_checks": [
                (1, 1, 4, start_ms(AFTER)),
                (2, 1, 4, start_ms(AFTER) - 1),
                (3, 1, 3, start_ms(AFTER)),
                (4, 1, 1, start_ms(AFTER)),
                (5, None, 2, start_ms(AFTER)),
                (6, 1, 2, None),
            ],
        },
        [
            (1, DAY, True, 0.25),
            (2, BEFORE, False, None),
            (3, DAY, True, 0.0),
            (4, DAY, False, None),
            (5, DAY, False, None),
            (6, None, False, None),
        ],
    ),
    "related_party_check": (
        {
            "person_edges": make_edge_rows(
                (1, 5, 0.5),
                (5, 6, 0.5),
                (1, 7, 0.25),
                (2, 6, 0.3),
                (2, 7, 0.3),
                (3, 7, 0.249),
            ),
            "pair_checks": [
                (n, *pair, None)
                for n, pair in enumerate(
                    [(1, 6), (6, 5), (6, 7), (3, 7), (9, 9), (None, None)]
                )
            ],
        },
        [
            (0, "left_owns", None),
            (1, "right_owns", None),
            (2, "common_owner", 1),
            (3, "none", None),
            (4, "same", None),
            (5, "invalid", None),
        ],
    ),
    "watchlist_exposure": (
        {
            "person_edges": make_edge_rows(
                (1, 2, 0.5), (2, 3, 0.5), (3, 4, None), (5, 5, 1)
            ),
            "watchlist": [
                (1, "fraud"),
                (1, "fraud"),
                (2, "fraud"),
                (5, "Fraud"),
                (3, None),
            ],
        },
        [("fraud", 2, 1, 0.5, 1), ("fraud", 3, 2, 0.5, 1), ("fraud", 4, 2, 0.0, 2)],
    ),
    "stake_daily_moves": (
        {
            "person_edges": make_edge_rows(
                (1, 2, 0.1), (2, 3, 0.2), (4, 5, 0.5), (6, 7, 0.5), on=[BEFORE]
            )
            + make_edge_rows((1, 2, "0.10"), (2, 3, 0.3), (4, 5, 0.509), (8, 9, None))
        },
        [(1, 3, 0.02, 0.03, True), (2, 3, 0.2, 0.3, False), (6, 7, 0.5, None, False)],
    ),
    "beneficial_owner_changes": (
        {
            "person_edges": make_edge_rows((1, 5, 0.5), on=DAYS)
            + make_edge_rows((2, 7, 1), on=DAYS[:4]),
            "company_edges": make_edge_rows((5, 6, 0.5))
            + make_edge_rows((5, 6, 0.49), (2, 7, 1), on=[AFTER]),
        },
        [
            (DAY, 6, 1, "gained", 0.25),
            (AFTER, 6, 1, "lost", 0.25),
            (AFTER, 7, 2, "lost", 1.0),
        ],
    ),
    "snapshot_feed_reconcile": (
        {
            "person_edges": make_edge_rows(
                (1, 2, 0.5), (1, 3, 0.5), (1, 4, 0.5), (1, 6, None)
            ),
            "edge_changes": [
                make_change_row(1, 2, "5E-1"),
                make_change_row(2, 2, None, logged=start_ms(AFTER)),
                make_change_row(3, 3, "0.5"),
                *[make_change_row(4, 3, None)] * 2,
                make_change_row(5, 4, "0.6"),
                make_change_row(6, 4, "0.5", event=NOON_MS - 1),
                make_change_row(7, 5, "0"),
                make_change_row(8, 6, "0"),
            ],
        },
        [
            (1, 3, "not_deleted", 0.5, None, 4),
            (1, 4, "ratio_differs", 0.5, 0.6, 5),
            (1, 5, "missing", None, 0.0, 7),
        ],
    ),
    "holdings_beyond_depth": (
        {
            "company_edges": make_edge_rows(
                *((n, n + 1, None) for n in range(8)), (0, 2, 1), (3, 2, 1)
            )
        },
        [(0, 7, 6), (0, 8, 7), (1, 7, 6), (1, 8, 7), (2, 8, 6)],
    ),
    "edge_daily_diff": (
        {
            "person_edges": make_edge_rows(
                (1, 2, 0.5), (1, 3, None), (1, 4, 1), (1, 5, 0.1), on=DAYS[:4]
            )
            + make_edge_rows(
                (1, 2, "0.500"),
                (1, 3, 0),
                (1, 4, "?"),
                (1, 5, 0.2),
                (1, 6, None),
                on=[AFTER],
            )
        },
        [
            (AFTER, 1, 4, "removed", 1.0, None),
            (AFTER, 1, 5, "changed", 0.1, 0.2),
            (AFTER, 1, 6, "added", None, 0.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since such small jobs leave most cores idle."""
    selected_tests = [
        test for test in request.session.items if "answers" in test.fixturenames
    ]
    folders = {
        name: write_register(tmp_path_factory.mktemp(name), **CASES[name][0])
        for name in (test.callspec.params["name"] for test in selected_tests)
    }

    def run_report(name):
        return get_reports()[name](spark, folders[name]).collect()

    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_report, name) for name in folders}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_result(answers, name):
    assert_rows_equal(answers[name].result(), CASES[name][1])
