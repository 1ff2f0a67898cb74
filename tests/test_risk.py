"""Tests for period stakes and default losses. All IDs and figures are synthetic."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from stakelens.days import DAY_MS, period_ms, start_ms
from stakelens.jobs.risk import close_period, run_stress_test
from stakelens.operators.losses import compute_default_losses
from stakelens.operators.periods import compute_period_stakes
from stakelens.sources.register import FolderRegister
from tests.brute_force import enumerate_walks
from tests.compare import assert_rows_equal
from tests.registers import write_register

HOUR_MS = DAY_MS // 24
CHANGES_SCHEMA = (
    "event_ms bigint, change_id bigint, srcid bigint, dstid bigint, ratio double"
)


@pytest.fixture
def changes(frame):
    return lambda rows: frame(rows, CHANGES_SCHEMA).selectExpr("*", "0L AS logged_ms")


@pytest.mark.parametrize(
    ("day", "zone", "starts_at", "hours"),
    [
        ("20240229", "UTC", 0, 24),
        ("20240310", "America/New_York", 5, 23),
        ("20241103", "America/New_York", 4, 25),
        ("20181104", "America/Sao_Paulo", 3, 23),
        ("20111230", "Pacific/Apia", 10, 0),
    ],
)
def test_period_bounds_respect_time_zone(day, zone, starts_at, hours):
    period = period_ms(day, day, zone)
    assert (period.start, len(period)) == (
        start_ms(day) + starts_at * HOUR_MS,
        hours * HOUR_MS,
    )


def test_period_stakes_match_hand_computed_values(edges, changes):
    snapshot_df = edges([(1, 2, 0.5), (2, 3, 0.4), (5, 6, 1.0), (7, 8, 0.0)])
    change_log = [
        (-9, 1, 5, 6, None),
        (25, 3, 2, 3, 0.8),
        (25, 3, 2, 3, 0.8),
        (25, 2, 2, 3, None),
        (50, 4, 1, 2, 0.1),
        (50, 5, 1, 2, None),
        (50, 6, 2, 4, -1.0),
        (100, 7, 2, 3, 0.0),
    ]
    expected = [
        (1, 2, 0.25, 0.0, 0.5),
        (1, 3, 0.15, 0.0, 0.4),
        (2, 3, 0.7, 0.4, 0.8),
        (2, 4, -0.5, -1.0, 0.0),
        (7, 8, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(
        compute_period_stakes(snapshot_df, changes(change_log), range(100)), expected
    )


def test_period_stakes_match_brute_force_over_all_ticks(edges, changes, as_if_large):
    rng = random.Random(5)
    tick_ms = HOUR_MS // 4
    num_ticks = 24
    pairs = sorted({(rng.randrange(9), rng.randrange(9)) for _ in range(18)})
    initial_ratios = dict.fromkeys(pairs[::2], 0.3)
    ratios = [None, None, 0.0, -0.4, 0.1, 0.7, 1.2]
    change_log = [
        (
            rng.randrange(-2, num_ticks + 2) * tick_ms,
            n,
            *rng.choice(pairs),
            rng.choice(ratios),
        )
        for n in range(90)
    ]
    stakes_by_tick = [Counter() for _ in range(num_ticks)]
    for n, stakes in enumerate(stakes_by_tick):
        current_ratios = initial_ratios | {
            (s, d): ratio
            for event_ms, _, s, d, ratio in sorted(change_log)
            if event_ms <= n * tick_ms
        }
        for ids, ratio in enumerate_walks(
            [(*pair, r) for pair, r in current_ratios.items() if r is not None]
        ):
            stakes[ids[0], ids[-1]] += ratio
    series = {
        pair: [stakes[pair] for stakes in stakes_by_tick]
        for pair in set().union(*stakes_by_tick)
    }
    expected = [
        (*pair, sum(s) / num_ticks, min(s), max(s)) for pair, s in series.items()
    ]
    snapshot_df = edges((*pair, ratio) for pair, ratio in initial_ratios.items())
    result_df = compute_period_stakes(
        snapshot_df, changes(change_log), range(num_ticks * tick_ms)
    )
    assert_rows_equal(result_df, [(*row[:2], *map(float, row[2:])) for row in expected])


def test_tiny_ratio_keeps_precision_after_large_ratios(edges, changes):
    change_log = [
        (1, 1, 1, 2, 0.7),
        (HOUR_MS, 2, 1, 2, 0.1),
        (HOUR_MS + 1, 3, 1, 2, 1e-18),
    ]
    (row,) = compute_period_stakes(
        edges([(1, 2, 0.3)]), changes(change_log), range(DAY_MS), 1
    ).collect()
    assert math.isclose(row.min_ratio, 1e-18) and row.max_ratio == 0.7


def test_rejects_empty_period(edges, changes):
    with pytest.raises(ValueError, match="empty"):
        compute_period_stakes(edges([]), changes([]), range(0))


def test_close_period_rerun_overwrites_only_its_partition(spark, warehouse, tmp_path):
    day = "20240102"
    snapshot = [(1, 2, "0.6", "20240101")]
    delete_event = (1, "person", 1, 2, None, True, start_ms(day) + 4 * HOUR_MS, 0)
    early_register, late_register = (
        FolderRegister(
            spark,
            write_register(
                tmp_path / name, person_edges=snapshot, edge_changes=change_log
            ),
        )
        for name, change_log in (("early", []), ("late", [delete_event]))
    )
    for register, zone in (
        (early_register, "UTC"),
        (early_register, "Asia/Shanghai"),
        (late_register, "Asia/Shanghai"),
    ):
        table = close_period(register, warehouse, day, day, zone, degree=1)
    restated_row = (1, 2, 0.3, 0.0, 0.6)
    expected = [
        (1, 2, 0.6, 0.6, 0.6, day, day, "UTC"),
        (*restated_row, day, day, "Asia/Shanghai"),
    ]
    assert_rows_equal(warehouse.read(table), expected)
    assert_rows_equal(
        warehouse.read_partition(table, day, day, "Asia/Shanghai"), [restated_row]
    )


@pytest.fixture
def losses(edges, frame):
    def compute_losses(holdings, capitals, defaulters, **options):
        companies_df = frame(capitals.items(), "company_id bigint, capital double")
        defaulters_df = frame([(defaulter,) for defaulter in defaulters], "id bigint")
        return compute_default_losses(
            edges(holdings), companies_df, defaulters_df, **options
        )

    return compute_losses


def test_losses_match_hand_computed_values(losses):
    holdings = [
        (1, 1, 0.5),
        (2, 1, 0.5),
        (3, 2, 1.5),
        (3, 1, 0.1),
        (4, 1, -0.2),
        (4, 9, 1.0),
    ]
    holdings += [(5, 1, 0.2), (6, 5, 1.0), (7, 1, 0.07), (8, 7, 0.5), (10, 3, 0.5)]
    capitals = {
        1: 100.0,
        2: 30.0,
        3: 40.0,
        5: math.nan,
        7: 1000.0,
        8: -1.0,
        9: math.inf,
    }
    expected = [
        (2, 50.0, 50.0, True),
        (3, 10.0, 40.0, True),
        (5, 20.0, 20.0, False),
        (7, 7.0, 7.0, False),
        (8, 500.0, 500.0, False),
        (10, 0.0, 20.0, False),
    ]
    assert_rows_equal(losses(holdings, capitals, [1, 1, 7, 9, 99, None]), expected)


@pytest.mark.parametrize("depth", [1, 5, 7])
def test_losses_propagate_one_hop_per_iteration(losses, depth):
    chain = [(holder, company, 1.0) for company, holder in pairwise(range(10))]
    expected = [(n, 8.0 if n == 1 else 0.0, 8.0, True) for n in range(1, depth + 1)]
    assert_rows_equal(
        losses(chain, dict.fromkeys(range(10), 8.0), [0], max_hops=depth), expected
    )


def test_stress_test_rerun_overwrites_only_its_day_partition(
    spark, warehouse, tmp_path
):
    first_day, second_day = days = ("20240101", "20240102")
    tables = {
        "person_edges": [(1, 2, "0.5", day) for day in days],
        "companies": [(2, None, None, None, None, 10.0)],
    }
    debt_register, fraud_register = (
        FolderRegister(
            spark, write_register(tmp_path / name, watchlist=[(2, name)], **tables)
        )
        for name in ("debt_default", "fraud")
    )
    for register, day in (
        (debt_register, first_day),
        (debt_register, second_day),
        (fraud_register, second_day),
    ):
        table = run_stress_test(register, warehouse, day, degree=1)
    assert_rows_equal(warehouse.read(table), [(1, 5.0, 5.0, False, first_day)])
