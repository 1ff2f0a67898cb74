"""Tests for batch job outputs, failure handling and idempotency."""

import json

import pytest

from stakelens.days import DAY_MS, day_range, start_ms
from stakelens.jobs import disclosure, holdings, intake, scoring, upkeep
from stakelens.sources.register import CatalogRegister, FolderRegister
from stakelens.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal
from tests.registers import write_register

ONE = "20240101"
TWO = "20240102"
THREE = "20240103"


@pytest.fixture
def register(spark, tmp_path_factory):
    """Return a factory that builds a register from tables passed as keyword arguments."""
    return lambda **tables: FolderRegister(
        spark, write_register(tmp_path_factory.mktemp("register"), **tables)
    )


def list_partition_files(warehouse, table, day):
    return sorted(warehouse.read_partition(table, day).inputFiles())


def test_daily_job_overwrites_only_its_own_table(register, warehouse):
    source = register(person_edges=[(1, 2, "0.5", ONE), (1, 3, "0.5", TWO)])
    tables = [holdings.run_daily(source, warehouse, day) for day in (ONE, TWO)]
    holdings.run_daily(register(company_edges=[(4, 5, None, TWO)]), warehouse, TWO)
    assert tables[0].name.endswith(ONE)
    assert_rows_equal(warehouse.read(tables[0]), [(1, {2: {2: 0.5}}), (2, {})])
    assert_rows_equal(warehouse.read(tables[1]), [(4, {5: {5: 0.0}}), (5, {})])


def test_unparseable_ratio_fails_daily_job_and_preserves_table(register, warehouse):
    table = holdings.run_daily(
        register(person_edges=[(1, 2, "0.5", ONE)]), warehouse, ONE
    )
    with pytest.raises(Exception, match="unreadable stock_ratio '50%'"):
        holdings.run_daily(register(person_edges=[(1, 2, "50%", ONE)]), warehouse, ONE)
    assert warehouse.read(table).count() == 2


@pytest.mark.parametrize(("dt", "degree"), [("20240230", 3), ("x' OR '1", 3), (ONE, 0)])
@pytest.mark.parametrize(
    "job", [holdings.run_daily, holdings.publish_day, holdings.refresh_day]
)
def test_invalid_parameters_are_rejected_before_writing(
    spark, register, warehouse, job, dt, degree
):
    with pytest.raises(ValueError):
        job(register(), warehouse, dt, degree)
    assert not [
        t for t in spark.catalog.listTables(warehouse.database) if not t.isTemporary
    ]


def test_refresh_requires_previous_partition_and_is_idempotent(register, warehouse):
    source = register(
        person_edges=[(1, 2, "0.5", ONE), (1, 2, "0.5", TWO)],
        company_edges=[(2, 3, "0.5", ONE), (2, 4, "1", TWO)],
    )
    with pytest.raises(LookupError, match=ONE):
        holdings.refresh_day(source, warehouse, TWO)
    table = holdings.publish_day(source, warehouse, ONE)
    original_files = list_partition_files(warehouse, table, ONE)
    for _ in range(2):
        holdings.refresh_day(source, warehouse, TWO)
    expected = [(1, 2, 2, 0.5), (1, 2, 4, 0.5), (2, 4, 4, 1.0)]
    assert_rows_equal(warehouse.read_partition(table, TWO), expected)
    assert list_partition_files(warehouse, table, ONE) == original_files


def test_verification_detects_stale_results_after_snapshot_reload(register, warehouse):
    person_edges = [(1, 2, "0.5", ONE), (7, 8, "1", ONE)]
    original = register(person_edges=person_edges, company_edges=[(2, 3, "0.5", ONE)])
    reloaded = register(person_edges=person_edges, company_edges=[(2, 4, "0.5", ONE)])
    holdings.publish_day(original, warehouse, ONE)
    holdings.verify_day(original, warehouse, ONE)
    with pytest.raises(holdings.StaleResultError, match="2 holder.*such as 1"):
        holdings.verify_day(reloaded, warehouse, ONE)


def test_backfill_skips_completed_days_and_reprocesses_partial_writes(
    register, warehouse, frame
):
    source = register(person_edges=[(1, 2, "0.5", ONE), (2, 3, "0.25", THREE)])
    totals = holdings.totals_table(5)
    assert holdings.backfill(source, warehouse, ONE, THREE, max_days=1) == [ONE]
    original_files = list_partition_files(warehouse, totals, ONE)
    partial_df = frame([(9, 9, 9.0)], "id bigint, company bigint, ratio double")
    for day in (TWO, THREE):
        warehouse.overwrite_partition(totals, partial_df, day)
    assert holdings.backfill(source, warehouse, ONE, THREE, days_per_pass=1) == [
        TWO,
        THREE,
    ]
    assert holdings.backfill(source, warehouse, ONE, THREE) == []
    assert_rows_equal(warehouse.read(totals), [(1, 2, 0.5, ONE), (2, 3, 0.25, THREE)])
    assert list_partition_files(warehouse, totals, ONE) == original_files


def test_failed_backfill_preserves_completed_partitions(
    register, warehouse, monkeypatch
):
    days = day_range(ONE, "20240105")
    source = register(person_edges=[(1, 2, "0.5", day) for day in days])
    original_overwrite = Warehouse.overwrite_partition

    def fail_on_third_day(self, table, rows, day):
        if day == THREE:
            raise OSError("machine lost")
        original_overwrite(self, table, rows, day)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Warehouse, "overwrite_partition", fail_on_third_day)
        holdings.backfill(source, warehouse, days[0], days[-1])
    assert holdings.backfill(source, warehouse, days[0], days[-1]) == days[2:]
    assert_rows_equal(
        warehouse.read(holdings.totals_table(5)), [(1, 2, 0.5, day) for day in days]
    )


def test_validation_accepts_or_quarantines_rows_and_overwrites_on_rerun(
    register, warehouse
):
    intake.validate(
        register(person_edges=[(7, 8, "1", TWO), (7, 8, "n/a", TWO)]), warehouse
    )
    rows = [(1, 2, None, ONE), (1, 1, "-2", ONE), (None, 2, "?", ONE), (1, 2, "", ONE)]
    intake.validate(register(company_edges=rows), warehouse)
    accepted = [("company", 1, 2, 0.0, ONE), ("company", 1, 1, -2.0, ONE)]
    quarantined = [
        ("company", ONE, None, 2, "?", "null_id"),
        ("company", ONE, 1, 2, "", "unreadable_ratio"),
    ]
    assert_rows_equal(warehouse.read(intake.ACCEPTED_EDGES), accepted)
    assert_rows_equal(warehouse.read(intake.QUARANTINE), quarantined)


def test_reloading_a_day_overwrites_its_partition(spark, warehouse, tmp_path):
    def write_csv_export(folder, day, lines):
        for table_name in ("person_edges", "company_edges"):
            path = tmp_path / folder / table_name / f"dt={day}" / "edges.csv"
            path.parent.mkdir(parents=True)
            path.write_text(f"srcid,dstid,stock_ratio\n{lines}")

    for day in (ONE, TWO, THREE):
        write_csv_export("first", day, "1,2,0.50\n")
    write_csv_export("second", TWO, "3,4,\n")
    write_csv_export("second", THREE, "")
    intake.load_exports(warehouse, f"{tmp_path}/first")
    intake.load_exports(warehouse, f"{tmp_path}/second")
    with pytest.raises(LookupError, match=ONE):
        intake.load_exports(warehouse, f"{tmp_path}/second", only=[ONE])
    loaded_df = CatalogRegister(spark, warehouse.database).table("company_edges")
    assert_rows_equal(loaded_df, [(1, 2, "0.50", ONE), (3, 4, None, TWO)])


def test_roll_forward_is_idempotent(register, warehouse):
    noon_ms = start_ms(TWO) + DAY_MS // 2
    source = register(
        person_edges=[(1, 2, "0.5", ONE), (1, 3, "0.5", ONE), (1, 4, "0.5", ONE)],
        edge_changes=[
            (1, "person", 1, 2, None, True, noon_ms, noon_ms),
            (2, "person", 1, 3, "0.5", False, noon_ms, noon_ms),
            (3, "person", 1, 5, "1", False, noon_ms, noon_ms),
            (4, "person", 1, 4, None, True, noon_ms, noon_ms + DAY_MS),
        ],
    )
    upkeep.store_snapshots(source, warehouse, ONE, ONE)
    original_files = list_partition_files(warehouse, upkeep.DAILY_EDGES, ONE)
    for _ in range(2):
        upkeep.roll_forward(source, warehouse, TWO)
    expected = [(1, 3, 0.5, "updated"), (1, 4, 0.5, "kept"), (1, 5, 1.0, "inserted")]
    assert_rows_equal(warehouse.read_partition(upkeep.DAILY_EDGES, TWO), expected)
    assert list_partition_files(warehouse, upkeep.DAILY_EDGES, ONE) == original_files


def test_restatement_rewrites_only_corrected_partitions_and_keeps_audit_log(
    register, warehouse
):
    late_arrival_ms = start_ms(THREE) + 5 * DAY_MS
    source = register(
        person_edges=[(1, 2, "0.5", day) for day in (ONE, TWO, THREE)]
        + [(8, 9, "1", THREE)],
        edge_changes=[
            (1, "person", 1, 2, None, True, start_ms(TWO), late_arrival_ms),
            (2, "person", 1, 2, "0.75", False, start_ms(THREE), late_arrival_ms),
        ],
    )
    with pytest.raises(LookupError):
        upkeep.restate(source, warehouse, ONE, THREE)
    upkeep.store_snapshots(source, warehouse, ONE, THREE)
    original_files = list_partition_files(warehouse, upkeep.DAILY_EDGES, ONE)
    assert upkeep.restate(source, warehouse, ONE, THREE) == [TWO, THREE]
    assert upkeep.restate(source, warehouse, ONE, THREE) == []
    # Simulate the first run failing before it rewrote the last partition.
    upkeep.store_snapshots(source, warehouse, THREE, THREE)
    assert upkeep.restate(source, warehouse, ONE, THREE) == [THREE]
    assert_rows_equal(
        warehouse.read(upkeep.DAILY_EDGES).drop("origin"),
        [(1, 2, 0.5, ONE), (1, 2, 0.75, THREE), (8, 9, 1.0, THREE)],
    )
    assert_rows_equal(
        warehouse.read(upkeep.CORRECTIONS),
        [(1, 2, 0.5, None, 1, TWO), (1, 2, 0.5, 0.75, 2, THREE)],
    )
    assert list_partition_files(warehouse, upkeep.DAILY_EDGES, ONE) == original_files


def test_history_closes_validity_interval_at_missing_snapshot(register, warehouse):
    source = register(person_edges=[(1, 2, "0.5", ONE), (1, 2, "0.50", THREE)])
    for _ in range(2):
        upkeep.build_history(source, warehouse, ONE, THREE)
    expected = [(1, 2, ONE, ONE, 0.5, False), (1, 2, THREE, THREE, 0.5, True)]
    assert_rows_equal(warehouse.read(upkeep.EDGE_HISTORY), expected)


def test_beneficial_owners_are_overwritten_per_partition(register, warehouse):
    original = register(person_edges=[(1, 2, "0.25", ONE), (1, 2, "0.25", TWO)])
    for source, day in ((original, ONE), (original, TWO), (register(), TWO)):
        disclosure.publish_beneficial_owners(source, warehouse, day)
    assert_rows_equal(
        warehouse.read(disclosure.BENEFICIAL_OWNERS), [(2, 1, None, 0.25, False, ONE)]
    )


def test_chart_export_writes_one_document_per_company(spark, register, tmp_path):
    holders = range(100, 20_100)
    skewed_edges = [(person, 1, "0.1", ONE) for person in holders]
    source = register(
        person_edges=[*skewed_edges, (7, 2, "0.05", ONE), (8, 2, "0.04", ONE)]
    )
    disclosure.export_charts(source, Warehouse(spark, "charts", tmp_path), ONE)
    path = tmp_path / disclosure.CHARTS.name / f"dt={ONE}"
    lines = [
        line for file in path.glob("*.json") for line in file.read_text().splitlines()
    ]
    large_doc, small_doc = sorted(
        map(json.loads, lines), key=lambda doc: doc["company"]
    )
    assert small_doc == {
        "company": 2,
        "edges": [{"tier": 1, "srcid": 7, "dstid": 2, "ratio": 0.05}],
    }
    assert [edge["srcid"] for edge in large_doc["edges"]] == list(holders)


def test_scores_are_published_with_quality_metrics(register, warehouse):
    source = register(
        person_edges=[(1, 2, None, TWO), (10, 2, "0.9", TWO)],
        companies=[(2, None, None, None, None, None)],
        company_reviews=[(1, 2, False)],
    )
    scoring.publish_ratio_estimates(source, warehouse, TWO)
    scoring.publish_shell_scores(source, warehouse, TWO)
    scoring.publish_anomalies(source, warehouse, ONE, TWO)
    expected_estimates = [(1, 2, False, 0.5, TWO), (10, 2, True, 0.5, TWO)]
    assert_rows_equal(warehouse.read(scoring.RATIO_ESTIMATES), expected_estimates)
    assert_rows_equal(
        warehouse.read(scoring.SHELL_SCORES), [(2, False, False, 1 / 3, TWO)]
    )
    assert_rows_equal(warehouse.read(scoring.ANOMALIES), [(2, 1, 0.0, [], TWO)])
    metric_rows = warehouse.read(scoring.MODEL_QUALITY).collect()
    metrics = {(row.scores, row.metric): row.value for row in metric_rows}
    assert metrics["ratio_estimates", "held_out_error"] == pytest.approx(0.4)
    assert metrics["shell_scores", "held_out_auc"] is None
