"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pytest

import stakelens
from stakelens.cli import main
from stakelens.days import start_ms
from tests.compare import assert_rows_equal
from tests.registers import write_register

DAY = "20240101"


@pytest.fixture
def source(tmp_path):
    return write_register(
        tmp_path / "register",
        person_edges=[(1, 2, "0.5", DAY)],
        company_edges=[(2, 3, "0.5", DAY)],
        edge_changes=[(1, "person", 1, 2, "1", False, 0, start_ms("20240102"))],
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "daily --source x",
        "daily --dt 20240101",
        "daily --source x --dt 20240230",
        "daily --source x --dt 20240101 --degree 0",
        "daily --source x --dt 20240101 --table person_edges=y",
        "daily --source-database x --dt 20240101 --table people=y",
        "publish --source x --dt 20240101 --degree many",
        "backfill --source x --first-day 20240102 --last-day 20240101",
        "close-period --source x --first-day 20240101 --last-day 20240102",
        "close-period --source x --first-day 20240101 --last-day 20240102 --zone Mars/Olympus",
        "stream stakes --source x --output y",
        "report unheard_of --source x --output y",
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2
    assert "usage: stakelens" in capsys.readouterr().err


def test_package_runs_as_module():
    root = Path(stakelens.__file__).parents[1]
    command = [sys.executable, "-m", "stakelens", "report", "--help"]
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=120
    )
    assert result.returncode == 0 and "holdings_total" in result.stdout


def test_daily_job_with_custom_degree(spark, source, tmp_path):
    target_args = f"--database cli_daily --location {tmp_path}/out"
    main(f"daily --dt {DAY} --degree 1 --source {source} {target_args}".split())
    result_df = spark.table(f"cli_daily.nested_holdings_{DAY}")
    assert_rows_equal(result_df, [(1, {2: {2: 0.5}}), (2, {3: {3: 0.5}}), (3, {})])


def test_catalog_table_name_overrides(spark, source):
    for name, view in (("person_edges", "people"), ("company_edges", "firms")):
        spark.read.parquet(f"{source}/{name}.parquet").createOrReplaceTempView(view)
    table_args = "--table person_edges=people --table company_edges=firms"
    main(
        f"publish --dt {DAY} --source-database default {table_args} --database cli_named".split()
    )
    expected = [(1, 2, 2, 0.5, DAY), (1, 2, 3, 0.25, DAY), (2, 3, 3, 0.5, DAY)]
    assert_rows_equal(spark.table("cli_named.holdings_depth5"), expected)


def test_close_period(spark, source, tmp_path):
    period_args = "--first-day 20240102 --last-day 20240103 --zone Asia/Shanghai"
    target_args = f"--database cli_period --location {tmp_path}/out"
    main(
        f"close-period {period_args} --degree 1 --source {source} {target_args}".split()
    )
    partition = ("20240102", "20240103", "Asia/Shanghai")
    expected = [(1, 2, 1.0, 1.0, 1.0, *partition), (2, 3, 0.5, 0.5, 0.5, *partition)]
    assert_rows_equal(spark.table("cli_period.period_stakes_depth1"), expected)


def test_report(spark, source, tmp_path):
    main(
        f"report vertices --dt {DAY} --source {source} --output {tmp_path}/out".split()
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), [(1,), (2,), (3,)])


def test_stream(spark, source, tmp_path):
    main(f"stream ingest --source {source} --output {tmp_path}/out".split())
    assert spark.read.parquet(f"{tmp_path}/out/accepted").count() == 2
