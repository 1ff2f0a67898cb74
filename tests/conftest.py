"""Shared fixtures: a Spark session and the register datasets used to test reports."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from stakelens.operators.skew import SLICE_ROWS_SETTING, SMALL_TABLE_SETTING
from stakelens.session import build_session
from stakelens.sources.warehouse import Warehouse
from tests.registers import make_edge_case_tables, write_register

LARGE_DATA_SETTINGS = {
    SLICE_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            # Test tables are tiny, so avoid zeroing large memory pages in every task.
            "spark.buffer.pageSize": "1m",
            SMALL_TABLE_SETTING: "0",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Expose time zone dependencies: this zone is far from UTC and skipped 2011-12-30.
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-data code paths: hot-key splitting and shuffle joins."""
    for key, value in LARGE_DATA_SETTINGS.items():
        configure(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_register(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    """Return the smallest sample register, or the edge-case one with large-data settings."""
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.001")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_folder")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.fresh(spark)


@pytest.fixture
def frame(spark):
    """Build a DataFrame from tuples and a DDL schema."""
    return lambda rows, schema: spark.createDataFrame(list(rows), schema).coalesce(2)


@pytest.fixture
def edges(frame):
    """Build an edge DataFrame from ``(srcid, dstid, ratio)`` tuples."""
    return lambda rows: frame(rows, "srcid bigint, dstid bigint, ratio double")
