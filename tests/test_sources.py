"""Tests for register readers, CSV exports and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stakelens.sources.exports import list_exported_days, read_export, write_export
from stakelens.sources.register import (
    CatalogRegister,
    FolderRegister,
    SchemaError,
    get_schema_ddl,
)
from stakelens.sources.scratch import scratch_scope, get_scratch_root, store
from tests.compare import assert_rows_equal
from tests.registers import LARGEST_ID, VALID_RATIOS, SMALLEST_ID, INVALID_RATIOS

EDGE_SCHEMA = get_schema_ddl("person_edges")


def test_day_partitions_are_read_as_strings_and_pruned(spark, frame, tmp_path):
    edges_df = frame([(1, 2, "0.5", "20240101"), (3, 4, "1", "20240102")], EDGE_SCHEMA)
    edges_df.write.partitionBy("dt").parquet(f"{tmp_path}/person_edges")
    edges_df.write.partitionBy("dt").parquet(f"{tmp_path}/company_edges.parquet")
    day_df = FolderRegister(spark, tmp_path).raw_edges("20240102")
    assert_rows_equal(
        day_df, [(kind, "20240102", 3, 4, "1") for kind in ("person", "company")]
    )


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["srcid", "dstid", "dt"], "stock_ratio is missing"),
        (["string(srcid)", "dstid", "stock_ratio", "dt"], "srcid is string"),
        (["srcid", "dstid", "stock_ratio", "int(dt)"], "dt is int"),
    ],
)
def test_rejects_invalid_schema(spark, frame, tmp_path, columns, complaint):
    invalid_df = frame([(1, 2, "0.5", "20240101")], EDGE_SCHEMA).selectExpr(*columns)
    invalid_df.write.parquet(f"{tmp_path}/person_edges.parquet")
    invalid_df.createOrReplaceTempView("misshapen")
    catalog_register = CatalogRegister(spark, "default", {"person_edges": "misshapen"})
    for register in (FolderRegister(spark, tmp_path), catalog_register):
        with pytest.raises(SchemaError, match=complaint):
            register.table("person_edges")


def test_csv_export_round_trip_preserves_values(spark, frame, tmp_path):
    # Generate random strings from characters that are significant to a CSV parser.
    rng, alphabet = random.Random(5), "\"\"'',,\\\\ \t\r\n\n#a0\x00 ﻿股😀"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(5000)]
    texts += [None, "null", "\\N", '""', "long " * 5000, *VALID_RATIOS, *INVALID_RATIOS]
    rows = [(n, None, text, "20240101") for n, text in enumerate(texts)]
    rows += [
        (None, None, None, "00000102"),
        (SMALLEST_ID, LARGEST_ID, "", "00000102"),
    ] * 2
    export_dir = str(tmp_path / "export")
    write_export(frame(rows, EDGE_SCHEMA), export_dir)
    days = list_exported_days(spark, export_dir)
    assert days == ["00000102", "20240101"]
    assert_rows_equal(read_export(spark, export_dir, days), rows)


@pytest.mark.parametrize(
    "content",
    ["dstid,srcid,stock_ratio\n1,2,0.5\n", "srcid,dstid,stock_ratio\none,2,0.5\n"],
    ids=["swapped header", "id is no number"],
)
def test_rejects_malformed_export(spark, tmp_path, content):
    (tmp_path / "dt=20240101").mkdir()
    (tmp_path / "dt=20240101" / "edges.csv").write_text(content)
    with pytest.raises(Exception, match="(?i)header|malformed"):
        read_export(spark, str(tmp_path), ["20240101"]).collect()


def test_store_writes_under_checkpoint_dir(spark):
    stored = store(spark.range(10), odd=F.count_if(F.col("id") % 2 == 1))
    assert (stored.size, stored.metrics, stored.rows.count()) == (10, {"odd": 5}, 10)
    assert Path(stored.folder.path).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_table = store(spark.range(1))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        scoped_table = store(spark.range(1))
        assert Path(scoped_table.folder.path).exists()
        raise ZeroDivisionError
    assert not Path(scoped_table.folder.path).exists()
    assert outer_table.rows.count() == 1


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_local_scratch_root_defaults_to_warehouse_subdir():
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    local_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/tables/"}, sparkContext=spark_context
    )
    assert get_scratch_root(local_session) == "file:/tables/stakelens-checkpoints"
