"""Tests for table creation and partition overwrites."""

from dataclasses import replace

import pytest

from stakelens.sources.warehouse import DAY_PARTITION, Field, Table, Warehouse
from tests.compare import assert_rows_equal

SPECIAL_CHARS_TEXT = 'it\'s "quoted", \\ {braced} ${set} :marked ? 股份'
DAILY_TABLE = Table(
    "daily",
    SPECIAL_CHARS_TEXT,
    (Field("n", "bigint", SPECIAL_CHARS_TEXT), DAY_PARTITION),
    lifecycle=30,
)
MULTI_PARTITION_TABLE = Table(
    "two_levels",
    "",
    (
        DAY_PARTITION,
        Field("a", "int"),
        Field("kind", "string", partition=True),
        Field("b", "int"),
    ),
)


@pytest.fixture
def two_days(frame):
    return frame([(1, "20240101"), (2, "20240102")], "n bigint, dt string")


def test_create_persists_comments_and_lifecycle(spark, warehouse):
    warehouse.create(DAILY_TABLE)
    table_name = warehouse.name_of(DAILY_TABLE)
    assert spark.catalog.getTable(table_name).description == SPECIAL_CHARS_TEXT
    columns = [
        (c.name, c.description, c.isPartition)
        for c in spark.catalog.listColumns(table_name)
    ]
    assert columns == [
        ("n", SPECIAL_CHARS_TEXT, False),
        ("dt", DAY_PARTITION.comment, True),
    ]
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())["lifecycle"]
        == "30"
    )


def test_create_is_noop_for_existing_table(spark, warehouse, two_days):
    warehouse.overwrite(DAILY_TABLE, two_days)
    warehouse.create(replace(DAILY_TABLE, comment="other"))
    assert (
        spark.catalog.getTable(warehouse.name_of(DAILY_TABLE)).description
        == SPECIAL_CHARS_TEXT
    )
    assert warehouse.read(DAILY_TABLE).count() == 2


def test_table_requires_non_partition_column_and_unique_column_names():
    with pytest.raises(ValueError, match="ordinary column"):
        Table("t", "", (DAY_PARTITION,))
    with pytest.raises(ValueError, match="twice"):
        Table("t", "", (Field("DT", "string"), DAY_PARTITION))


@pytest.mark.parametrize(
    "values", [(), ("20240101",), ("20240101", "x", "y"), ("20240101", "")]
)
def test_rejects_invalid_partition_values_before_writing(
    spark, warehouse, frame, values
):
    with pytest.raises(ValueError, match="partition"):
        warehouse.overwrite_partition(
            MULTI_PARTITION_TABLE, frame([(1, 2)], "a int, b int"), *values
        )
    assert not spark.catalog.tableExists(warehouse.name_of(MULTI_PARTITION_TABLE))


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_overwrites_only_target_partition(warehouse, frame, configure, mode):
    configure("spark.sql.sources.partitionOverwriteMode", mode)
    initial_rows = [(1, 2, day, kind) for day in ("d1", "d2") for kind in ("x", "it's")]
    schema = "a int, b int, dt string, kind string"
    warehouse.overwrite_partitions(MULTI_PARTITION_TABLE, frame(initial_rows, schema))
    source_df = frame([("extra", 8, "d9", 7)], "other string, b int, dt string, a int")
    for _ in range(2):
        warehouse.overwrite_partition(MULTI_PARTITION_TABLE, source_df, "d1", "it's")
        warehouse.overwrite_partition(
            MULTI_PARTITION_TABLE, source_df.limit(0), "d2", "x"
        )
    expected = [(1, 2, "d1", "x"), (7, 8, "d1", "it's"), (1, 2, "d2", "it's")]
    assert_rows_equal(warehouse.read(MULTI_PARTITION_TABLE), expected)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_overwrites_ignore_session_partition_overwrite_mode(
    warehouse, two_days, configure, mode
):
    configure("spark.sql.sources.partitionOverwriteMode", mode)
    warehouse.overwrite(DAILY_TABLE, two_days)
    warehouse.overwrite_partitions(DAILY_TABLE, two_days.where("n = 1"))
    assert warehouse.read(DAILY_TABLE).count() == 2
    warehouse.overwrite(DAILY_TABLE, two_days.where("n = 1"))
    assert_rows_equal(warehouse.read(DAILY_TABLE), [(1, "20240101")])


@pytest.mark.parametrize(
    "scope", ["plain table", "partitioned table", "partition", "days"]
)
def test_failed_overwrite_preserves_existing_rows(spark, warehouse, two_days, scope):
    unpartitioned_table = Table(
        "plain", "", (Field("n", "bigint"), Field("dt", "string"))
    )
    table = unpartitioned_table if scope == "plain table" else DAILY_TABLE
    warehouse.overwrite(table, two_days)
    failing_df = spark.range(1000, numPartitions=4).selectExpr(
        "if(id = 900, raise_error('disk full'), id) AS n", "'20240101' AS dt"
    )
    with pytest.raises(Exception, match="disk full"):
        if scope == "partition":
            warehouse.overwrite_partition(table, failing_df, "20240101")
        elif scope == "days":
            warehouse.overwrite_days(table, failing_df, ["20240101"])
        else:
            warehouse.overwrite(table, failing_df)
    spark.catalog.refreshTable(warehouse.name_of(table))
    assert_rows_equal(warehouse.read(table), two_days.collect())


def test_overwrite_days_writes_empty_partitions_for_days_without_rows(
    warehouse, two_days
):
    warehouse.overwrite(DAILY_TABLE, two_days)
    warehouse.overwrite_days(
        DAILY_TABLE, two_days.where("n = 1"), ["20240102", "20240103"]
    )
    assert_rows_equal(warehouse.read(DAILY_TABLE), [(1, "20240101")])
    assert warehouse.read_partition(DAILY_TABLE, "20240102").collect() == []
    assert warehouse.read_partition(DAILY_TABLE, "20240103").collect() == []
    with pytest.raises(LookupError, match="20240104"):
        warehouse.read_partition(DAILY_TABLE, "20240104")


def test_new_database_recovers_partitions_from_existing_location(
    spark, warehouse, two_days
):
    warehouse.overwrite_days(
        DAILY_TABLE, two_days, ["20240101", "20240102", "20240103"]
    )
    reopened_warehouse = Warehouse(
        spark, f"{warehouse.database}_again", warehouse.location
    )
    assert_rows_equal(reopened_warehouse.read(DAILY_TABLE), two_days.collect())
    assert reopened_warehouse.has_partition(DAILY_TABLE, "20240103")


def test_managed_orc_table(spark, two_days):
    managed_warehouse = Warehouse(spark, "managed")
    table = replace(DAILY_TABLE, file_format="orc")
    managed_warehouse.overwrite_partition(table, two_days, "20240101")
    managed_warehouse.overwrite_partition(
        table, managed_warehouse.read_partition(table, "20240101"), "20240102"
    )
    assert managed_warehouse.read(table).count() == 4
    assert all(
        path.endswith(".orc") for path in managed_warehouse.read(table).inputFiles()
    )
