"""Readers for a company register's input tables, stored in a Parquet folder or the catalog."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.days import check_day
from stakelens.sources import filesystem

_EDGE_COLUMNS = {
    "srcid": "bigint",
    "dstid": "bigint",
    "stock_ratio": "string",
    "dt": "string",
}

# Required columns and data types for each table. Extra columns are ignored.
COLUMNS: dict[str, dict[str, str]] = {
    "person_edges": _EDGE_COLUMNS,
    "company_edges": _EDGE_COLUMNS,
    "edge_changes": {
        "change_id": "bigint",
        "holder_kind": "string",
        "srcid": "bigint",
        "dstid": "bigint",
        "stock_ratio": "string",
        "is_delete": "boolean",
        "event_ms": "bigint",
        "logged_ms": "bigint",
    },
    "companies": {
        "company_id": "bigint",
        "company_name": "string",
        "industry": "string",
        "province": "string",
        "founded": "string",
        "capital": "double",
    },
    "stake_filings": {
        "filing_id": "bigint",
        "holder_id": "bigint",
        "branches": "array<struct<child:bigint,stakes:array<struct<company:bigint,ratio:double>>>>",
    },
    "pair_checks": {
        "check_id": "bigint",
        "left_id": "bigint",
        "right_id": "bigint",
        "asked_ms": "bigint",
    },
    "watchlist": {"entity_id": "bigint", "list_name": "string"},
    "company_reviews": {
        "review_id": "bigint",
        "company_id": "bigint",
        "is_shell": "boolean",
    },
}

# Edge table name for each holder kind.
EDGE_TABLES = {"person": "person_edges", "company": "company_edges"}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def require_columns(actual_types: Mapping[str, str], table_name: str) -> None:
    """Raise :class:`SchemaError` unless ``actual_types`` has the table's columns and types."""
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in COLUMNS[table_name].items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")


def get_schema_ddl(table_name: str) -> str:
    """Return the declared schema of a register table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMNS[table_name].items()
    )


def union_edges(person_edges: DataFrame, company_edges: DataFrame) -> DataFrame:
    """Union both edge sources without deduplicating, tagging each row with ``holder_kind``."""
    tagged_person_edges = person_edges.select(F.lit("person").alias("holder_kind"), "*")
    tagged_company_edges = company_edges.select(
        F.lit("company").alias("holder_kind"), "*"
    )
    return tagged_person_edges.unionByName(tagged_company_edges).select(
        "holder_kind", "dt", "srcid", "dstid", "stock_ratio"
    )


class Register(ABC):
    """Base reader for the tables in :data:`COLUMNS`. Validates each schema on first access."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Validate the table's schema and select its declared columns."""

    def table(self, name: str) -> DataFrame:
        """Return the full table as of its first access through this register."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def raw_edges(self, *days: str) -> DataFrame:
        """Return the union of both edge tables for the given days, or all days by default."""
        edges = union_edges(self.table("person_edges"), self.table("company_edges"))
        return (
            edges.where(F.col("dt").isin([check_day(day) for day in days]))
            if days
            else edges
        )


class FolderRegister(Register):
    """Reader for Parquet tables at ``<folder>/<name>.parquet`` or ``<folder>/<name>``.

    Each table may be one file, a folder of files, or a folder of ``dt=<day>`` partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def _path(self, name: str) -> str:
        base_path = f"{self.folder}/{name}"
        return (
            base_path
            if filesystem.glob(self.spark, base_path)
            else f"{base_path}.parquet"
        )

    def _open(self, name: str) -> DataFrame:
        path = self._path(name)
        df = self.spark.read.parquet(path)
        actual_types = dict(df.dtypes)
        if actual_types.get("dt") == "int" and filesystem.glob(
            self.spark, f"{path}/dt=*"
        ):
            # Spark infers partition values such as dt=20240301 as integers.
            actual_types["dt"] = "string"
            df = self.spark.read.schema(get_schema_ddl(name)).parquet(path)
        require_columns(actual_types, name)
        return df.select(*COLUMNS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        # By default Spark ignores files that are a week older than the newest it has seen.
        reader = self.spark.readStream.schema(get_schema_ddl(name)).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self._path(name)
        if filesystem.is_file(self.spark, path):
            # The file stream source requires a folder or glob, so convert the file path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.parquet(path)

    def raw_edge_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the union of both edge tables as a stream."""
        return union_edges(
            self.stream("person_edges", files_per_batch),
            self.stream("company_edges", files_per_batch),
        )


class CatalogRegister(Register):
    """Reader for a catalog database. ``names`` maps table names to fully qualified overrides."""

    def __init__(
        self, spark: SparkSession, database: str, names: Mapping[str, str] | None = None
    ):
        super().__init__(spark)
        self.database = database
        self.names = dict(names or {})

    def _open(self, name: str) -> DataFrame:
        df = self.spark.table(self.names.get(name, f"{self.database}.{name}"))
        require_columns(dict(df.dtypes), name)
        return df.select(*COLUMNS[name])
