"""Output table definitions, on-demand table creation and partition overwrites.

Every overwrite writes to a staging directory first and replaces the existing files only after that
succeeds. A failure during computation or staging therefore leaves the table unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stakelens.sources import filesystem
from stakelens.sources.scratch import PARQUET_COMPRESSION, new_output_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Field:
    """A column definition: name, SQL type, comment, and whether it is a partition column."""

    name: str
    type: str
    comment: str = ""
    partition: bool = False


DAY_PARTITION = Field("dt", "string", "business day, yyyyMMdd", partition=True)


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``lifecycle`` is the retention period in days. It is recorded as a table property for the
    warehouse's retention tooling; Spark itself does not expire data.
    """

    name: str
    comment: str
    fields: Sequence[Field]
    lifecycle: int = 365
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if not self.columns:
            raise ValueError(f"table {self.name} needs at least one ordinary column")
        if len({field.name.lower() for field in self.fields}) < len(self.fields):
            raise ValueError(f"table {self.name} declares a column twice")

    @property
    def columns(self) -> list[str]:
        """The ordinary columns, in declared order."""
        return [field.name for field in self.fields if not field.partition]

    @property
    def partition_columns(self) -> list[str]:
        """The partition column names, in schema order."""
        return [field.name for field in self.fields if field.partition]

    def named(self, name: str) -> Table:
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _parquet_options(df: DataFrame) -> dict:
    """Return Parquet options that disable dictionary encoding for bigint and double columns.

    IDs and ratios have high cardinality, so they write faster and compress better without it.
    """
    numeric_cols = [name for name, dtype in df.dtypes if dtype in ("bigint", "double")]
    return PARQUET_COMPRESSION | {
        f"parquet.enable.dictionary#{name}": False for name in numeric_cols
    }


class Warehouse:
    """A catalog database that jobs write to.

    If ``location`` is set, tables are external and stored at ``<location>/<table>``, so later
    processes can recover their partitions without a persistent metastore. Otherwise, tables are
    managed by the catalog. Comments, paths and partition values are bound as SQL parameters and
    never interpolated.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = None
        statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
        if location is None:
            spark.sql(statement)
        else:
            self.location = filesystem.qualify_path(spark, str(location))
            spark.sql(f"{statement} LOCATION :location", {"location": self.location})

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, f"stakelens_{uuid4().hex}", new_output_folder(spark))

    def name_of(self, table: Table) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table.name)}"

    def create(self, table: Table) -> None:
        """Create the table if it does not exist."""
        name = self.name_of(table)
        if self.spark.catalog.tableExists(name):
            return
        params = {"comment": table.comment, "lifecycle": str(table.lifecycle)}
        column_defs = []
        for i, field in enumerate(table.fields):
            column_defs.append(
                f"{_quote_identifier(field.name)} {field.type} COMMENT :comment{i}"
            )
            params[f"comment{i}"] = field.comment
        clauses = ["COMMENT :comment", "TBLPROPERTIES ('lifecycle' = :lifecycle)"]
        if table.partition_columns:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(_quote_identifier, table.partition_columns))})"
            )
        if self.location:
            clauses.append("LOCATION :location")
            params["location"] = f"{self.location}/{table.name}"
            filesystem.make_folder(self.spark, params["location"])
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(column_defs)}) "
            f"USING {_quote_identifier(table.file_format)} {' '.join(clauses)}",
            params,
        )
        if self.location and table.partition_columns:
            self.spark.catalog.recoverPartitions(name)

    def read(self, table: Table) -> DataFrame:
        """Read the full table, creating an empty one if it does not exist."""
        self.create(table)
        return self.spark.table(self.name_of(table))

    def has_partition(self, table: Table, *values: str) -> bool:
        """Return whether the partition exists, even if it is empty."""
        clause, params = self._partition(table, values)
        self.create(table)
        return not self.spark.sql(f"SHOW PARTITIONS {clause}", params).isEmpty()

    def read_partition(self, table: Table, *values: str) -> DataFrame:
        """One partition's ordinary columns, or ``LookupError`` if it was never written.

        The rows are read from the partition's own folder, so they may feed an overwrite of
        another partition. Spark refuses that for rows read through the table's name.
        """
        if not self.has_partition(table, *values):
            raise LookupError(f"table {table.name} has no partition {'/'.join(values)}")
        schema = self.read(table).select(*map(_quote_identifier, table.columns)).schema
        return self.spark.read.load(
            self._folder_of(table, values), table.file_format, schema
        )

    def overwrite_partition(self, table: Table, df: DataFrame, *values: str) -> None:
        """Overwrite a single partition, even if ``df`` is empty.

        ``values`` are the partition values in schema order. Non-partition columns are selected
        from ``df`` by name. Other columns are ignored, so ``values`` take precedence over any
        partition columns in ``df``.
        """
        self._partition(table, values)
        with self._staged(table, df, []) as staging_dir:
            self.clear_partition(table, *values)
            filesystem.move_content(
                self.spark, staging_dir, self._folder_of(table, values)
            )

    def clear_partition(self, table: Table, *values: str) -> None:
        """Overwrite a single partition with an empty DataFrame."""
        self._insert(
            table, *self._partition(table, values), self._no_rows(table.columns)
        )
        # Spark leaves no directory for an empty partition, but partition discovery requires one.
        filesystem.make_folder(self.spark, self._folder_of(table, values))

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._overwrite(table, df, "dynamic")

    def overwrite_days(self, table: Table, df: DataFrame, days: Sequence[str]) -> None:
        """Overwrite exactly the given ``dt`` partitions in a single write.

        Partitions for days with no rows are cleared. ``df`` may read from the target table.
        """
        if not days:
            return
        observation = Observation()
        filtered_df = df.where(F.col("dt").isin(list(days)))
        self.overwrite_partitions(
            table, filtered_df.observe(observation, F.collect_set("dt").alias("days"))
        )
        for day in sorted(set(days) - set(observation.get["days"])):
            self.clear_partition(table, day)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table."""
        with self._staged(table, df, table.partition_columns) as staging_dir:
            self._overwrite(
                table, self._no_rows(table.columns + table.partition_columns), "static"
            )
            filesystem.move_content(self.spark, staging_dir, self._folder_of(table))
            if table.partition_columns:
                self.spark.catalog.recoverPartitions(self.name_of(table))

    @contextmanager
    def _staged(
        self, table: Table, df: DataFrame, partition_by: list[str]
    ) -> Iterator[str]:
        """Write ``df`` to a staging directory next to the table and yield its path.

        The staged files use the table's format and column types. If moving them into the table
        fails, the directory is retained for manual recovery.
        """
        columns = [_quote_identifier(name) for name in table.columns + partition_by]
        typed_df = df.select(*columns).to(self.read(table).select(*columns).schema)
        staging_dir = f"{self._folder_of(table)}.staging-{uuid4().hex}"
        fs, hadoop_path = filesystem.resolve_path(self.spark, staging_dir)
        options = _parquet_options(typed_df) if table.file_format == "parquet" else {}
        try:
            typed_df.write.save(
                staging_dir, table.file_format, partitionBy=partition_by, **options
            )
        except Exception:
            fs.delete(hadoop_path, True)
            raise
        yield staging_dir
        fs.delete(hadoop_path, True)
        self.spark.catalog.refreshTable(self.name_of(table))

    def _no_rows(self, columns: Sequence[str]) -> DataFrame:
        return self.spark.range(0).select(
            *(F.lit(None).alias(name) for name in columns)
        )

    def _overwrite(self, table: Table, df: DataFrame, mode: str) -> None:
        clause = f"{self.name_of(table)} WITH ('partitionOverwriteMode' = '{mode}')"
        columns = table.columns + table.partition_columns
        self._insert(table, clause, {}, df.select(*map(_quote_identifier, columns)))

    def _insert(self, table: Table, clause: str, params: dict, df: DataFrame) -> None:
        self.create(table)
        self.spark.sql(
            f"INSERT OVERWRITE {clause} SELECT * FROM {{rows}}", params, rows=df
        )
        log.info("wrote %s.%s", self.database, "/".join([table.name, *params.values()]))

    def _folder_of(self, table: Table, values: Sequence[str] = ()) -> str:
        clause, params = (
            self._partition(table, values) if values else (self.name_of(table), {})
        )
        details = self.spark.sql(f"DESCRIBE EXTENDED {clause}", params).collect()
        return next(row.data_type for row in details if row.col_name == "Location")

    def _partition(
        self, table: Table, values: Sequence[str]
    ) -> tuple[str, dict[str, str]]:
        """Validate ``values`` and return a ``<table> PARTITION (...)`` clause and its parameters."""
        columns = table.partition_columns
        if not columns or len(values) != len(columns):
            raise ValueError(
                f"table {table.name} is partitioned by {columns}, got {list(values)}"
            )
        if any(value is None or value == "" for value in values):
            raise ValueError(
                f"table {table.name}: a partition value must not be null or empty"
            )
        partition_spec = ", ".join(
            f"{_quote_identifier(name)} = :value{i}" for i, name in enumerate(columns)
        )
        params = {f"value{i}": value for i, value in enumerate(values)}
        return f"{self.name_of(table)} PARTITION ({partition_spec})", params
