"""Daily CSV exports of an edge source: ``<folder>/dt=<day>/*.csv``.

The files are comma-separated UTF-8 with the header ``srcid,dstid,stock_ratio``; ``dt`` appears only
in the partition path. Nulls are written as empty fields and empty strings as ``""``. Values with
commas, quotes or line breaks are quoted, with inner quotes doubled. Whitespace is not trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stakelens.sources import filesystem
from stakelens.sources.register import get_schema_ddl

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable across tasks, so keep them small.
_ROWS_PER_FILE = 2_000_000


def write_export(edges: DataFrame, folder: str) -> None:
    """Write one edge source as CSV partitioned by ``dt``. The folder must not already exist."""
    (
        edges.select("srcid", "dstid", "stock_ratio", "dt")
        .write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
        .partitionBy("dt")
        .csv(folder)
    )


def list_exported_days(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted ``dt`` partition values in the export."""
    partition_paths = filesystem.glob(spark, f"{folder}/dt={'[0-9]' * 8}")
    return sorted(path.rpartition("=")[2] for path in partition_paths)


def read_export(spark: SparkSession, folder: str, days: Sequence[str]) -> DataFrame:
    """``(srcid, dstid, stock_ratio, dt)`` of the given days. A wrong header or line is an error."""
    return (
        spark.read.schema(get_schema_ddl("person_edges"))
        .options(**_CSV_OPTIONS)
        # Spark also reads "" as null by default. To preserve empty strings, set nullValue to a
        # sentinel that no file contains.
        .options(nullValue=uuid4().hex, basePath=folder)
        .options(multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv([f"{folder}/dt={day}" for day in days])
    )
