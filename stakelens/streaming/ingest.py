"""Streaming ingestion of snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stakelens.operators.edges import decode, get_rejected_rows
from stakelens.streaming.base import StreamJob

_KEY_SCHEMA = "holder_kind string, dt string, srcid bigint, dstid bigint"


class SnapshotIngest(StreamJob):
    """Appends valid edge rows to daily partitions and quarantines invalid rows unchanged.

    Both outputs are Spark file sinks, whose commit logs give readers exactly-once semantics.
    The job is stateless and requires no shuffle.
    """

    def writers(self, files_per_batch: int | None) -> dict[str, DataStreamWriter]:
        raw_df = self.register.raw_edge_stream(files_per_batch)
        outputs = {
            "accepted": decode(raw_df).writeStream.partitionBy("dt"),
            "quarantine": get_rejected_rows(raw_df).writeStream,
        }
        return {
            name: writer.format("parquet").option("path", f"{self.folder}/{name}")
            for name, writer in outputs.items()
        }

    def accepted(self) -> DataFrame:
        """Return the valid, parsed rows written so far."""
        df = self.spark.read.schema(f"{_KEY_SCHEMA}, ratio double").parquet(
            f"{self.folder}/accepted"
        )
        # dt is never null on write, but Spark reads an empty partition value back as null.
        return df.fillna({"dt": ""})

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined so far, with their rejection reasons."""
        schema = f"{_KEY_SCHEMA}, stock_ratio string, reason string"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/quarantine")

    def result(self) -> DataFrame:
        """Aggregate both outputs into ``(dt, holder_kind, accepted, quarantined, ratio_sum)``."""
        return (
            self.accepted()
            .unionByName(self.quarantined(), allowMissingColumns=True)
            .groupBy("dt", "holder_kind")
            .agg(
                F.count("ratio").alias("accepted"),
                F.count("reason").alias("quarantined"),
                F.coalesce(F.sum("ratio"), F.lit(0.0)).alias("ratio_sum"),
            )
        )
