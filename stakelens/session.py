"""Spark session configuration for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    # Iterative operators build many plans; capturing a Python call site per column adds overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations repeat stages. With these two, generated code is compiled and JIT-warmed only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.ui.enabled": "false",
}

# Streaming state is never evicted, so store it on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These settings affect only performance and memory use, not results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when AQE finds all build-side partitions small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **STATE_SETTINGS,
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with recommended defaults; ``spark-submit`` and ``settings`` override them."""
    builder_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("stakelens")
        .config(map=builder_settings)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in builder_settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
