"""Path utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its URI scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return True if the path is a single file rather than a folder."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def move_content(spark: SparkSession, source: str, target: str) -> None:
    """Move data files and subfolders from ``source`` to ``target`` on the same file system."""
    fs, target_path = resolve_path(spark, target)
    fs.mkdirs(target_path)
    for path in glob(spark, f"{source}/[^_]*"):
        if not fs.rename(
            resolve_path(spark, path)[1], target_path.suffix(path[path.rindex("/") :])
        ):
            raise OSError(f"could not move {path} to {target}")
