"""File-system helpers through Hadoop's FileSystem, so that local, HDFS and
object-store paths all work the same way from the driver."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path_and_fs(spark, path)
    return bool(fs.exists(p))


def require_paths(spark: SparkSession, paths: list[str]) -> None:
    """Raise FileNotFoundError naming the first missing path."""
    for path in paths:
        if not path_exists(spark, path):
            raise FileNotFoundError(f"input does not exist: {path}")


def list_children(spark: SparkSession, folder: str) -> list[tuple[str, str, bool]]:
    """Direct children of a folder as (name, full path, is_directory), by name."""
    p, fs = _path_and_fs(spark, folder)
    out = [(st.getPath().getName(), st.getPath().toString(), bool(st.isDirectory()))
           for st in fs.listStatus(p)]
    return sorted(out)


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme included)."""
    p, fs = _path_and_fs(spark, path)
    return p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()
