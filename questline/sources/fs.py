"""File-system helpers through Hadoop's FileSystem, so they work on any store Spark reads.

Paths may be local folders or cluster stores (hdfs://, s3a://, ...); the
Python standard library only sees the local ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files under a folder; 0 when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def matched_size(spark: SparkSession, pattern: str) -> int:
    """Bytes of all files and folders whose path matches ``pattern`` (a plain path matches itself)."""
    fs, p = _fs_and_path(spark, pattern)
    return sum(fs.getContentSummary(st.getPath()).getLength() for st in fs.globStatus(p) or [])


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run, with all it holds; never one named by a user."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder another name on the same store; fails where the target exists."""
    fs, p = _fs_and_path(spark, source)
    to = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(to) or not fs.rename(p, to):
        raise OSError(f"cannot rename {source} to {target}")
