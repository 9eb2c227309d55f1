"""Small file-system helpers through Hadoop's FileSystem API.

They work on any file system the cluster can reach (local, HDFS, object
stores), because the calls run in the JVM with the session's Hadoop
configuration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file, used as a commit marker; fails if it already exists."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the calling code made itself in the same run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
