"""Filesystem helpers that go through Hadoop, so they work on any store
Spark can reach (local, HDFS, S3A)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The stream source needs a folder or a glob; a single stored file is turned
    into a glob that matches exactly that file.
    """
    if not is_file(spark, path):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{name[:-1]}[{name[-1]}]"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if absent)."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def mark_done(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have a folder that this run made removed when the session's process ends."""
    fs, p = _fs_and_path(spark, path)
    fs.deleteOnExit(p)
