"""Batch reads and writes of lake tables.

A lake folder holds one table per name, stored as ``<folder>/<name>.parquet``
(a file or a folder of part files). Parquet is the default format; any format
Spark can load (Delta when its jar is present, ORC, JSON) is passed through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a lake folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Batch scan of a stored layer; options such as ``mergeSchema`` or
    ``versionAsOf`` pass straight to the reader."""
    return spark.read.format(fmt).options(**options).load(path)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    ignore_deletes: bool = True,
    ignore_changes: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a stored layer incrementally, as a stream of newly added rows.

    On Delta, upstream deletes and rewritten files do not stop the stream
    (rewritten rows may be delivered again, which the keyed merges downstream
    absorb). On Parquet the file source picks up new files; ``schema`` is
    required there, and a single stored file is read through a glob.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "delta":
        reader = reader.option("ignoreDeletes", str(ignore_deletes).lower()).option(
            "ignoreChanges", str(ignore_changes).lower()
        )
        return reader.load(path)
    from ledgerline.sources.paths import stream_source_path

    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_source_path(spark, path))


def read_lake_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a lake folder."""
    return spark.read.parquet(table_path(folder, name))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared lake folder and read
    it back, cutting its lineage.

    Used for intermediates that several branches of a plan read. Unlike an
    RDD checkpoint, which computes an unpersisted plan twice (once to count,
    once to save) and stores rows without a schema, this is one job and the
    result keeps column pruning and filter pushdown for every reader. The
    folder, new for each call, goes when the session's process ends.
    """
    from ledgerline.config import new_run_path
    from ledgerline.sources.paths import remove_at_exit

    path = new_run_path(df.sparkSession, f"work-{name}")
    df.write.mode("errorifexists").parquet(path)
    remove_at_exit(df.sparkSession, path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-repartition ``df`` by ``keys`` only when its scan has fewer splits
    than the cluster has cores.

    A large table arrives in many splits and is left alone (no shuffle); a
    small one stored as a single row group would otherwise run all row-level
    work, such as JSON parsing, in one task. Hashing on keys keeps the split
    deterministic when a task is retried.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    if splits >= cores:
        return df
    return df.repartition(cores, *[F.col(k) for k in keys])


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    **options: str,
) -> None:
    """Write a silver or gold table.

    Rows are first rebalanced on the partition columns: each folder is
    written by few tasks and holds few, large files, and adaptive execution
    splits a partition value that is too large for one task (a busy day, a
    hot account's bucket) into several, so no single writer gets it whole.
    An overwrite replaces the whole table, whatever the session's setting for
    partition overwrites is.
    """
    if mode == "overwrite":
        options = {"partitionOverwriteMode": "static", **options}
    writer_df = df
    if partition_by:
        writer_df = df.hint("rebalance", *partition_by)
    writer = writer_df.write.format(fmt).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay.

    Uses Spark's dynamic partition overwrite, so writing the same batch again
    leaves the table as it was. Rows are written from where they are: those of
    one partition spread over many tasks should be rebalanced first.
    """
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).save(path)


def append_evolving(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine batches written before and after the schema gained columns.

    Columns are matched by name; the result has the old columns followed by
    the new ones, and rows of the older batch get null in columns they lack.
    A column present in both with a different type raises ``TypeError``
    instead of being cast silently.
    """
    old_types = {f.name: f.dataType for f in old.schema.fields}
    for f in new.schema.fields:
        if f.name in old_types and old_types[f.name] != f.dataType:
            raise TypeError(
                f"column {f.name!r} changed type: {old_types[f.name].simpleString()} -> {f.dataType.simpleString()}"
            )
    return old.unionByName(new, allowMissingColumns=True)
