"""Merge the small files of a partitioned Parquet table into few large ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import row_hash
from ledgerline.sources.paths import list_names, mark_done, path_exists
from ledgerline.sources.tables import write_table

FILE_BYTES = 128 * 1024 * 1024


def stored_files(spark: SparkSession, path: str, partition_by: Sequence[str], file_bytes: int = FILE_BYTES) -> DataFrame:
    """Per partition: ``files``, ``bytes`` and the number of files of ``file_bytes`` it ``needs``. File contents aren't read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.groupBy(*partition_by).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.greatest(F.lit(1), F.ceil(F.sum("length") / file_bytes)).alias("needs"),
    )


def compact_partitions(spark: SparkSession, path: str, partition_by: Sequence[str], file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite each partition that has more files than its size needs; leave the others alone.

    Returns the files per partition before and after (``files_before``,
    ``files_after``, ``bytes_before``, ``bytes_after``). The rows to rewrite are first
    written to ``_compaction`` inside the table, where readers don't look, and
    partitions are replaced only when all of them are there. After a run that
    failed, the next one completes the replacement from those rows, or starts
    anew if they are incomplete and the table is thus unchanged. One run at a time
    may work on a table. A table written by a stream's file sink can't be
    compacted in place, because its readers go by the sink's own list of files;
    that raises ``ValueError``.
    """
    if "_spark_metadata" in list_names(spark, path):
        raise ValueError(f"{path} is the sink of a stream; its readers would miss rewritten files")
    columns = list(partition_by)
    runs = [int(n) for n in list_names(spark, f"{path}/_compaction") if n.isdigit()]
    last = max(runs, default=-1)
    unfinished = last >= 0 and not path_exists(spark, f"{path}/_compaction/{last}/done")
    folder = f"{path}/_compaction/{last if unfinished else last + 1}"
    if not path_exists(spark, f"{folder}/ready"):
        table = spark.read.parquet(path)
        write_table(stored_files(spark, path, columns, file_bytes), f"{folder}/before")
        loose = spark.read.parquet(f"{folder}/before").where("files > needs").select(*columns)
        write_table(table.join(F.broadcast(loose), columns, "left_semi").select(*table.columns), f"{folder}/rows")
        mark_done(spark, f"{folder}/ready")
    before = spark.read.parquet(f"{folder}/before")
    rows = spark.read.parquet(f"{folder}/rows")
    loose = before.where("files > needs")
    if not loose.isEmpty():
        # large files compress a little better, so a partition may need fewer than before
        parts = loose.select(*columns, F.greatest(F.lit(1), F.floor(F.col("bytes") * 0.8 / file_bytes)).cast("int").alias("__parts"))
        dealt = rows.join(F.broadcast(parts), columns).withColumn("__part", F.pmod(row_hash(rows), F.col("__parts")))
        dealt = dealt.repartition(*columns, "__part").select(*rows.columns)
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)
    mark_done(spark, f"{folder}/done")
    after = stored_files(spark, path, columns, file_bytes)
    return before.select(*columns, F.col("files").alias("files_before"), F.col("bytes").alias("bytes_before")).join(
        after.select(*columns, F.col("files").alias("files_after"), F.col("bytes").alias("bytes_after")), columns
    )
