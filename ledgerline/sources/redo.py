"""Replace partitions of several tables so that a stop at any moment can be repaired.

A plain partition overwrite first removes old files and then moves new ones in;
stopped in between, it leaves neither. Here all new rows are written to a folder
of their own first, and a marker tells that they are complete. Only then are
partitions replaced, from the stored rows. Called again after a stop, the step
starts anew if the marker is missing, as the tables are still unchanged, and
otherwise repeats the replacement, which can be repeated any number of times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.paths import list_names, mark_done, path_exists, remove_at_exit
from ledgerline.sources.tables import replace_partitions


#: Name under which rows for all tables of a step are staged.
SHARED = "shared"


def replace_together(
    spark: SparkSession,
    folder: str,
    build: Callable[[], Iterable[tuple[str, DataFrame]]],
    partition_by: dict[str, Sequence[str]],
    grouped: bool = False,
) -> None:
    """Replace partitions of the tables in ``partition_by`` (path to partition columns).

    ``build`` gives the new rows for each path, one after another, so later ones may
    read what was staged for earlier ones (:func:`staged_path`); rows for a path
    given before are added to it. Rows given for ``SHARED`` go to every table that
    rows were given for, which takes the columns of its own rows from them. A table that it
    gives no rows for stays as it is. ``grouped`` tells that the rows come grouped
    by the partition columns, so they needn't be shuffled again. ``folder``
    names this step and must be the same when it is called again.
    """
    ready, done = f"{folder}/ready", f"{folder}/done"
    if path_exists(spark, done):
        return
    if not path_exists(spark, ready):
        begun = set()
        for path, rows in build():
            rows.write.mode("append" if path in begun else "overwrite").parquet(staged_path(folder, path))
            begun.add(path)
        mark_done(spark, ready)
    shared = staged_path(folder, SHARED)
    for path, columns in partition_by.items():
        staged = staged_path(folder, path)
        if not any(n.endswith(".parquet") for n in list_names(spark, staged)):
            continue
        rows = spark.read.parquet(staged)
        if path_exists(spark, shared):
            rows = rows.unionByName(spark.read.parquet(shared).select(*rows.columns))
        replace_partitions(rows if grouped else rows.hint("rebalance", *columns), path, columns)
        # a marker is left to tell that the step was done; the rows can go
        remove_at_exit(spark, staged)
    if path_exists(spark, shared):
        remove_at_exit(spark, shared)
    mark_done(spark, done)


def staged_path(folder: str, path: str) -> str:
    """Where the new rows for the table at ``path`` are staged."""
    return f"{folder}/{path.rstrip('/').rpartition('/')[2]}"
