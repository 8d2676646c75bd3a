"""Small tables that a stream rewrites once per micro-batch.

Each micro-batch writes a new version folder named for its batch id; readers
take the newest complete version (one with Spark's ``_SUCCESS`` marker). A
replayed batch whose version is already complete is skipped, so a restart
never applies a batch twice and never overwrites its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.paths import list_names, path_exists

_PREFIX = "v="


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:012d}"


def version_number(path: str) -> int:
    """Number of the version stored at ``path``."""
    return int(path.rpartition(_PREFIX)[2])


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version, or None."""
    names = sorted(n for n in list_names(spark, root) if n.startswith(_PREFIX))
    for name in reversed(names):
        path = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def is_complete(spark: SparkSession, root: str, version: int) -> bool:
    return path_exists(spark, f"{version_path(root, version)}/_SUCCESS")


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as version ``version`` unless that version is complete."""
    if is_complete(df.sparkSession, root, version):
        return
    df.write.mode("overwrite").parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, empty: DataFrame) -> DataFrame:
    """The newest complete version, or ``empty`` when there is none yet."""
    path = latest_version(spark, root)
    return spark.read.parquet(path) if path else empty
