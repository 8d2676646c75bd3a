"""One bounded pass over the whole lake: topic → bronze → silver → gold →
checks, the data flow an hourly scheduler would run.

Each stage is a bounded (``availableNow``) streaming query on its own
checkpoint, so a pass takes only what arrived since the last one and a
failed pass resumes where it stopped. Every pass runs the silver stage, and
gold is skipped only if it was built, and checked, from the silver there is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import gold, quality
from ledgerline.schemas import BRONZE_COLUMNS
from ledgerline.sources.paths import list_names, mark_done, path_exists
from ledgerline.sources.tables import write_table
from ledgerline.streaming.bronze import ingest_bronze
from ledgerline.streaming.silver import read_refreshed_silver, refresh_silver


@dataclass
class LakePaths:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/transactions"

    @property
    def silver_root(self) -> str:
        return f"{self.root}/silver"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def quality(self, name: str) -> str:
        return f"{self.root}/quality/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _last_batch(spark: SparkSession, checkpoint: str) -> int:
    """Number of the last micro-batch that a stage finished, -1 before the first."""
    return max((int(n) for n in list_names(spark, f"{checkpoint}/commits") if n.isdigit()), default=-1)


def refresh_lake(
    spark: SparkSession,
    topic_source: str,
    merchants: DataFrame,
    root: str,
    fmt: str = "parquet",
    chunk_rows: int | None = None,
    buckets: int = 256,
) -> bool:
    """Run one pass; return False when gold already matched silver and was left
    as it is. Raises when gold does not reconcile with silver."""
    paths = LakePaths(root)
    q = ingest_bronze(
        spark, topic_source, paths.bronze, paths.checkpoint("bronze"), available_now=True, fmt=fmt,
        starting_offsets="earliest",
    )
    q.awaitTermination()
    bronze_schema = spark.read.parquet(paths.bronze).select(*BRONZE_COLUMNS).schema
    extra = {"chunk_rows": chunk_rows} if chunk_rows else {}
    s = refresh_silver(
        spark, paths.bronze, bronze_schema, merchants, paths.silver_root, paths.checkpoint("silver"),
        buckets=buckets, available_now=True, **extra,
    )
    s.awaitTermination()
    built = f"{root}/gold_built/{_last_batch(spark, paths.checkpoint('silver'))}"
    if path_exists(spark, built):
        return False

    silver = read_refreshed_silver(spark, paths.silver_root)
    write_table(gold.daily_summary(silver), paths.gold("daily_summary"))
    write_table(gold.fraud_cases(silver), paths.gold("fraud_cases"), partition_by=["event_date"])
    write_table(gold.account_profile(silver), paths.gold("account_profile"))

    bronze = spark.read.parquet(paths.bronze)
    write_table(quality.validation_report(bronze), paths.quality("validation_report"))
    write_table(quality.completeness(bronze.select(*BRONZE_COLUMNS)), paths.quality("completeness"))
    report = quality.reconcile(silver, spark.read.parquet(paths.gold("daily_summary")))
    write_table(report, paths.quality("reconcile"))
    quality.assert_reconciled(spark.read.parquet(paths.quality("reconcile")))
    mark_done(spark, built)
    return True


def read_gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(LakePaths(root).gold(name))

