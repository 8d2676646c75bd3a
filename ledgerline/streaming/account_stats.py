"""Mean and exact median amount of each account, kept current by a stream.

Three tables below one root are kept: the ``copies`` that count for each
transaction (its account and amount), how often each of an account's
``amounts`` occurs, and the ``stats`` that follow from those. A micro-batch
compares its newest copies with the stored ones; what they change is added to
and taken from the amounts, so no history is read again. A hot account costs
one row per different amount.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.paths import list_names
from ledgerline.sources.redo import replace_together, staged_path
from ledgerline.sources.tables import materialize
from ledgerline.streaming.silver import BUCKET, TIE, buckets_of, clean_with_tie, stored_buckets, with_empty_markers


def _stored(spark: SparkSession, path: str, schema: str, buckets: list[int]) -> DataFrame:
    """Rows of a table's buckets; none before the first batch."""
    if not any(n.startswith(f"{BUCKET}=") for n in list_names(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col(BUCKET).isin(buckets))


def account_stats(amounts: DataFrame) -> DataFrame:
    """Statistics per account from (account, amount, n) rows."""
    n = F.sum("n")
    return amounts.where("account_id IS NOT NULL").groupBy("account_id", BUCKET).agg(
        n.alias("tx_count"),
        (F.sum(F.col("amount") * F.col("n")) / n).alias("account_avg_amount"),
        F.percentile("amount", F.lit(0.5), F.col("n")).alias("account_median_amount"),
    )


def refresh_account_stats(
    rows: DataFrame, root: str, checkpoint: str, buckets: int = 256, trigger: str = "10 seconds", available_now: bool = False
) -> StreamingQuery:
    """Keep the tables below ``root`` current with a stream of bronze ``rows``.

    A newer copy of a transaction replaces the older one's amount and account, older and
    invalid copies change nothing, and an account left without transactions
    disappears. Batches can be replayed after a stop anywhere.
    """
    spark = rows.sparkSession
    buckets = stored_buckets(spark, root, buckets)
    copies_path, amounts_path, stats_path = (f"{root}/{n}" for n in ("copies", "amounts", "stats"))

    def bucket(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(BUCKET)

    def apply(batch: DataFrame, batch_id: int) -> None:
        folder = f"{root}/_batches/{batch_id}"

        def changed() -> Iterator[tuple[str, DataFrame]]:
            rank = F.struct("ingestion_timestamp", "kafka_timestamp", TIE).alias("rank")
            new = clean_with_tie(batch).select("transaction_id", "account_id", "amount", rank, bucket("transaction_id"))
            new = materialize(new, f"stats-batch-{batch_id}")
            kind = "transaction_id string, account_id string, amount double, rank struct<ingestion_timestamp: timestamp, kafka_timestamp: timestamp, row_tie: bigint>, "
            old = _stored(spark, copies_path, f"{kind}{BUCKET} int", buckets_of(new))
            before = old.select("transaction_id", F.struct("account_id", "amount", "rank").alias("old"))
            newer = new.join(before, "transaction_id", "left").where("old IS NULL OR rank > old.rank")
            newer = materialize(newer, f"stats-changes-{batch_id}")
            if newer.isEmpty():
                return
            yield copies_path, old.join(newer, "transaction_id", "left_anti").unionByName(newer.drop("old"))

            gained = newer.select("account_id", "amount", F.lit(1).cast("bigint").alias("n"))
            lost = newer.where("old IS NOT NULL").select("old.account_id", "old.amount", F.lit(-1).cast("bigint").alias("n"))
            moves = gained.unionByName(lost).select("*", bucket("account_id"))
            touched = buckets_of(moves)
            known = _stored(spark, amounts_path, f"account_id string, amount double, n bigint, {BUCKET} int", touched)
            summed = known.where("account_id IS NOT NULL").unionByName(moves).groupBy("account_id", "amount", BUCKET).agg(F.sum("n").alias("n"))
            yield amounts_path, with_empty_markers(summed.where("n > 0"), touched)
            yield stats_path, with_empty_markers(account_stats(spark.read.parquet(staged_path(folder, amounts_path))), touched)

        replace_together(spark, folder, changed, {p: [BUCKET] for p in (copies_path, amounts_path, stats_path)})

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_account_stats(spark: SparkSession, root: str) -> DataFrame:
    """The statistics as of the last finished batch."""
    stats = spark.read.parquet(f"{root}/stats").where("account_id IS NOT NULL")
    return stats.select("account_id", "tx_count", "account_avg_amount", "account_median_amount")
