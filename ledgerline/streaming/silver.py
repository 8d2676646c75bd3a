"""Incremental refresh of the silver table from a bronze stream.

Each micro-batch (``foreachBatch``):

1. cleans its rows (validation, newest copy per transaction id);
2. upserts them by transaction id into the clean state table, keeping the
   newer copy under the same ordering the batch build uses, so the result
   does not depend on how rows were split into batches or in what order
   they arrived;
3. recomputes the silver features of the accounts the batch touched, the
   former account of a transaction whose newer copy moved it included, and
   replaces the bucket partitions holding them, carrying the other rows of
   those buckets over unchanged.

Both tables are partitioned by ``account_bucket`` (a hash of the account id),
so a batch rewrites the buckets it touches and no others. The new rows of both
are staged in a folder named for the batch before any partition is replaced (see
``sources.redo``), so a batch that is stopped anywhere and replayed gives the
same tables. Recomputed rows hold the columns of both tables and are staged once,
already grouped by bucket. The number of buckets is stored with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.cleaning import latest_per_key, row_hash, shape_clean, valid_rows
from ledgerline.operators.features import DEFAULT_CHUNK_ROWS, build_silver
from ledgerline.schemas import CLEAN_COLUMNS, SILVER_COLUMNS
from ledgerline.sources.paths import list_names, mark_done
from ledgerline.sources.redo import SHARED, replace_together, staged_path
from ledgerline.sources.tables import materialize, stream_table

BUCKET = "account_bucket"
TIE = "row_tie"


def clean_with_tie(bronze: DataFrame) -> DataFrame:
    """Clean rows plus the tie-break hash of the bronze row they came from."""
    valid = valid_rows(bronze)
    valid = valid.withColumn("__tie", row_hash(valid))
    kept = latest_per_key(valid.withColumn(TIE, F.col("__tie")))
    return shape_clean(kept, [TIE])


def refresh_silver(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    merchants: DataFrame,
    root: str,
    checkpoint: str,
    buckets: int = 256,
    trigger: str = "10 seconds",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    broadcast_max_rows: int = 5_000_000,
) -> StreamingQuery:
    """Start the refresh; ``root`` holds ``clean_state``, ``silver`` and what
    each batch staged. ``buckets`` counts for new tables only. A batch's account list is broadcast only when its counted
    size is at most ``broadcast_max_rows``."""
    state_path, silver_path = f"{root}/clean_state", f"{root}/silver"
    buckets = stored_buckets(spark, root, buckets)
    bucket = F.pmod(F.xxhash64("account_id"), F.lit(buckets)).cast("int")

    def begun(path: str) -> bool:
        return any(n.startswith(f"{BUCKET}=") for n in list_names(spark, path))

    def stored(path: str, like: DataFrame) -> DataFrame:
        """The table's rows, or none before its first bucket folder is there."""
        if not begun(path):
            return like.limit(0)
        return spark.read.schema(like.schema).parquet(path).where(F.col("transaction_id").isNotNull()).select(*like.columns)

    def apply(batch: DataFrame, batch_id: int) -> None:
        folder = f"{root}/_batches/{batch_id}"

        def changed() -> Iterator[tuple[str, DataFrame]]:
            new = materialize(clean_with_tie(batch).withColumn(BUCKET, bucket), f"refresh-batch-{batch_id}")
            if new.isEmpty():
                return
            # Features change only for accounts the batch touched: the accounts of
            # its rows and the former accounts of copies it replaced. Their whole
            # history is recomputed; other rows of the same buckets are carried
            # over from the current tables unchanged. In new tables that is every row.
            history, untouched = new, lambda rows: rows
            touched = buckets_of(new)
            state = stored(state_path, new)
            if begun(state_path):
                ids = new.select("transaction_id")
                existing = materialize(state.join(ids, "transaction_id", "left_semi"), f"refresh-existing-{batch_id}")
                order = [
                    F.col("ingestion_timestamp").desc_nulls_last(),
                    F.col("kafka_timestamp").desc_nulls_last(),
                    F.col(TIE).desc(),
                    F.col("__src").desc(),
                ]
                both = existing.withColumn("__src", F.lit(0)).unionByName(new.withColumn("__src", F.lit(1)))
                winners = latest_per_key(both.withColumn("__tie", F.lit(0)), "transaction_id", order).drop("__src")
                touched = buckets_of(existing.select(BUCKET).union(new.select(BUCKET)))
                accounts = materialize(
                    existing.select("account_id").union(new.select("account_id")).distinct(), f"refresh-accounts-{batch_id}"
                )
                if accounts.count() <= broadcast_max_rows:
                    accounts = F.broadcast(accounts)
                in_touched = F.col(BUCKET).isin(touched)
                kept = state.where(in_touched).join(accounts, "account_id", "left_semi").join(ids, "transaction_id", "left_anti")
                history = materialize(kept.select(*new.columns).unionByName(winners.select(*new.columns)), f"refresh-history-{batch_id}")

                def untouched(rows: DataFrame) -> DataFrame:
                    return rows.where(in_touched).join(accounts, "account_id", "left_anti").select(*rows.columns)

            recomputed = build_silver(history, merchants, chunk_rows, grouped_by=[BUCKET], extra=[TIE, BUCKET])
            yield SHARED, recomputed
            yield state_path, untouched(state)
            yield silver_path, untouched(stored(silver_path, recomputed.drop(TIE)))
            fresh, carried = (spark.read.parquet(staged_path(folder, p)).select(BUCKET) for p in (SHARED, state_path))
            empty = set(touched) - set(buckets_of(fresh.union(carried)))
            if empty:
                yield SHARED, empty_markers(recomputed, sorted(empty))

        replace_together(spark, folder, changed, {state_path: [BUCKET], silver_path: [BUCKET]}, grouped=True)

    stream = stream_table(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def stored_buckets(spark: SparkSession, root: str, buckets: int) -> int:
    """The number of buckets that the tables below ``root`` were begun with, or ``buckets`` for new ones."""
    found = [int(n) for n in list_names(spark, f"{root}/_buckets")]
    if found:
        return found[0]
    mark_done(spark, f"{root}/_buckets/{buckets}")
    return buckets


def read_refreshed_silver(spark: SparkSession, root: str) -> DataFrame:
    """The silver table a refresh maintains, in the silver column order."""
    return spark.read.parquet(f"{root}/silver").where(F.col("transaction_id").isNotNull()).select(*SILVER_COLUMNS)


def buckets_of(rows: DataFrame) -> list[int]:
    """Numbers of the buckets that rows fall into; there are few buckets."""
    return [r[0] for r in rows.select(BUCKET).distinct().collect()]


def with_empty_markers(rows: DataFrame, buckets: list[int]) -> DataFrame:
    """Add one all-null marker row for every bucket in ``buckets`` that
    ``rows`` leaves empty.

    Dynamic partition overwrite replaces only partitions that receive rows,
    so a bucket whose last transaction moved to another account would keep
    its old files. The marker row makes the overwrite reach that bucket;
    readers skip rows without a transaction id.
    """
    empty = empty_markers(rows, buckets).join(rows.select(BUCKET).distinct(), BUCKET, "left_anti")
    return rows.unionByName(empty.select(*rows.columns))


def empty_markers(like: DataFrame, buckets: list[int]) -> DataFrame:
    """An all-null row with the columns of ``like`` for every bucket in ``buckets``."""
    wanted = like.sparkSession.createDataFrame([(b,) for b in buckets], f"{BUCKET} int")
    return wanted.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != BUCKET else F.col(BUCKET) for f in like.schema.fields])
