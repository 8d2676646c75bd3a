"""What late and corrected transactions cost: rows whose features they change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.functions.timefmt import MICROS_PER_HOUR
from ledgerline.operators.cleaning import clean_transactions, shape_clean, valid_rows
from ledgerline.sources.tables import materialize

#: Fields whose change makes a resent transaction a correction.
VERSION_FIELDS = ["transaction_id", "account_id", "event_ts", "amount", "lat", "lon"]


def _two_latest(rows: DataFrame, window: WindowSpec, upto: int) -> DataFrame:
    """Add ``first`` and ``second``: the greatest two of all ``top`` and ``next`` up to a row of the window.

    The second greatest is the greatest of what each row's top had to beat, or was beaten by.
    """
    so_far = window.rowsBetween(Window.unboundedPreceding, upto)
    before = F.max("top").over(window.rowsBetween(Window.unboundedPreceding, -1))
    beaten = rows.withColumn("__before", before).withColumn(
        "__beaten", F.greatest("next", F.when(F.col("__before").isNotNull() & F.col("top").isNotNull(), F.least("top", "__before")))
    )
    return beaten.withColumns({"first": F.max("top").over(so_far), "second": F.max("__beaten").over(so_far)}).drop("__before", "__beaten")


def late_row_feature_changes(bronze: DataFrame, chunk_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per event day: clean rows, and those whose features had to be computed again.

    That is so for a row when another transaction of its account, at or before
    its event time, arrived or was corrected after the row itself had arrived.
    So each row needs the latest arrival among the account's transactions up
    to its time, its own left out: the greater one of the latest two that
    isn't its own. These are kept along each account's chunk of time, and
    carried from chunk to chunk in a table of one row per chunk, so a busy
    account never is one task.
    """
    arrived = F.min(F.unix_micros("ingestion_timestamp")).alias("arrived")
    versions = materialize(shape_clean(valid_rows(bronze)).groupBy(*VERSION_FIELDS).agg(arrived), "versions")
    latest = versions.groupBy("transaction_id").agg(F.max("arrived").alias("latest"))
    account = versions.groupBy("account_id", "transaction_id").agg(F.min(F.unix_micros("event_ts")).alias("us"))
    no_row = F.lit(None).cast("struct<latest: bigint, transaction_id: string>")
    entries = account.join(latest, "transaction_id").select(
        "account_id", "us", "transaction_id", F.lit(0).alias("kind"), F.struct("latest", "transaction_id").alias("top"),
        F.lit(None).cast("bigint").alias("arrived"), F.lit(None).cast("date").alias("event_date"),
    )

    clean = clean_transactions(bronze).select(*VERSION_FIELDS, "event_date").alias("c")
    same: Column = F.lit(True)
    for field in VERSION_FIELDS:
        same = same & F.col(f"c.{field}").eqNullSafe(F.col(f"v.{field}"))
    rows = clean.join(versions.alias("v"), same).select(
        "c.account_id", F.unix_micros("c.event_ts").alias("us"), "c.transaction_id", F.lit(1).alias("kind"), no_row.alias("top"),
        "v.arrived", "c.event_date",
    )

    events = entries.unionByName(rows).withColumns({"chunk": F.floor(F.col("us") / F.lit(chunk_micros)), "next": no_row})
    in_chunk = _two_latest(events, Window.partitionBy("account_id", "chunk").orderBy("us", "kind", "transaction_id"), 0)
    in_chunk = materialize(in_chunk.drop("top", "next"), "arrivals")
    chunks = in_chunk.groupBy("account_id", "chunk").agg(F.max("first").alias("top"), F.max("second").alias("next"))
    carried = _two_latest(chunks, Window.partitionBy("account_id").orderBy("chunk"), -1)
    carried = carried.select("account_id", "chunk", F.col("first").alias("first_before"), F.col("second").alias("second_before"))

    candidates = F.array("first", "second", "first_before", "second_before")
    newer = F.exists(candidates, lambda c: (c["transaction_id"] != F.col("transaction_id")) & (c["latest"] > F.col("arrived")))
    judged = in_chunk.where("kind = 1").join(carried, ["account_id", "chunk"])
    return judged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("tx_count"), F.count_if(F.coalesce(newer, F.lit(False))).alias("recomputed_count")
    )
