"""Every version of every transaction, with the time in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import row_hash, shape_clean, valid_rows

VERSION_COLUMNS = [
    "account_id", "transaction_type", "amount", "merchant", "category", "event_ts", "lat", "lon", "device_id", "is_fraud",
]


def transaction_history(bronze: DataFrame, revised: DataFrame, cancellations: DataFrame) -> DataFrame:
    """The longest spans [``valid_from``, ``valid_to``) in which a transaction kept its values.

    A transaction takes the values of the copy ingested last (then the latest
    message time, then a row of ``revised``), until a newer copy arrives or it
    is cancelled; a copy that arrives after a cancellation brings it back.
    ``valid_to`` is null while a version still holds. Copies ingested at one
    time are cut to one before the windows, which see one transaction at a time.
    """
    def copies(rows: DataFrame, priority: int) -> DataFrame:
        valid = valid_rows(rows)
        return shape_clean(valid.withColumn("__order", F.struct("kafka_timestamp", F.lit(priority).alias("p"), row_hash(valid).alias("h"))), ["__order"])

    both = copies(bronze, 0).unionByName(copies(revised, 1))
    newest = both.groupBy("transaction_id", F.unix_micros("ingestion_timestamp").alias("us")).agg(
        F.max_by(F.struct(*VERSION_COLUMNS), "__order").alias("values")
    )
    cancelled = cancellations.select("transaction_id", F.unix_micros("cancelled_at").alias("us"), F.lit(None).cast(newest.schema["values"].dataType).alias("values")).distinct()
    events = newest.unionByName(cancelled)

    by_time = Window.partitionBy("transaction_id").orderBy("us")
    is_copy = F.col("values").isNotNull()
    ends = F.least(
        F.min(F.when(~is_copy, F.col("us"))).over(by_time.rangeBetween(0, Window.unboundedFollowing)),
        F.min(F.when(is_copy, F.col("us"))).over(by_time.rangeBetween(1, Window.unboundedFollowing)),
    )
    forever = F.lit((1 << 63) - 1)
    spans = events.withColumn("end", F.coalesce(ends, forever)).where(is_copy & (F.col("end") > F.col("us")))
    goes_on = F.lag("values").over(by_time).eqNullSafe(F.col("values")) & (F.lag("end").over(by_time) == F.col("us"))
    begins = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    numbered = spans.withColumn("begins", begins).withColumn("version", F.sum("begins").over(by_time))
    versions = numbered.groupBy("transaction_id", "version").agg(
        F.min("us").alias("start"), F.max("end").alias("end"), F.min_by("values", "us").alias("values")
    )
    return versions.select(
        "transaction_id",
        F.timestamp_micros("start").alias("valid_from"),
        F.timestamp_micros(F.nullif("end", forever)).alias("valid_to"),
        "values.*",
    )
