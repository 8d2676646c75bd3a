"""Validation and de-duplication of bronze rows.

A bronze row is valid when it has a transaction id and an account id, a
finite amount above zero, and an event time that parses (see
``functions.timefmt``). Among valid rows with the same transaction id the one
ingested last wins (latest ingestion time, then latest message time, then a
hash of the payload so the choice is the same on every run).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timefmt import parse_event_time, utc_date, utc_day_of_week, utc_hour
from ledgerline.schemas import CLEAN_COLUMNS, PAYLOAD_COLUMNS


_INF = float("inf")


def bad_amount(amount: Column) -> Column:
    """Null, NaN, infinite or not above zero (NaN > 0 is true in Spark)."""
    return amount.isNull() | F.isnan(amount) | (amount == F.lit(_INF)) | (amount <= F.lit(0.0))


def with_validity(bronze: DataFrame) -> DataFrame:
    """Add event_ts and one boolean per validation rule, plus is_valid."""
    df = bronze.withColumn("event_ts", parse_event_time(F.col("timestamp")))
    df = df.withColumns(
        {
            "missing_transaction_id": F.col("transaction_id").isNull(),
            "missing_account_id": F.col("account_id").isNull(),
            "bad_amount": bad_amount(F.col("amount")),
            "bad_timestamp": F.col("event_ts").isNull(),
        }
    )
    return df.withColumn(
        "is_valid",
        ~(F.col("missing_transaction_id") | F.col("missing_account_id") | F.col("bad_amount") | F.col("bad_timestamp")),
    )


REQUIRED_FIELDS = ["transaction_id", "account_id", "amount", "timestamp"]


def keep_required_fields(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows with a null in any required field.

    Written as plain not-null predicates (``dropna`` compiles to a predicate
    the Parquet reader cannot take), so on a stored table they reach the scan
    as pushed filters.
    """
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def keep_positive_amounts(df: DataFrame) -> DataFrame:
    """Keep finite amounts above zero (NaN > 0 is true in Spark, so NaN and
    infinity are excluded explicitly)."""
    return df.where((F.col("amount") > F.lit(0.0)) & ~F.isnan("amount") & (F.col("amount") != F.lit(_INF)))


def add_event_time(df: DataFrame) -> DataFrame:
    """Add event_ts read from the payload timestamp; rows whose text does not
    parse get null."""
    return df.withColumn("event_ts", parse_event_time(F.col("timestamp")))


def valid_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows that pass every rule, with event_ts added."""
    df = keep_positive_amounts(keep_required_fields(bronze))
    return add_event_time(df).where(F.col("event_ts").isNotNull())


def row_hash(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """64-bit hash of a row's values, used only to break exact ties so the
    same row wins on every run. Maps are hashed through their JSON text."""
    names = list(cols) if cols else [c for c in df.columns if not c.startswith("__")]
    types = dict(df.dtypes)
    parts = [F.to_json(F.col(c)) if types[c].startswith("map") else F.col(c) for c in names]
    return F.xxhash64(*parts)


def latest_per_key(
    df: DataFrame,
    key: str = "transaction_id",
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep one row per ``key``: the first in ``order`` (newest first by default).

    A window ranked inside hash partitions of the key: one exchange on the key
    and one sort. Because only the first row per key is kept, Spark adds a
    partial window group limit before the exchange, so even a key with a huge
    group of copies is cut to one row per map task before it is shuffled.
    """
    if order is None:
        order = [
            F.col("ingestion_timestamp").desc_nulls_last(),
            F.col("kafka_timestamp").desc_nulls_last(),
            F.col("__tie").desc(),
        ]
    w = Window.partitionBy(key).orderBy(*order)
    with_tie = df if "__tie" in df.columns else df.withColumn("__tie", row_hash(df))
    return with_tie.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank", "__tie")


def add_time_features(df: DataFrame) -> DataFrame:
    """Add event_date, hour_of_day and day_of_week (1 = Sunday), all in UTC."""
    ts = F.col("event_ts")
    return df.withColumns(
        {"event_date": utc_date(ts), "hour_of_day": utc_hour(ts), "day_of_week": utc_day_of_week(ts)}
    )


def shape_clean(valid: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Project kept rows to the clean-transaction columns (plus ``extra``)."""
    df = add_time_features(valid).withColumns(
        {"lat": F.col("location").getItem("lat"), "lon": F.col("location").getItem("lon")}
    )
    return df.select(*CLEAN_COLUMNS, *extra)


def clean_transactions(bronze: DataFrame) -> DataFrame:
    """Validate bronze rows, read event time, keep one row per transaction.

    Validation comes first, then de-duplication, so an invalid newer copy
    never hides a valid older one.
    """
    return shape_clean(latest_per_key(valid_rows(bronze))).select(*CLEAN_COLUMNS)


def invalid_transactions(bronze: DataFrame) -> DataFrame:
    """Bronze rows that break at least one rule, with a flag per rule."""
    df = with_validity(bronze).where(~F.col("is_valid"))
    return df.select(
        "transaction_id",
        "account_id",
        "amount",
        "timestamp",
        "kafka_timestamp",
        "ingestion_timestamp",
        "missing_transaction_id",
        "missing_account_id",
        "bad_amount",
        "bad_timestamp",
    )


def duplicate_transactions(bronze: DataFrame) -> DataFrame:
    """Transaction ids that occur in more than one valid bronze row.

    copies counts the rows; distinct_payloads the different payloads among
    them (nulls equal, NaN equal to NaN, location by its lat and lon).
    """
    valid = valid_rows(bronze)
    payload_key = F.struct(
        *[
            F.struct(F.col("location").getItem("lat").alias("lat"), F.col("location").getItem("lon").alias("lon")).alias(
                "location"
            )
            if c == "location"
            else F.col(c)
            for c in PAYLOAD_COLUMNS
        ]
    )
    per_payload = valid.groupBy("transaction_id", payload_key.alias("p")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )
    return (
        per_payload.groupBy("transaction_id")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("distinct_payloads"),
            F.min("first_ingested").alias("first_ingested"),
            F.max("last_ingested").alias("last_ingested"),
        )
        .where(F.col("copies") > 1)
        .select(
            "transaction_id",
            F.col("copies").cast("bigint").alias("copies"),
            F.col("distinct_payloads").cast("bigint").alias("distinct_payloads"),
            "first_ingested",
            "last_ingested",
        )
    )
