"""Message-level operators: decode the topic, land bronze, inspect messages.

Each function takes a DataFrame of envelopes (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``) as batch or stream and returns a
DataFrame; none of them shuffles unless it aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import amount_text, money_sum
from ledgerline.functions.payload import decode_utf8, is_json_object, with_parsed_payload
from ledgerline.functions.timefmt import (
    MICROS_PER_SECOND,
    parse_event_time,
    utc_date,
    utc_day,
    utc_month,
    utc_year,
)
from ledgerline.schemas import BRONZE_COLUMNS, PAYLOAD_COLUMNS


def parse_messages(envelope: DataFrame, json_text: bool = False) -> DataFrame:
    """Decode every message, keeping its raw text, key and position.

    Columns: partition, offset, key_text, raw_value, the ten payload fields,
    kafka_timestamp and is_corrupt (payload that is not one JSON object, or a
    field of the wrong JSON type; never set for a null or empty value).
    """
    df = envelope.select(
        F.col("partition"),
        F.col("offset"),
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("raw_value"),
        F.col("timestamp").alias("kafka_timestamp"),
    )
    df = with_parsed_payload(df, "raw_value", "data", json_text)
    return df.select(
        "partition",
        "offset",
        "key_text",
        "raw_value",
        *[F.col(f"data.{c}").alias(c) for c in PAYLOAD_COLUMNS],
        "kafka_timestamp",
        F.coalesce(F.col("data.is_corrupt"), F.lit(False)).alias("is_corrupt"),
    )


_RAW_COLUMNS = ["key_text", "raw_value", "partition", "offset"]


def parse_transactions(envelope: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Decode each message's value by the fixed payload schema into ``data``.

    The message time is kept as kafka_timestamp. With ``keep_raw`` the key
    and value text, partition and offset are kept as well; by default they
    are dropped, as bronze stores only the payload and its lineage.
    """
    df = envelope.select(
        decode_utf8("value").alias("raw_value"),
        F.col("timestamp").alias("kafka_timestamp"),
        *([decode_utf8("key").alias("key_text"), "partition", "offset"] if keep_raw else []),
    )
    df = with_parsed_payload(df, "raw_value", "data")
    return df if keep_raw else df.drop("raw_value")


def flatten_payload(parsed: DataFrame) -> DataFrame:
    """Lift the payload fields to top-level columns (``location`` stays a map)."""
    rest = [c for c in parsed.columns if c != "data"]
    return parsed.select(*[F.col(f"data.{c}").alias(c) for c in PAYLOAD_COLUMNS], *rest)


def add_lineage(df: DataFrame, source: str = "kafka", ingested_at: Column | None = None) -> DataFrame:
    """Add ingestion_timestamp (by default the time the micro-batch runs) and
    the source tag, next to the message time already present."""
    ingested = ingested_at if ingested_at is not None else F.current_timestamp()
    return df.withColumns({"ingestion_timestamp": ingested, "source": F.lit(source)})


def add_ingestion_date(df: DataFrame) -> DataFrame:
    """Add the UTC year, month and day of ingestion: bronze's partition columns."""
    ts = F.col("ingestion_timestamp")
    return df.withColumns({"ingestion_year": utc_year(ts), "ingestion_month": utc_month(ts), "ingestion_day": utc_day(ts)})


def to_bronze(
    envelope: DataFrame,
    ingested_at: Column | None = None,
    source: str = "kafka",
    keep_raw: bool = False,
) -> DataFrame:
    """Parse envelopes into bronze rows: payload, lineage and ingestion date.

    The ten payload fields are followed by kafka_timestamp (message time),
    ingestion_timestamp (``ingested_at``, by default the time the micro-batch
    runs), source, and the UTC year, month and day of ingestion, which are the
    table's partition columns. With ``keep_raw`` the message key, raw text,
    partition and offset are kept as well.
    """
    df = flatten_payload(parse_transactions(envelope, keep_raw))
    df = add_ingestion_date(add_lineage(df, source, ingested_at))
    return df.select(*BRONZE_COLUMNS, *(_RAW_COLUMNS if keep_raw else []))


def corrupt_messages(envelope: DataFrame) -> DataFrame:
    """Messages whose payload cannot be used as sent, with the reason.

    reason is null_value, empty_value, not_an_object (not one complete JSON
    object) or bad_field_type (an object with a field of the wrong type).
    ``{}`` is not corrupt. The JSON-object check runs only on flagged rows.
    """
    parsed = parse_messages(envelope)
    raw = F.col("raw_value")
    bad = raw.isNull() | (raw == F.lit("")) | F.col("is_corrupt")
    reason = (
        F.when(raw.isNull(), F.lit("null_value"))
        .when(raw == F.lit(""), F.lit("empty_value"))
        .when(~is_json_object(raw), F.lit("not_an_object"))
        .otherwise(F.lit("bad_field_type"))
    )
    return parsed.where(bad).select(
        "partition", "offset", "key_text", "raw_value", "kafka_timestamp", reason.alias("reason")
    )


def transaction_feed(envelope: DataFrame, only_fraud: bool = False) -> DataFrame:
    """Messages as the console consumer shows them.

    One row per message whose payload has a transaction id: seven payload
    fields, the amount as 'R$ 0.00' text and fraud_alert for labelled fraud.
    """
    parsed = parse_messages(envelope).where(F.col("transaction_id").isNotNull())
    feed = parsed.select(
        "partition",
        "offset",
        "transaction_id",
        "account_id",
        "transaction_type",
        amount_text(F.col("amount")).alias("amount_text"),
        "merchant",
        "category",
        "timestamp",
        F.coalesce(F.col("is_fraud"), F.lit(False)).alias("fraud_alert"),
    )
    return feed.where(F.col("fraud_alert")) if only_fraud else feed


def fraud_tally_columns(total: Column, fraud: Column) -> list[Column]:
    """total, fraud_count and fraud_pct (exact, one decimal, halves to even)."""
    pct = F.bround(F.try_divide(fraud.cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)")), 1)
    return [
        total.cast("bigint").alias("total"),
        fraud.cast("bigint").alias("fraud_count"),
        pct.cast("double").alias("fraud_pct"),
    ]


def fraud_tally(envelope: DataFrame) -> DataFrame:
    """All messages, those labelled fraud and their percentage (one row).

    A null or missing label counts as not fraud; the percentage is null when
    there are no messages.
    """
    counts = parse_messages(envelope).agg(
        F.count(F.lit(1)).alias("t"), F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("f")
    )
    return counts.select(*fraud_tally_columns(F.col("t"), F.col("f")))


def arrival_lag_by_day(envelope: DataFrame) -> DataFrame:
    """How late messages arrive after their event time, per UTC event day.

    lag = message time - event time in seconds (microsecond precision, may be
    negative). Messages whose event time does not parse are left out.
    """
    parsed = parse_messages(envelope).select(
        "kafka_timestamp", parse_event_time(F.col("timestamp")).alias("event_ts")
    )
    parsed = parsed.where(F.col("event_ts").isNotNull())
    lag = (F.unix_micros("kafka_timestamp") - F.unix_micros("event_ts")) / F.lit(float(MICROS_PER_SECOND))
    return (
        parsed.select(utc_date(F.col("event_ts")).alias("event_date"), lag.alias("lag"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.avg("lag").alias("avg_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
            F.min("lag").alias("min_lag_seconds"),
            F.count_if(F.col("lag") < 0).alias("ahead_messages"),
        )
    )


def partition_balance(envelope: DataFrame) -> DataFrame:
    """How messages and keys spread over topic partitions.

    Per partition: messages, distinct non-null keys, null keys, the key with
    the most messages (ties to the smallest key bytes), its count and share.
    Counting per (partition, key) is a partial aggregation, so a hot key is
    combined map-side and never lands whole in one task.
    """
    per_key = envelope.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.groupBy("partition").agg(
        F.sum("n").alias("messages"),
        F.count("key").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.max(F.when(F.col("key").isNotNull(), F.col("n"))).alias("top_n"),
    )
    top = (
        per_key.where(F.col("key").isNotNull())
        .join(totals.select("partition", "top_n"), "partition")
        .where(F.col("n") == F.col("top_n"))
        .groupBy("partition")
        .agg(F.min("key").alias("top_key_bytes"))
    )
    out = totals.join(top, "partition", "left")
    return out.select(
        "partition",
        F.col("messages").cast("bigint").alias("messages"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        F.col("null_keys").cast("bigint").alias("null_keys"),
        decode_utf8("top_key_bytes").alias("top_key"),
        F.coalesce(F.col("top_n"), F.lit(0)).cast("bigint").alias("top_key_messages"),
        F.try_divide(F.coalesce(F.col("top_n"), F.lit(0)).cast("double"), F.col("messages").cast("double")).alias(
            "top_key_share"
        ),
    )


def preview_messages(envelope: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` messages in (partition, offset) order."""
    return (
        envelope.select(
            "partition",
            "offset",
            F.col("timestamp").alias("kafka_timestamp"),
            decode_utf8("key").alias("key_text"),
            decode_utf8("value").alias("raw_value"),
        )
        .orderBy("partition", "offset")
        .limit(n)
    )


def message_count(envelope: DataFrame) -> DataFrame:
    """Number of messages held, as one row."""
    return envelope.agg(F.count(F.lit(1)).alias("message_count"))


def messages_as_bronze(envelope: DataFrame) -> DataFrame:
    """Parsed messages shaped like bronze rows, message time standing in for
    ingestion time; lets the clean-up rules run straight on the topic."""
    return to_bronze(envelope, ingested_at=F.col("kafka_timestamp"))


def daily_from_messages(clean: DataFrame) -> DataFrame:
    """Per UTC event day: transactions, exact total amount, labelled frauds."""
    return clean.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("tx_count"),
        money_sum(F.col("amount")).alias("total_amount"),
        F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("labelled_fraud_count"),
    )
