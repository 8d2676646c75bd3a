"""Encode transactions as topic messages and send them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.topic import TOPIC

# Producer settings of the transaction topic: wait for all replicas, retry
# three times, compress batches with gzip.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.compression.type": "gzip",
}


def encode_transactions(clean: DataFrame) -> DataFrame:
    """Clean transactions as (key, value) messages in the producer's shape.

    key is the account id as UTF-8; value is one JSON object with the ten
    payload fields, the event time written in UTC as
    ``yyyy-MM-ddTHH:mm:ss.ffffff`` and the location as ``{"lat", "lon"}``.
    Parsing the value with the bronze rules gives back the row's values.
    """
    # counted from the epoch, as wall-clock times of the session's zone may not exist or repeat
    micros = F.unix_micros("event_ts")
    second = F.make_dt_interval(secs=F.floor(micros / 1_000_000).cast("decimal(18,6)"))
    whole = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + second).cast("string")
    utc_text = F.concat_ws(".", F.replace(whole, F.lit(" "), F.lit("T")), F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"))

    def coordinate(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    payload = F.struct(
        "transaction_id",
        "account_id",
        "transaction_type",
        "amount",
        "merchant",
        "category",
        F.when(micros.isNotNull(), utc_text).alias("timestamp"),
        F.create_map(F.lit("lat"), coordinate("lat"), F.lit("lon"), coordinate("lon")).alias("location"),
        "device_id",
        "is_fraud",
    )
    return clean.select(
        F.encode(F.col("account_id"), "UTF-8").alias("key"),
        F.encode(F.to_json(payload), "UTF-8").alias("value"),
    )


def publish_transactions(
    clean: DataFrame,
    sink: str,
    fmt: str = "parquet",
    topic: str = TOPIC,
    mode: str = "append",
) -> None:
    """Send encoded transactions to the topic (``fmt='kafka'``, ``sink`` the
    bootstrap servers) or write the key and value rows to a folder."""
    messages = encode_transactions(clean)
    if fmt == "kafka":
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", sink)
            .option("topic", topic)
            .options(**PRODUCER_OPTIONS)
            .save()
        )
        return
    messages.write.format(fmt).mode(mode).save(sink)
