"""Publishing clean transactions as messages round-trips through the
bronze parser exactly."""

import os

from pyspark.sql import functions as F

from frames import normalised
from ledgerline.operators.cleaning import clean_transactions
from ledgerline.operators.messages import to_bronze
from ledgerline.plans import jobs
from ledgerline.sources.publish import encode_transactions


def test_round_trip(spark, data_root):
    folder = os.path.join(data_root, "odd")
    clean = jobs.clean(spark, folder)
    msgs = encode_transactions(clean)
    assert msgs.columns == ["key", "value"]
    env = msgs.select(
        "key",
        "value",
        F.lit("transactions_raw").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    parsed = to_bronze(env)
    cols = ["transaction_id", "account_id", "transaction_type", "amount", "merchant", "category", "device_id", "is_fraud"]
    back = parsed.select(*cols, F.col("location")["lat"].alias("lat"), F.col("location")["lon"].alias("lon"),
                         "timestamp")
    again = clean_transactions(parsed.withColumn("ingestion_timestamp", F.col("kafka_timestamp")))
    assert normalised([tuple(r) for r in back.select(*cols, "lat", "lon").collect()]) == normalised(
        [tuple(r) for r in clean.select(*cols, "lat", "lon").collect()]
    )
    assert normalised([tuple(r) for r in again.select("transaction_id", "event_ts").collect()]) == normalised(
        [tuple(r) for r in clean.select("transaction_id", "event_ts").collect()]
    )
    assert back.where(~F.col("timestamp").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$")).count() == 0
    keys = msgs.select(F.decode("key", "UTF-8").alias("k")).collect()
    assert sorted(r["k"] for r in keys) == sorted(r["account_id"] for r in clean.select("account_id").collect())
