"""Schemas and column lists of every layer.

The payload is the JSON object a producer sends for one card or account
transaction; the envelope is what a message source hands over (the columns of
Spark's Kafka source); bronze is the payload flattened next to its lineage;
silver (``transactions_cleaned``) is one validated row per transaction with
its features; gold holds the published aggregates.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten payload fields, in the order producers write them.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("device_id", T.StringType()),
        T.StructField("is_fraud", T.BooleanType()),
    ]
)
PAYLOAD_COLUMNS = [f.name for f in PAYLOAD_SCHEMA.fields]

# Columns of a message as Spark's Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LINEAGE_COLUMNS = ["kafka_timestamp", "ingestion_timestamp", "source"]
INGESTION_DATE_COLUMNS = ["ingestion_year", "ingestion_month", "ingestion_day"]
BRONZE_COLUMNS = PAYLOAD_COLUMNS + LINEAGE_COLUMNS + INGESTION_DATE_COLUMNS

# One validated row per transaction.
CLEAN_COLUMNS = [
    "transaction_id",
    "account_id",
    "transaction_type",
    "amount",
    "merchant",
    "category",
    "event_ts",
    "event_date",
    "lat",
    "lon",
    "device_id",
    "is_fraud",
    "kafka_timestamp",
    "ingestion_timestamp",
    "hour_of_day",
    "day_of_week",
]

# Features added on top of the clean columns to make the silver table.
FEATURE_COLUMNS = [
    "seconds_since_previous",
    "tx_count_24h",
    "merchant_category",
    "account_avg_amount",
    "account_median_amount",
    "is_amount_outlier",
    "distance_km",
    "is_impossible_travel",
    "is_suspicious",
]
SILVER_COLUMNS = CLEAN_COLUMNS + FEATURE_COLUMNS

# The eight tracked columns of an account profile.
PROFILE_COLUMNS = [
    "tx_count",
    "total_amount",
    "avg_amount",
    "median_amount",
    "stddev_amount",
    "first_seen",
    "last_seen",
    "suspicious_count",
]
PROFILE_HISTORY_COLUMNS = ["account_id", "valid_from", "valid_to", "is_current"] + PROFILE_COLUMNS

# Allowed values of the payload's enumerations, as producers send them.
TRANSACTION_TYPES = ["debit", "credit", "transfer"]
CATEGORIES = [
    "food",
    "transport",
    "entertainment",
    "utilities",
    "shopping",
    "health",
    "education",
    "bills",
    "investment",
]

# Money is summed exactly at two decimals.
MONEY = T.DecimalType(18, 2)
