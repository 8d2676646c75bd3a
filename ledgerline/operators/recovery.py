"""Repair of rejected messages whose amount or time is only written in another form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import latest_per_key, shape_clean, with_validity
from ledgerline.operators.messages import to_bronze
from ledgerline.schemas import CLEAN_COLUMNS

#: One JSON number and nothing else.
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
#: A time as dd/MM/yyyy HH:mm:ss.
DAY_FIRST_TIME = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def repair_messages(envelope: DataFrame) -> DataFrame:
    """Every message as a bronze row after repair, with ``was_valid``, ``is_valid`` and ``repairs``.

    A quoted amount that is exactly a JSON number counts as that number, and a
    day-first time as that time in UTC. ``repairs`` names what was changed.
    Message time stands in for ingestion time.
    """
    rows = to_bronze(envelope, ingested_at=F.col("kafka_timestamp"), keep_raw=True)
    before = with_validity(rows).select(*rows.columns, F.col("is_valid").alias("was_valid"))
    # only an amount of the wrong type is null here although the message holds one
    quoted = F.when(F.col("amount").isNull(), F.from_json("raw_value", "amount string").getItem("amount"))
    named = before.withColumn("__quoted", quoted)
    is_number, is_day_first = F.col("__quoted").rlike(JSON_NUMBER), F.col("timestamp").rlike(DAY_FIRST_TIME)
    repaired = named.withColumns(
        {
            "amount": F.when(is_number, F.col("__quoted").try_cast("double")).otherwise(F.col("amount")),
            "timestamp": F.when(is_day_first, F.regexp_replace("timestamp", DAY_FIRST_TIME, "$3-$2-$1T$4Z")).otherwise(F.col("timestamp")),
            "repairs": F.concat_ws(",", F.when(is_number, "amount"), F.when(is_day_first, "timestamp")),
        }
    )
    return with_validity(repaired.drop("__quoted"))


def recovered_transactions(repaired: DataFrame) -> DataFrame:
    """One clean row per transaction that only repaired messages hold, with ``repairs``.

    ``repaired`` comes from :func:`repair_messages`. A transaction with a
    message that needed no repair isn't listed. Of several messages the latest
    counts, then the greatest partition, then the greatest offset.
    """
    order = [F.col("was_valid").desc(), *[F.col(c).desc() for c in ("kafka_timestamp", "partition", "offset")]]
    valid = repaired.where("is_valid").withColumn("__tie", F.lit(0))
    return shape_clean(latest_per_key(valid, order=order).where("NOT was_valid"), ["repairs"]).select(*CLEAN_COLUMNS, "repairs")
