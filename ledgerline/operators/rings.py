"""Rings of accounts that share devices."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components


def device_rings(clean: DataFrame) -> DataFrame:
    """Accounts linked through shared devices, directly or through other accounts.

    Returns ``account_id`` (a-z written as A-Z), ``ring_id`` (the ring's smallest
    account) and ``ring_size``, one row per account in a ring of two or more.
    Every account of a device is linked to the device's smallest one, so a device
    that very many accounts use costs one link for each of them, not one for
    each pair.
    """
    account = F.translate("account_id", string.ascii_lowercase, string.ascii_uppercase)
    pairs = clean.where(F.col("device_id").isNotNull() & F.col("account_id").isNotNull()).select("device_id", account.alias("a")).distinct()
    least = pairs.groupBy("device_id").agg(F.min("a").alias("b"))
    rings = connected_components(pairs.join(least, "device_id").select("a", "b"))
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    return rings.join(sizes, "component").select(F.col("node").alias("account_id"), F.col("component").alias("ring_id"), "ring_size")
