"""Keyed merges: upsert by transaction id and type 2 profile history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import latest_per_key
from ledgerline.schemas import PROFILE_COLUMNS, PROFILE_HISTORY_COLUMNS


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: str = "transaction_id",
    broadcast_max_rows: int = 5_000_000,
) -> DataFrame:
    """Merge ``updates`` into ``target`` by ``key``.

    A key only in the target stays, a key only in the updates is inserted,
    and for a key in both the row with the later (ingestion_timestamp,
    kafka_timestamp) wins, the update winning a tie. Updates are first reduced
    to one row per key the same way. Applying the same updates twice gives the
    same table.

    Target rows whose key is not in the batch pass through an anti-join and
    are never re-ranked. When the batch has at most ``broadcast_max_rows``
    keys (checked by a count), its keys are broadcast so the target is not
    shuffled at all; a larger batch goes through shuffle joins.
    """
    cols = target.columns
    keys = updates.select(key).where(F.col(key).isNotNull()).distinct()
    if keys.count() <= broadcast_max_rows:
        keys = F.broadcast(keys)
    untouched = target.join(keys, key, "left_anti")
    matched = target.join(keys, key, "left_semi")
    both = matched.select(*cols, F.lit(0).alias("__src")).unionByName(updates.select(*cols, F.lit(1).alias("__src")))
    order = [
        F.col("ingestion_timestamp").desc_nulls_last(),
        F.col("kafka_timestamp").desc_nulls_last(),
        F.col("__src").desc(),
        F.col("__tie").desc(),
    ]
    merged = latest_per_key(both, key, order).select(*cols)
    return untouched.select(*cols).unionByName(merged)


def delete_cancelled(target: DataFrame, cancellations: DataFrame, key: str = "transaction_id") -> DataFrame:
    """``target`` without the rows that were cancelled after they were ingested.

    ``cancellations`` holds ``key`` and ``cancelled_at``. A row ingested after
    its last cancellation was sent again and stays.
    """
    last = cancellations.groupBy(F.col(key).alias("__key")).agg(F.max("cancelled_at").alias("__at"))
    return target.join(last, (F.col(key) == F.col("__key")) & (F.col("__at") >= F.col("ingestion_timestamp")), "left_anti")


#: Fields whose change makes a revision of a clean transaction worth an audit entry.
AUDITED_FIELDS = [
    "account_id", "transaction_type", "amount", "merchant", "category", "event_ts", "lat", "lon", "device_id", "is_fraud",
]


def table_changes(before: DataFrame, after: DataFrame, key: str = "transaction_id", fields: Sequence[str] = AUDITED_FIELDS) -> DataFrame:
    """Rows that differ between two states of a clean table.

    Returns ``key``, ``change`` ('insert', 'update' or 'delete'),
    ``changed_fields`` in the order of ``fields`` (updates only), ``amount_before``
    and ``amount_after``. Nulls are equal, and so are NaNs. A row that differs in
    other columns only isn't listed.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col(key), F.struct(*fields).alias(name))

    both = side(before, "old").join(side(after, "new"), key, "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")), F.lit(f)) for f in fields]))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(F.size(differing) > 0, "update")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        key,
        "change",
        F.when(F.col("change") == "update", differing).alias("changed_fields"),
        F.col("old.amount").alias("amount_before"),
        F.col("new.amount").alias("amount_after"),
    )


class StaleSnapshotError(ValueError):
    """Raised when a profile snapshot is not newer than the history."""


def scd2_merge(
    history: DataFrame,
    snapshot: DataFrame,
    effective_at: dt.datetime,
    key: str = "account_id",
    tracked: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Apply a profile snapshot to a type 2 history.

    For each key of the snapshot: with no current row, open a version at
    ``effective_at``; when the current row differs in a tracked column (nulls
    equal), close it at ``effective_at`` and open the snapshot's version; when
    equal, keep it. Every other row stays as it was. A snapshot older than a
    current ``valid_from`` raises :class:`StaleSnapshotError`, and so does one
    of the same time that changes something; replaying the snapshot applied
    last changes nothing.
    """
    eff = F.lit(effective_at).cast("timestamp")
    current = history.where(F.col("is_current"))
    snap = snapshot.select(key, *tracked)
    cur = current.select(key, *[F.col(c).alias(f"__cur_{c}") for c in tracked], F.lit(True).alias("__has_cur"))
    cmp = snap.join(cur, key, "left")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"__cur_{c}"))
    cmp = cmp.withColumn("__action", F.when(F.col("__has_cur").isNull(), F.lit("open")).when(~same, F.lit("replace")))
    changes = cmp.where(F.col("__action").isNotNull())

    # Guard: only a snapshot newer than every open version may change history.
    # The comparison runs in Spark, so it does not depend on Python time zones.
    latest = F.max("valid_from")
    age = current.agg(F.coalesce(latest > eff, F.lit(False)).alias("older"), (latest == eff).alias("same")).first()
    if age["older"] or (age["same"] and not changes.isEmpty()):
        raise StaleSnapshotError(f"snapshot at {effective_at} is not after the latest open version")

    closing = changes.where(F.col("__action") == "replace").select(key, F.lit(True).alias("__close"))
    kept = history.join(closing, key, "left")
    close_now = F.col("is_current") & F.col("__close").isNotNull()
    kept = kept.select(
        key,
        "valid_from",
        F.when(close_now, eff).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(close_now, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        *tracked,
    )
    opened = changes.select(
        key,
        eff.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        *tracked,
    )
    return kept.unionByName(opened).select(*PROFILE_HISTORY_COLUMNS)


def profile_as_of(history: DataFrame, at: dt.datetime, key: str = "account_id") -> DataFrame:
    """Each key's version valid at ``at``: valid_from <= at < valid_to (an
    open version has no end). Keys with no such version are absent."""
    t = F.lit(at).cast("timestamp")
    valid = history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    order = [F.col("valid_from").desc(), F.col("__tie").desc()]
    return latest_per_key(valid.withColumn("__tie", F.lit(0)), key, order).select(*PROFILE_HISTORY_COLUMNS)
