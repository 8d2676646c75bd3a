"""Upsert by transaction id and the type 2 profile history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.merge import StaleSnapshotError, delete_cancelled, profile_as_of, scd2_merge, upsert
from ledgerline.schemas import PROFILE_HISTORY_COLUMNS

UTC = dt.timezone.utc
T = dt.datetime(2026, 3, 1, tzinfo=UTC)
ROW = "transaction_id string, amount double, ingestion_timestamp timestamp, kafka_timestamp timestamp"


def test_upsert_rules(spark):
    target = spark.createDataFrame(
        [("keep", 1.0, T, T), ("older_update", 1.0, T + dt.timedelta(hours=1), T), ("tie", 1.0, T, T), ("newer", 1.0, T, T)],
        ROW,
    )
    updates = spark.createDataFrame(
        [
            ("older_update", 2.0, T, T),
            ("tie", 2.0, T, T),
            ("newer", 2.0, T + dt.timedelta(hours=1), T),
            ("new", 2.0, T, T),
            ("new", 3.0, T + dt.timedelta(seconds=1), T),
        ],
        ROW,
    )
    once = upsert(target, updates)
    got = {r["transaction_id"]: r["amount"] for r in once.collect()}
    assert got == {"keep": 1.0, "older_update": 1.0, "tie": 2.0, "newer": 2.0, "new": 3.0}
    twice = upsert(once, updates)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


PROFILE = (
    "account_id string, tx_count bigint, total_amount decimal(18,2), avg_amount double, median_amount double, "
    "stddev_amount double, first_seen timestamp, last_seen timestamp, suspicious_count bigint"
)


def history(spark, rows):
    schema = (
        "account_id string, valid_from timestamp, valid_to timestamp, is_current boolean, tx_count bigint, "
        "total_amount decimal(18,2), avg_amount double, median_amount double, stddev_amount double, "
        "first_seen timestamp, last_seen timestamp, suspicious_count bigint"
    )
    return spark.createDataFrame(rows, schema)


def prof(acc, n):
    from decimal import Decimal

    return (acc, n, Decimal("10.00") * n, 10.0, 10.0, None, T, T, 0)


def test_scd2_closes_changed_opens_new_keeps_rest(spark):
    e = dt.datetime(2026, 4, 1, tzinfo=UTC)
    old = T - dt.timedelta(days=30)
    h = history(
        spark,
        [
            ("changed", old - dt.timedelta(days=10), old, False, *prof("x", 1)[1:]),
            ("changed", old, None, True, *prof("x", 2)[1:]),
            ("same", old, None, True, *prof("x", 3)[1:]),
            ("absent", old, None, True, *prof("x", 4)[1:]),
        ],
    )
    snap = spark.createDataFrame([prof("changed", 5), prof("same", 3), prof("new", 6)], PROFILE)
    out = scd2_merge(h, snap, e)
    assert out.columns == PROFILE_HISTORY_COLUMNS
    rows = sorted((r["account_id"], r["valid_from"], r["valid_to"], r["is_current"], r["tx_count"]) for r in out.collect())
    eu = e.replace(tzinfo=None)
    assert len(rows) == 6
    closed = [r for r in rows if r[0] == "changed" and r[4] == 2][0]
    assert closed[2].replace(tzinfo=None) == eu and closed[3] is False
    opened = [r for r in rows if r[0] in ("changed", "new") and r[3]]
    assert sorted((r[0], r[4]) for r in opened) == [("changed", 5), ("new", 6)]
    assert all(r[1].replace(tzinfo=None) == eu and r[2] is None for r in opened)
    # applying the same snapshot again changes nothing
    again = scd2_merge(out, snap, e)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_scd2_rejects_older_snapshot(spark):
    h = history(spark, [("a", T, None, True, *prof("x", 1)[1:])])
    snap = spark.createDataFrame([prof("a", 2)], PROFILE)
    with pytest.raises(StaleSnapshotError):
        scd2_merge(h, snap, T - dt.timedelta(days=1))


def test_profile_as_of(spark):
    t = dt.datetime(2026, 2, 1, tzinfo=UTC)
    h = history(
        spark,
        [
            ("a", t - dt.timedelta(days=5), t, False, *prof("x", 1)[1:]),
            ("a", t, None, True, *prof("x", 2)[1:]),
            ("b", t - dt.timedelta(days=5), t - dt.timedelta(days=1), False, *prof("x", 3)[1:]),
            ("c", t + dt.timedelta(seconds=1), None, True, *prof("x", 4)[1:]),
        ],
    )
    got = {r["account_id"]: r["tx_count"] for r in profile_as_of(h, t).collect()}
    assert got == {"a": 2}


def test_only_later_cancellations_delete(spark):
    day = "TIMESTAMP '2026-03-0{} 00:00:00'".format
    rows = spark.sql(f"SELECT * FROM VALUES ('a', {day(2)}), ('b', {day(2)}), ('c', {day(2)}), ('d', {day(2)}) t(transaction_id, ingestion_timestamp)")
    cancelled = spark.sql(
        f"SELECT * FROM VALUES ('a', {day(1)}), ('b', {day(2)}), ('c', {day(1)}), ('c', {day(3)}), ('c', {day(3)}), ('x', {day(3)}) t(transaction_id, cancelled_at)"
    )
    left = delete_cancelled(rows, cancelled).collect()
    assert sorted(r["transaction_id"] for r in left) == ["a", "d"]


def test_table_changes_by_hand(spark):
    from ledgerline.operators.merge import AUDITED_FIELDS, table_changes

    nan = float("nan")
    row = {"account_id": "A", "transaction_type": None, "amount": 5.0, "merchant": "m", "category": "food", "event_ts": 1, "lat": nan, "lon": 1.0, "device_id": None, "is_fraud": False}
    schema = "transaction_id string, kafka_timestamp long, account_id string, transaction_type string, amount double, merchant string, category string, event_ts long, lat double, lon double, device_id string, is_fraud boolean"

    def table(rows):
        return spark.createDataFrame([(i, sent, *[(row | changed)[f] for f in AUDITED_FIELDS]) for i, sent, changed in rows], schema)

    before = table([("same", 1, {}), ("resent", 1, {}), ("gone", 1, {}), ("edited", 1, {})])
    after = table([("same", 1, {}), ("resent", 9, {}), ("new", 1, {"amount": 7.0}), ("edited", 1, {"is_fraud": None, "merchant": "M", "amount": 6.0})])
    assert {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in table_changes(before, after).collect()} == {
        ("gone", "delete", None, 5.0, None),
        ("new", "insert", None, None, 7.0),
        ("edited", "update", ("amount", "merchant", "is_fraud"), 5.0, 6.0),
    }


def test_audit_trail_holds_each_change_once(spark, data_root):
    import os
    import zlib

    from ledgerline.config import lake_path
    from ledgerline.plans import jobs

    folder = os.path.join(data_root, "odd")
    first = jobs.audit_silver_changes(spark, folder).count()
    again = jobs.audit_silver_changes(spark, folder).count()
    trail = spark.read.parquet(lake_path(spark, "audit", f"silver_changes-{zlib.crc32(folder.encode()):08x}"))
    assert first == again == trail.count() > 0
