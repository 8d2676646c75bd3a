"""Repaired messages, worked out by hand. All payloads are made up for the test."""

import datetime as dt
import json

import pytest
from ledgerline.operators.recovery import recovered_transactions, repair_messages

T0 = dt.datetime(2026, 3, 1)
ENVELOPE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def payload(tid, amount=5.0, timestamp="2026-03-01T10:00:00", **more):
    return json.dumps({"transaction_id": tid, "account_id": "A", "amount": amount, "timestamp": timestamp, **more})


def messages(spark, payloads):
    rows = [(b"k", None if p is None else p.encode(), "t", i % 2, i, T0 + dt.timedelta(seconds=i // 2)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_what_is_repaired(spark):
    payloads = [
        payload("text amount", "276.96", merchant="x"),
        payload("day first", timestamp="28/02/2026 23:59:59"),
        payload("both", "1e2", "01/03/2026 00:00:00"),
        payload("fine already"),
        payload("no such day", timestamp="30/02/2026 10:00:00"),
        payload("no such hour", timestamp="01/03/2026 25:00:00"),
        payload("money sign", "$5"), payload("space", " 5"), payload("line end", "5\n"), payload("plus", "+5"), payload("zeros", "007"),
        payload("word", "NaN"), payload("too large", "1e999"), payload("negative", "-5"), payload("null", None),
        payload("time too", "5", "yesterday"),
        payload("two objects", "5") + ',"x":1', None, "", "[]",
    ]
    repaired = repair_messages(messages(spark, payloads))
    found = {r["transaction_id"]: (r["amount"], r["event_ts"], r["repairs"]) for r in recovered_transactions(repaired).collect()}
    assert found == {
        "text amount": (276.96, dt.datetime(2026, 3, 1, 10), "amount"),
        "day first": (5.0, dt.datetime(2026, 2, 28, 23, 59, 59), "timestamp"),
        "both": (100.0, dt.datetime(2026, 3, 1), "amount,timestamp"),
    }
    assert repaired.where("NOT is_valid").count() == len(payloads) - 4


@pytest.mark.parametrize(
    ("amounts", "kept"),
    [(["1", "2", "3"], 3.0), (["1", "2"], 2.0), (["1", 2.0, "3"], None), (["4", "4", "4", "4"], 4.0)],
)
def test_one_row_per_transaction(spark, amounts, kept):
    repaired = repair_messages(messages(spark, [payload("a", a) for a in amounts]))
    assert [r["amount"] for r in recovered_transactions(repaired).collect()] == ([] if kept is None else [kept])
