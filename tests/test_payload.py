"""Payload decoding and bronze validation on hand-made messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerline.operators.cleaning import clean_transactions, invalid_transactions
from ledgerline.operators.messages import corrupt_messages, fraud_tally, parse_messages, to_bronze, transaction_feed
from ledgerline.schemas import BRONZE_COLUMNS, ENVELOPE_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def envelope(spark, values, keys=None):
    rows = []
    for i, v in enumerate(values):
        key = None if keys is None else keys[i]
        rows.append(
            (
                None if key is None else key.encode(),
                None if v is None else v.encode(),
                "transactions_raw",
                0,
                i,
                T0 + dt.timedelta(seconds=i),
                0,
            )
        )
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


# Deliberately broken and mistyped payloads, made up for this test.
CASES = [
    ('{"transaction_id":"a","amount":5,"location":{"lat":1,"lon":2.5},"zz":1}', dict(transaction_id="a", amount=5.0), False),
    ("{bad", dict(transaction_id=None), True),
    ("null", dict(transaction_id=None), True),
    ('[{"transaction_id":"x"}]', dict(transaction_id=None), True),
    ("{}", dict(transaction_id=None), False),
    ("", dict(transaction_id=None), False),
    (None, dict(transaction_id=None), False),
    ('{"transaction_id":"b","amount":"abc","is_fraud":true}', dict(transaction_id="b", amount=None, is_fraud=True), True),
    ('{"transaction_id":"c","amount":"12.5"}', dict(transaction_id="c", amount=None), True),
    ('{"transaction_id":"n","amount":"NaN"}', dict(transaction_id="n", amount=None), True),
    ('{"transaction_id":"d","amount":NaN}', dict(transaction_id="d"), False),
    ('{"transaction_id":"e","account_id":"QB","amount":12.5,"merchant":"Lo', dict(transaction_id=None, account_id=None), True),
    ('{"transaction_id":"f","location":"here"}', dict(transaction_id="f", location=None), True),
    ('{"transaction_id":"k","merchant":"Caf\\u00e9"}', dict(transaction_id="k", merchant="Café"), False),
    ('{"transaction_id":7,"account_id":"A","merchant":true,"category":{"a":1},"amount":3}', dict(transaction_id=None, merchant=None, category=None, account_id="A", amount=3.0), True),
    ('{"transaction_id":"m","device_id":null,"timestamp":"x"}', dict(transaction_id="m", device_id=None, timestamp="x"), False),
]


def test_parse_rules(spark):
    rows = parse_messages(envelope(spark, [c[0] for c in CASES])).orderBy("offset").collect()
    for (raw, expect, corrupt), row in zip(CASES, rows):
        assert row["raw_value"] == raw
        assert row["is_corrupt"] is corrupt, raw
        for k, v in expect.items():
            assert row[k] == v, (raw, k, row[k])
    nan_row = rows[10]
    assert nan_row["amount"] != nan_row["amount"]
    assert rows[0]["location"] == {"lat": 1.0, "lon": 2.5}


def test_corrupt_reasons(spark):
    env = envelope(spark, [c[0] for c in CASES])
    reasons = {r["offset"]: r["reason"] for r in corrupt_messages(env).collect()}
    assert reasons == {
        1: "not_an_object",
        2: "not_an_object",
        3: "not_an_object",
        5: "empty_value",
        6: "null_value",
        7: "bad_field_type",
        8: "bad_field_type",
        9: "bad_field_type",
        11: "not_an_object",
        12: "bad_field_type",
        14: "bad_field_type",
    }


def test_feed_and_tally(spark):
    values = [
        '{"transaction_id":"a","amount":1234.5,"is_fraud":true}',
        '{"transaction_id":"b","amount":-3.456}',
        '{"transaction_id":"c","amount":NaN,"is_fraud":null}',
        '{"amount":1.0,"is_fraud":true}',
    ]
    env = envelope(spark, values)
    feed = {r["transaction_id"]: r for r in transaction_feed(env).collect()}
    assert set(feed) == {"a", "b", "c"}
    assert feed["a"]["amount_text"] == "R$ 1234.50" and feed["a"]["fraud_alert"] is True
    assert feed["b"]["amount_text"] == "R$ -3.46" and feed["b"]["fraud_alert"] is False
    assert feed["c"]["amount_text"] is None
    tally = fraud_tally(env).first()
    assert (tally["total"], tally["fraud_count"], tally["fraud_pct"]) == (4, 2, 50.0)


def test_tally_of_nothing_has_null_share(spark):
    tally = fraud_tally(envelope(spark, [])).first()
    assert (tally["total"], tally["fraud_count"], tally["fraud_pct"]) == (0, 0, None)


def test_tally_rounds_half_to_even(spark):
    # 1 of 16 is 6.25 %, which rounds to 6.2; 3 of 16 is 18.75 %, to 18.8
    values = ['{"is_fraud":true}'] + ['{"is_fraud":false}'] * 15
    assert fraud_tally(envelope(spark, values)).first()["fraud_pct"] == 6.2
    values = ['{"is_fraud":true}'] * 3 + ['{"is_fraud":false}'] * 13
    assert fraud_tally(envelope(spark, values)).first()["fraud_pct"] == 18.8


def bronze_of(spark, payloads):
    env = envelope(spark, payloads)
    return to_bronze(env, ingested_at=F.col("kafka_timestamp"))


def test_bronze_columns_and_dates(spark):
    b = bronze_of(spark, ['{"transaction_id":"a"}'])
    assert b.columns == BRONZE_COLUMNS
    r = b.first()
    assert (r["ingestion_year"], r["ingestion_month"], r["ingestion_day"], r["source"]) == (2026, 3, 1, "kafka")


@pytest.mark.parametrize(
    "amount,ok",
    [("0", False), ("-1", False), ("NaN", False), ("1e400", False), ("null", False), ("0.01", True)],
)
def test_amount_validity(spark, amount, ok):
    p = '{"transaction_id":"a","account_id":"A","amount":%s,"timestamp":"2026-03-01T10:00:00"}' % amount
    assert clean_transactions(bronze_of(spark, [p])).count() == (1 if ok else 0)


@pytest.mark.parametrize(
    "text,utc",
    [
        ("2026-03-07T10:15:30", dt.datetime(2026, 3, 7, 10, 15, 30)),
        ("2026-03-07T10:15:30.123456Z", dt.datetime(2026, 3, 7, 10, 15, 30, 123456)),
        ("2026-03-07T22:15:30-03:00", dt.datetime(2026, 3, 8, 1, 15, 30)),
        ("07/03/2026 10:15:30", None),
        ("2026-03-07", None),
    ],
)
def test_event_time_forms(spark, text, utc):
    p = '{"transaction_id":"a","account_id":"A","amount":1,"timestamp":"%s"}' % text
    rows = clean_transactions(bronze_of(spark, [p])).collect()
    if utc is None:
        assert rows == []
        bad = invalid_transactions(bronze_of(spark, [p])).first()
        assert bad["bad_timestamp"] is True
    else:
        got = rows[0]["event_ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert got == utc


def test_time_parts_in_utc(spark):
    p = '{"transaction_id":"a","account_id":"A","amount":1,"timestamp":"2026-01-04T10:15:30"}'
    r = clean_transactions(bronze_of(spark, [p])).first()
    # 2026-01-04 is a Sunday
    assert (r["hour_of_day"], r["day_of_week"], str(r["event_date"])) == (10, 1, "2026-01-04")


def test_newest_valid_copy_wins(spark):
    old = '{"transaction_id":"a","account_id":"A","amount":1,"timestamp":"2026-03-01T10:00:00"}'
    new = '{"transaction_id":"a","account_id":"A","amount":2,"timestamp":"2026-03-01T10:00:00"}'
    broken = '{"transaction_id":"a","account_id":"A","amount":-5,"timestamp":"2026-03-01T10:00:00"}'
    rows = clean_transactions(bronze_of(spark, [old, new, broken])).collect()
    assert [r["amount"] for r in rows] == [2.0]
