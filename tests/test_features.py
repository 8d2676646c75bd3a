"""Account sequence features: boundary cases worked out by hand, and the
chunked (skew-safe) plan against a brute-force computation."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.features import account_sequence_features, build_silver, with_account_features

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=UTC)
SCHEMA = "account_id string, transaction_id string, event_ts timestamp, amount double, lat double, lon double"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def features(spark, rows, chunk_rows=2_000_000):
    out = account_sequence_features(frame(spark, rows), chunk_rows).collect()
    return {r["transaction_id"]: r.asDict() for r in out}


def test_gaps_and_velocity_boundaries(spark):
    rows = [
        ("a", "t1", T0, 10.0, 0.0, 0.0),
        ("a", "t2", T0 + dt.timedelta(hours=24), 10.0, 0.0, 0.0),
        ("a", "t3", T0 + dt.timedelta(hours=48, microseconds=1), 10.0, 0.0, 0.0),
    ]
    f = features(spark, rows)
    assert f["t1"]["seconds_since_previous"] is None
    assert f["t2"]["seconds_since_previous"] == 86400.0
    assert f["t3"]["seconds_since_previous"] == pytest.approx(86400.000001, abs=1e-9)
    assert [f[t]["tx_count_24h"] for t in ("t1", "t2", "t3")] == [1, 2, 1]


def test_same_time_rows_count_each_other(spark):
    rows = [("a", "x2", T0, 5.0, None, None), ("a", "x1", T0, 6.0, None, None)]
    f = features(spark, rows)
    assert f["x1"]["tx_count_24h"] == 2 and f["x2"]["tx_count_24h"] == 2
    assert f["x1"]["seconds_since_previous"] is None
    assert f["x2"]["seconds_since_previous"] == 0.0


@pytest.mark.parametrize("amount,flagged", [(15.99, False), (16.01, True)])
def test_amount_outlier_threshold(spark, amount, flagged):
    history = [8.0, 8.0, 10.0, 12.0, 12.0]
    rows = [("a", f"h{i}", T0 + dt.timedelta(minutes=i), v, None, None) for i, v in enumerate(history)]
    rows.append(("a", "n", T0 + dt.timedelta(minutes=10), amount, None, None))
    f = features(spark, rows)["n"]
    assert f["prior_count"] == 5 and f["prior_mean"] == pytest.approx(10.0)
    assert f["prior_stddev"] == pytest.approx(2.0)
    assert f["is_amount_outlier"] is flagged


def test_short_or_flat_history_never_flags(spark):
    four = [("a", f"h{i}", T0 + dt.timedelta(minutes=i), 1.0 + i, None, None) for i in range(4)]
    four.append(("a", "n", T0 + dt.timedelta(hours=1), 9999.0, None, None))
    flat = [("b", f"g{i}", T0 + dt.timedelta(minutes=i), 8.1, None, None) for i in range(5)]
    flat.append(("b", "m", T0 + dt.timedelta(hours=1), 8.2, None, None))
    f = features(spark, four + flat)
    assert f["n"]["is_amount_outlier"] is False
    assert f["m"]["is_amount_outlier"] is False and f["m"]["prior_stddev"] == 0.0


@pytest.mark.parametrize(
    "start,end,gap,flagged",
    [
        ((0.0, 0.0), (0.0, 5.0), dt.timedelta(minutes=29, seconds=59), True),
        ((0.0, 0.0), (0.0, 5.0), dt.timedelta(minutes=30), False),
        ((0.0, 0.0), (0.0, 4.0), dt.timedelta(minutes=1), False),
        ((0.0, 179.5), (0.0, -179.5), dt.timedelta(minutes=1), False),
        ((0.0, 0.0), (None, None), dt.timedelta(minutes=1), False),
    ],
)
def test_impossible_travel(spark, start, end, gap, flagged):
    rows = [("a", "p", T0, 10.0, *start), ("a", "q", T0 + gap, 10.0, *end)]
    f = features(spark, rows)
    assert f["p"]["is_impossible_travel"] is False
    assert f["q"]["is_impossible_travel"] is flagged
    if end[0] is None:
        assert f["q"]["distance_km"] is None


def brute_force(rows):
    """Features by direct definition, one account at a time."""
    out = {}
    by_acc = {}
    for r in rows:
        by_acc.setdefault(r[0], []).append(r)
    for acc, rs in by_acc.items():
        rs.sort(key=lambda r: (r[2], r[1]))
        for i, r in enumerate(rs):
            prev = rs[i - 1] if i else None
            hist = [x[3] for x in rs[:i]]
            n = len(hist)
            mean = sum(hist) / n if n else None
            sd = math.sqrt(sum((h - mean) ** 2 for h in hist) / (n - 1)) if n >= 2 else None
            window = [x for x in rs if r[2] - dt.timedelta(hours=24) <= x[2] <= r[2]]
            out[r[1]] = {
                "seconds_since_previous": (r[2] - prev[2]).total_seconds() if prev else None,
                "tx_count_24h": len(window),
                "prior_count": n,
                "prior_mean": mean,
                "prior_stddev": sd,
                "is_amount_outlier": bool(n >= 5 and sd and sd > 0 and r[3] > mean + 3 * sd),
            }
    return out


def random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one account holds most rows, as a hot key would
        acc = "HOT" if rnd.random() < 0.6 else f"acc{rnd.randrange(12)}"
        minutes = rnd.randrange(0, 60 * 24 * 6)
        ts = T0 + dt.timedelta(minutes=minutes)
        amount = rnd.choice([8.1, 8.1, 50.0, round(rnd.uniform(10, 500), 2), round(rnd.uniform(1000, 9000), 2)])
        lat = None if rnd.random() < 0.1 else round(rnd.uniform(-30, 10), 4)
        rows.append((acc, f"id{i:04d}", ts, amount, lat, round(rnd.uniform(-60, -30), 4)))
    return rows


@pytest.mark.parametrize("chunk_rows", [3, 17, 2_000_000])
def test_chunked_plan_matches_brute_force(spark, chunk_rows):
    rows = random_rows(7)
    got = features(spark, rows, chunk_rows)
    want = brute_force(rows)
    assert set(got) == set(want)
    for tid, w in want.items():
        g = got[tid]
        for k, v in w.items():
            if isinstance(v, float):
                assert g[k] == pytest.approx(v, rel=1e-9, abs=1e-9), (tid, k)
            else:
                assert g[k] == v, (tid, k, g[k], v)


@pytest.mark.parametrize("chunk_rows", [17, 60, 2_000_000])
@pytest.mark.parametrize("grouped_by", [[], ["initial"]])
def test_rows_with_account_features_match_brute_force(spark, chunk_rows, grouped_by):
    """All accounts in chunks, only the largest one, and none."""
    import statistics

    rows = random_rows(5)
    clean = frame(spark, rows).withColumn("initial", F.substring("account_id", 1, 1))
    got = {r["transaction_id"]: r for r in with_account_features(clean, chunk_rows, grouped_by).collect()}
    want = brute_force(rows)
    assert set(got) == set(want)
    for account, tid, _, amount, *_ in rows:
        amounts = [r[3] for r in rows if r[0] == account]
        expected = want[tid] | {
            "amount": amount, "initial": account[0],
            "account_avg_amount": statistics.fmean(amounts), "account_median_amount": statistics.median(amounts),
        }
        for k, v in expected.items():
            assert got[tid][k] == (pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v), (tid, k)


def test_silver_merchant_join_keeps_unmatched(spark):
    clean = spark.createDataFrame(
        [("t1", "a", "debit", 10.0, "Café Ltda.", "food", T0, 1.0, 1.0), ("t2", "a", "debit", 11.0, "Nowhere", "food", T0, 1.0, 1.0),
         ("t3", "b", "debit", 12.0, None, "food", T0, 1.0, 1.0)],
        "transaction_id string, account_id string, transaction_type string, amount double, merchant string, category string, event_ts timestamp, lat double, lon double",
    )
    clean = clean.withColumns(
        {
            "event_date": F.to_date("event_ts"),
            "device_id": F.lit("d"),
            "is_fraud": F.lit(None).cast("boolean"),
            "kafka_timestamp": F.col("event_ts"),
            "ingestion_timestamp": F.col("event_ts"),
            "hour_of_day": F.lit(12),
            "day_of_week": F.lit(1),
        }
    )
    merchants = spark.createDataFrame(
        [("Café Ltda.", "food"), ("Café Ltda.", "food"), ("café ltda.", "bills")], "merchant string, merchant_category string"
    )
    s = {r["transaction_id"]: r for r in build_silver(clean, merchants).collect()}
    assert s["t1"]["merchant_category"] == "food"
    assert s["t2"]["merchant_category"] is None and s["t3"]["merchant_category"] is None
    assert len(s) == 3


def test_silver_does_not_depend_on_partitioning(spark, data_root):
    import os

    from frames import normalised
    from ledgerline.operators.cleaning import clean_transactions
    from ledgerline.sources.tables import read_lake_table

    folder = os.path.join(data_root, "odd")
    bronze = read_lake_table(spark, folder, "bronze_txn")
    merchants = read_lake_table(spark, folder, "merchants")
    results = []
    for parts, chunk_rows in ((1, 2_000_000), (7, 11), (13, 3)):
        shuffled = bronze.repartition(parts, F.rand(seed=parts))
        silver = build_silver(clean_transactions(shuffled), merchants, chunk_rows)
        results.append(normalised([tuple(r) for r in silver.collect()]))
    assert results[0] == results[1] == results[2]


def bursty_rows(seed, n=300):
    """A hot account with most rows in a one-hour burst and a few rows weeks
    away, so equal-width chunks are badly uneven."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if rnd.random() < 0.85:
            acc = "HOT"
            ts = T0 + dt.timedelta(seconds=rnd.randrange(0, 3600))
        elif rnd.random() < 0.5:
            acc = "HOT"
            ts = T0 + dt.timedelta(days=rnd.choice([-20, 15, 30]), seconds=rnd.randrange(0, 90000))
        else:
            acc = f"acc{rnd.randrange(5)}"
            ts = T0 + dt.timedelta(minutes=rnd.randrange(0, 5000))
        amount = rnd.choice([8.1, 50.0, round(rnd.uniform(10, 500), 2), round(rnd.uniform(1000, 9000), 2)])
        rows.append((acc, f"b{i:04d}", ts, amount, round(rnd.uniform(-30, 10), 3), round(rnd.uniform(-60, -30), 3)))
    return rows


@pytest.mark.parametrize("chunk_rows", [4, 9])
def test_bursty_hot_account_matches_brute_force(spark, chunk_rows):
    rows = bursty_rows(11)
    got = features(spark, rows, chunk_rows)
    want = brute_force(rows)
    for tid, w in want.items():
        for k, v in w.items():
            if isinstance(v, float):
                assert got[tid][k] == pytest.approx(v, rel=1e-9, abs=1e-9), (tid, k)
            else:
                assert got[tid][k] == v, (tid, k, got[tid][k], v)
