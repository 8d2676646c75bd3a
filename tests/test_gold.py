"""Sketch-based estimates stay within their stated bounds, and top-k reports
rank and cut as specified."""

import os

from pyspark.sql import functions as F

from ledgerline.operators import gold
from ledgerline.plans import jobs


def test_approx_median_rank_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    clean = jobs.clean(spark, folder)
    est = {r["account_id"]: (r["tx_count"], r["approx_median_amount"]) for r in gold.approx_account_median(clean).collect()}
    amounts = {}
    for r in clean.select("account_id", "amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for acc, vals in amounts.items():
        n, m = est[acc]
        assert n == len(vals)
        vals.sort()
        ranks = [i + 1 for i, v in enumerate(vals) if v == m]
        assert ranks, (acc, m)
        assert min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_approx_active_accounts_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    clean = jobs.clean(spark, folder)
    exact = {r[0]: (r[1], r[2]) for r in clean.groupBy("event_date").agg(F.countDistinct("account_id"), F.count("*")).collect()}
    for r in gold.approx_active_accounts_daily(clean).collect():
        distinct, rows = exact[r["event_date"]]
        assert abs(r["approx_active_accounts"] - distinct) <= 0.05 * distinct
        assert r["tx_count"] == rows


def test_top_merchants_ties_break_by_name(spark):
    rows = [("b", 1.0), ("a", 1.0), ("c", 1.0), ("c", 2.0), (None, 5.0), (None, 5.0), (None, 5.0)]
    clean = spark.createDataFrame(rows, "merchant string, amount double")
    got = [(r["rank"], r["merchant"], r["tx_count"]) for r in gold.top_merchants(clean, k=2).orderBy("rank").collect()]
    assert got == [(1, "c", 2), (2, "a", 1)]


def test_profile_deviation_and_huge_amounts(spark):
    import datetime as dt

    amounts = {"same": [9999.99] * 7, "near": [10.004] * 2, "two": [1.0, 4.0], "one": [5.0], "huge": [1e17, 2.0, 2.0]}
    rows = [(a, x, dt.datetime(2026, 3, 1), False) for a, xs in amounts.items() for x in xs]
    silver = spark.createDataFrame(rows, "account_id string, amount double, event_ts timestamp, is_suspicious boolean")
    found = {r["account_id"]: r for r in gold.account_profile(silver).collect()}
    assert found["same"]["stddev_amount"] == found["near"]["stddev_amount"] == 0.0
    assert abs(found["two"]["stddev_amount"] - 4.5**0.5) < 1e-12 and found["one"]["stddev_amount"] is None
    # an amount that no money column can hold counts as a transaction and adds nothing to the total
    assert found["huge"]["tx_count"] == 3 and found["huge"]["total_amount"] == 4 and found["huge"]["stddev_amount"] > 1e16
