"""Fraud scores learned from the past."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from ledgerline.operators.scoring import score_fraud
from ledgerline.plans import jobs

SPLIT = dt.date(2026, 3, 16)


def ranking_quality(scores: list[float], frauds: list[bool]) -> float:
    """Share of (fraud, other) pairs in which the fraud scores higher, ties counting half."""
    ranks, n = pd.Series(scores).rank(), sum(frauds)
    return (ranks[frauds].sum() - n * (n + 1) / 2) / (n * (len(frauds) - n))


def test_scores_rank_frauds_and_use_no_later_label(spark, data_root):
    silver = jobs._materialize(jobs.silver(spark, os.path.join(data_root, "sf0.01")))
    rows = score_fraud(silver, SPLIT).join(silver.select("transaction_id", "amount"), "transaction_id").collect()
    assert len(rows) == silver.where(F.col("event_date") >= F.lit(SPLIT)).count()
    assert all(0 <= r["fraud_score"] <= 1 for r in rows)
    known = [r for r in rows if r["is_fraud"] is not None]
    frauds = [r["is_fraud"] for r in known]
    by_score, by_amount = (ranking_quality([r[c] for r in known], frauds) for c in ("fraud_score", "amount"))
    assert by_score >= by_amount - 0.02
    turned = silver.withColumn("is_fraud", F.when(F.col("event_date") >= F.lit(SPLIT), ~F.col("is_fraud")).otherwise(F.col("is_fraud")))
    again = {r["transaction_id"]: r["fraud_score"] for r in score_fraud(turned, SPLIT).collect()}
    assert all(abs(again[r["transaction_id"]] - r["fraud_score"]) < 1e-9 for r in rows)
    # without past frauds there is nothing to learn
    assert {r["fraud_score"] for r in score_fraud(silver.where("is_fraud IS NULL OR NOT is_fraud"), SPLIT).collect()} == {0.0}
