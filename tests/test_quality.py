"""Quality checks: completeness, reconciliation, expectations, schema merge."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import gold, quality
from ledgerline.plans import jobs
from ledgerline.sources.tables import append_evolving


def test_completeness_of_empty_table(spark):
    df = spark.createDataFrame([], "a string, b double")
    rows = {r["column_name"]: r for r in quality.completeness(df).collect()}
    assert rows["a"]["rows"] == 0 and rows["a"]["filled_pct"] is None


def test_completeness_counts_nan_and_empty_as_filled(spark):
    df = spark.createDataFrame([("", float("nan")), (None, None)], "a string, b double")
    rows = {r["column_name"]: r for r in quality.completeness(df).collect()}
    assert (rows["a"]["filled"], rows["b"]["filled"], rows["a"]["filled_pct"]) == (1, 1, 50.0)


def test_reconcile_passes_on_real_gold_and_fails_on_tampered(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    silver = jobs.silver(spark, folder)
    summary = gold.daily_summary(silver)
    report = quality.reconcile(silver, summary)
    assert {r["status"] for r in report.collect()} == {"ok"}
    first_day = summary.agg(F.min("event_date")).first()[0]
    tampered = summary.withColumn(
        "tx_count", F.when(F.col("event_date") == first_day, F.col("tx_count") + 1).otherwise(F.col("tx_count"))
    ).where(F.col("event_date") != F.date_add(F.lit(first_day), 1))
    statuses = {r["status"] for r in quality.reconcile(silver, tampered).collect()}
    assert statuses == {"ok", "mismatch", "missing_in_gold"}
    with pytest.raises(quality.ReconciliationError):
        quality.assert_reconciled(quality.reconcile(silver, tampered))


def test_append_evolving_rejects_changed_type(spark):
    old = spark.createDataFrame([(1, "x")], "a int, b string")
    new = spark.createDataFrame([(1.5, "y", "z")], "a double, b string, c string")
    with pytest.raises(TypeError):
        append_evolving(old, new)
    ok = append_evolving(old, spark.createDataFrame([(2, "y", "z")], "a int, b string, c string"))
    assert ok.columns == ["a", "b", "c"] and ok.where("c is null").count() == 1


def test_layer_volume_reports_each_layer(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = jobs.layer_volume(spark, folder).collect()
    layers = {r["layer"] for r in out}
    assert layers == {"bronze", "silver", "gold"}
    assert all(r["rows"] > 0 and r["files"] >= 1 and r["bytes"] > 0 for r in out)
    silver_rows = sum(r["rows"] for r in out if r["layer"] == "silver")
    assert silver_rows == jobs.clean(spark, folder).count()


def test_layer_alerts_by_hand(spark):
    import datetime as dt

    day = lambda n: dt.date(2026, 3, n)
    some = spark.createDataFrame([(day(1), 10), (day(2), 20), (day(5), 41), (day(6), 1)], "day date, rows long")
    found = {(r["layer"], r["day"]): tuple(r)[2:] for r in quality.layer_alerts({"a": some, "b": some.limit(0)}).collect()}
    assert found == {
        ("a", day(1)): (10, None, "ok"),
        ("a", day(2)): (20, 2.0, "ok"),
        ("a", day(3)): (0, None, "empty"),
        ("a", day(4)): (0, None, "empty"),
        ("a", day(5)): (41, 2.05, "excessive_growth"),
        ("a", day(6)): (1, 1 / 41, "ok"),
        ("b", None): (0, None, "empty"),
    }
