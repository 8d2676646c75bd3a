"""Compaction keeps every row, also when it fails in between."""

import os
import shutil

import pytest

from frames import normalised
from ledgerline.sources import compaction
from ledgerline.sources.tables import read_lake_table

DATE = ["ingestion_year", "ingestion_month", "ingestion_day"]


@pytest.fixture()
def bronze(spark, data_root, scratch):
    """A stored table of a few days, one of them already in a single file; rows repeat exactly."""
    rows = read_lake_table(spark, os.path.join(data_root, "odd"), "bronze_txn").where("ingestion_day < 5")
    path = os.path.join(scratch, "bronze")
    rows.where("ingestion_day = 1").coalesce(1).write.partitionBy(*DATE).parquet(path)
    rows.where("ingestion_day > 1").repartition(5).write.mode("append").partitionBy(*DATE).parquet(path)
    return path, rows


def content(spark, path, like):
    return normalised([tuple(r) for r in spark.read.parquet(path).select(*like.columns).collect()])


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet") and "_compaction" not in d}


def test_few_files_and_the_same_rows(spark, bronze):
    path, rows = bronze
    before = files(path)
    report = {r["ingestion_day"]: r for r in compaction.compact_partitions(spark, path, DATE).collect()}
    assert content(spark, path, rows) == normalised([tuple(r) for r in rows.collect()])
    assert {r["files_after"] for r in report.values()} == {1} and report[2]["files_before"] == 5
    after = files(path)
    assert {f for f in before if "ingestion_day=1/" in f} <= after
    compaction.compact_partitions(spark, path, DATE)
    assert files(path) == after


def test_a_large_day_keeps_as_many_files_as_it_needs(spark, bronze):
    path, rows = bronze
    compaction.compact_partitions(spark, path, DATE, file_bytes=10_000)
    sizes = compaction.stored_files(spark, path, DATE, 10_000).collect()
    assert all(r["files"] <= r["needs"] for r in sizes) and any(r["files"] > 1 for r in sizes)
    assert content(spark, path, rows) == normalised([tuple(r) for r in rows.collect()])


@pytest.mark.parametrize("stop_at", ["staged", "replacing"])
def test_a_failed_run_is_completed_by_the_next(spark, bronze, scratch, monkeypatch, stop_at):
    path, rows = bronze
    mark = compaction.mark_done

    def stop(session, marker):
        if marker.endswith("ready" if stop_at == "staged" else "done"):
            raise RuntimeError("stopped")
        mark(session, marker)

    monkeypatch.setattr(compaction, "mark_done", stop)
    with pytest.raises(RuntimeError):
        compaction.compact_partitions(spark, path, DATE)
    monkeypatch.undo()
    if stop_at == "replacing":
        # as if it had stopped after removing a day's old files
        shutil.move(os.path.join(path, "ingestion_year=2026", "ingestion_month=3", "ingestion_day=3"), os.path.join(scratch, "gone"))
    compaction.compact_partitions(spark, path, DATE)
    assert content(spark, path, rows) == normalised([tuple(r) for r in rows.collect()])


def test_the_sink_of_a_stream_is_refused(spark, bronze):
    path, _ = bronze
    os.mkdir(os.path.join(path, "_spark_metadata"))
    with pytest.raises(ValueError):
        compaction.compact_partitions(spark, path, DATE)
