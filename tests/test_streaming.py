"""Streaming jobs over inputs split into several files, delivered in shuffled
order and across restarts, must end equal to the batch result."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import normalised
from ledgerline.operators import cleaning, gold, quality
from ledgerline.plans import jobs
from ledgerline.schemas import BRONZE_COLUMNS
from ledgerline.sources.tables import table_path
from ledgerline.streaming import silver as silver_stream


def split_table(src: str, dest: str, parts: int, seed: int = 3) -> list[str]:
    """Write the rows of ``src`` shuffled into ``parts`` files; return their paths."""
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    import random

    random.Random(seed).shuffle(order)
    table = table.take(order)
    step = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p, coerce_timestamps="us", allow_truncated_timestamps=True)
        paths.append(p)
    return paths


def staged(scratch, paths, upto):
    """Make the first ``upto`` files visible in the source folder."""
    src = os.path.join(scratch, "source")
    os.makedirs(src, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(src, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)
    return src


def fixed(df):
    keep = [c for c in BRONZE_COLUMNS if c not in ("ingestion_timestamp", "ingestion_year", "ingestion_month", "ingestion_day")]
    return normalised([tuple(r) for r in df.select(*keep).collect()])


def bronze_parts(data_root, scratch, name="odd", parts=4):
    folder = os.path.join(data_root, name)
    return folder, split_table(table_path(folder, "bronze_txn"), os.path.join(scratch, "all"), parts)


@pytest.mark.parametrize("name,parts,plan", [("sf0.001", 4, (1, 3, 4, 4)), ("odd", 3, (2, 3))])
def test_refresh_silver_equals_batch_build(spark, data_root, scratch, name, parts, plan):
    folder, parts = bronze_parts(data_root, scratch, name, parts)
    schema = spark.read.parquet(table_path(folder, "bronze_txn")).schema
    merchants = spark.read.parquet(table_path(folder, "merchants"))
    root, cp = os.path.join(scratch, "refresh"), os.path.join(scratch, "cp")
    for upto in plan:
        q = silver_stream.refresh_silver(
            spark, staged(scratch, parts, upto), schema, merchants, root, cp, buckets=8,
            available_now=True, max_files_per_trigger=1, chunk_rows=7,
        )
        q.awaitTermination()
    got = silver_stream.read_refreshed_silver(spark, root)
    want = jobs.silver(spark, folder)
    assert normalised([tuple(r) for r in got.collect()]) == normalised([tuple(r) for r in want.select(*got.columns).collect()])


@pytest.mark.parametrize("stop_at", range(3))
def test_refresh_silver_after_a_stop_inside_a_batch(spark, data_root, scratch, monkeypatch, stop_at):
    """The second batch stops after staging its rows, or inside either table's
    overwrite, where a bucket's old files are gone and the new ones not there.
    The transaction that a newer copy moves to another account must not stay in both."""
    import shutil

    from ledgerline.operators import features
    from ledgerline.sources import redo

    folder = os.path.join(data_root, "sf0.001")
    bronze = spark.read.parquet(table_path(folder, "bronze_txn")).where("account_id < 'L'")
    assert not bronze.isEmpty()
    merchants = spark.read.parquet(table_path(folder, "merchants"))
    moved = bronze.where("transaction_id < '4'").withColumns(
        {"account_id": F.lit("MOVED"), "ingestion_timestamp": F.expr("ingestion_timestamp + interval 90 days")}
    )
    src, root, cp = (os.path.join(scratch, n) for n in ("source", "refresh", "cp"))
    bronze.coalesce(1).write.parquet(src)

    def run():
        q = silver_stream.refresh_silver(spark, src, bronze.schema, merchants, root, cp, buckets=3, available_now=True)
        q.awaitTermination()

    run()
    moved.coalesce(1).write.mode("append").parquet(src)
    calls = {"replace": 0}
    mark, replace = redo.mark_done, redo.replace_partitions

    class Stopped(RuntimeError):
        pass

    def counted_mark(session, path):
        if stop_at == 0:
            raise Stopped
        mark(session, path)

    def counted_replace(rows, path, columns):
        calls["replace"] += 1
        if stop_at == calls["replace"]:
            gone = next(n for n in os.listdir(path) if n.startswith(silver_stream.BUCKET))
            shutil.move(os.path.join(path, gone), os.path.join(scratch, f"gone-{stop_at}"))
            raise Stopped
        replace(rows, path, columns)

    monkeypatch.setattr(redo, "mark_done", counted_mark)
    monkeypatch.setattr(redo, "replace_partitions", counted_replace)
    with pytest.raises(Exception):
        run()
    monkeypatch.undo()
    run()
    got = silver_stream.read_refreshed_silver(spark, root)
    want = features.build_silver(cleaning.clean_transactions(bronze.unionByName(moved)), merchants)
    assert normalised([tuple(r) for r in got.collect()]) == normalised([tuple(r) for r in want.select(*got.columns).collect()])


def test_lake_refresh_pass_and_skip(spark, data_root, scratch):
    from ledgerline.operators import features
    from ledgerline.streaming.lake import LakePaths, read_gold, refresh_lake

    folder = os.path.join(data_root, "sf0.001")
    parts = split_table(table_path(folder, "txn_messages"), os.path.join(scratch, "all"), 2)
    merchants = spark.read.parquet(table_path(folder, "merchants"))
    root = os.path.join(scratch, "lake")
    assert refresh_lake(spark, staged(scratch, parts, 1), merchants, root, chunk_rows=5) is True
    assert refresh_lake(spark, staged(scratch, parts, 2), merchants, root, chunk_rows=5) is True
    assert refresh_lake(spark, staged(scratch, parts, 2), merchants, root, chunk_rows=5) is False
    bronze = spark.read.parquet(LakePaths(root).bronze)
    assert bronze.count() == spark.read.parquet(table_path(folder, "txn_messages")).count()
    silver = features.build_silver(cleaning.clean_transactions(bronze), merchants)
    want = gold.daily_summary(silver)
    got = read_gold(spark, root, "daily_summary")
    assert normalised([tuple(r) for r in got.collect()]) == normalised([tuple(r) for r in want.collect()])


def test_refresh_recomputes_former_account(spark, scratch):
    """A newer copy moves a transaction to another account: both accounts'
    features must end as a batch build over all rows gives them."""
    import datetime as dt

    from ledgerline.operators import features

    t0 = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)

    def row(tid, acc, minutes, amount, ingested_min, lat):
        ts = (t0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S")
        ing = t0 + dt.timedelta(minutes=ingested_min)
        return (tid, acc, "debit", amount, "m", "food", ts, {"lat": lat, "lon": 0.0}, "d", False,
                ing, ing, "kafka", 2026, 3, 1)

    first = [row("t1", "A", 0, 10.0, 1, 0.0), row("t2", "A", 10, 20.0, 11, 10.0), row("t3", "B", 5, 30.0, 6, 0.0)]
    second = [row("t1", "B", 0, 10.0, 60, 0.0), row("t4", "B", 20, 40.0, 61, 0.0)]
    ddl = (
        "transaction_id string, account_id string, transaction_type string, amount double, merchant string, "
        "category string, timestamp string, location map<string,double>, device_id string, is_fraud boolean, "
        "kafka_timestamp timestamp, ingestion_timestamp timestamp, source string, ingestion_year int, "
        "ingestion_month int, ingestion_day int"
    )
    src = os.path.join(scratch, "bronze")
    merchants = spark.createDataFrame([("m", "food")], "merchant string, merchant_category string")
    root, cp = os.path.join(scratch, "refresh"), os.path.join(scratch, "cp")
    for rows in (first, second):
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(src)
        q = silver_stream.refresh_silver(
            spark, src, spark.createDataFrame([], ddl).schema, merchants, root, cp, buckets=4, available_now=True
        )
        q.awaitTermination()
    got = silver_stream.read_refreshed_silver(spark, root)
    want = features.build_silver(cleaning.clean_transactions(spark.createDataFrame(first + second, ddl)), merchants)
    assert normalised([tuple(r) for r in got.collect()]) == normalised([tuple(r) for r in want.select(*got.columns).collect()])
    rows = {r["transaction_id"]: r for r in got.collect()}
    assert rows["t1"]["account_id"] == "B" and rows["t2"]["seconds_since_previous"] is None


def test_refresh_empties_a_bucket_when_its_only_row_moves(spark, scratch):
    """The only transaction of account A moves to account B; A's bucket must
    not keep the old copy."""
    import datetime as dt

    from pyspark.sql import functions as F

    t0 = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
    ddl = (
        "transaction_id string, account_id string, transaction_type string, amount double, merchant string, "
        "category string, timestamp string, location map<string,double>, device_id string, is_fraud boolean, "
        "kafka_timestamp timestamp, ingestion_timestamp timestamp, source string, ingestion_year int, "
        "ingestion_month int, ingestion_day int"
    )
    buckets = 64
    # pick two account ids that hash to different buckets
    names = spark.createDataFrame([(f"acc{i}",) for i in range(20)], "a string").select(
        "a", F.pmod(F.xxhash64("a"), F.lit(buckets)).alias("b")
    ).collect()
    first_bucket = names[0]["b"]
    other = next(r["a"] for r in names if r["b"] != first_bucket)
    a, b = names[0]["a"], other

    def row(acc, ingested_min):
        ing = t0 + dt.timedelta(minutes=ingested_min)
        return ("t1", acc, "debit", 10.0, "m", "food", "2026-03-01T10:00:00", {"lat": 0.0, "lon": 0.0}, "d", False,
                ing, ing, "kafka", 2026, 3, 1)

    src = os.path.join(scratch, "bronze")
    merchants = spark.createDataFrame([("m", "food")], "merchant string, merchant_category string")
    root, cp = os.path.join(scratch, "refresh"), os.path.join(scratch, "cp")
    for rows in ([row(a, 1)], [row(b, 5)]):
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(src)
        q = silver_stream.refresh_silver(
            spark, src, spark.createDataFrame([], ddl).schema, merchants, root, cp, buckets=buckets, available_now=True
        )
        q.awaitTermination()
    got = silver_stream.read_refreshed_silver(spark, root).collect()
    assert [(r["transaction_id"], r["account_id"]) for r in got] == [("t1", b)]


def test_refresh_stages_each_row_once(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    bronze = spark.read.parquet(table_path(folder, "bronze_txn"))
    merchants = spark.read.parquet(table_path(folder, "merchants"))
    silver_stream.refresh_silver(
        spark, os.path.join(folder, "bronze_txn.parque[t]"), bronze.schema, merchants, scratch, f"{scratch}/cp", buckets=4, available_now=True
    ).awaitTermination()
    batch = os.path.join(scratch, "_batches", "0")
    staged_rows = sum(spark.read.parquet(f.path).count() for f in os.scandir(batch) if f.is_dir())
    assert staged_rows == silver_stream.read_refreshed_silver(spark, scratch).count() > 0


def test_account_stats_follow_corrections(spark, data_root, scratch, monkeypatch):
    """Rows arrive shuffled, a batch is stopped inside its second overwrite, and an account loses all its transactions."""
    from ledgerline.operators import features
    from ledgerline.sources import redo
    from ledgerline.streaming.account_stats import read_account_stats, refresh_account_stats

    folder = os.path.join(data_root, "odd")
    rows = spark.read.parquet(table_path(folder, "bronze_txn")).unionByName(spark.read.parquet(table_path(folder, "bronze_txn_revised")))
    only = rows.where("transaction_id IS NOT NULL AND amount > 0").limit(1)
    later = F.expr("ingestion_timestamp + interval 90 days")
    moved = only.withColumn("account_id", F.lit("LEFT")), only.withColumns({"account_id": F.lit("JOINED"), "ingestion_timestamp": later})
    rows = rows.unionByName(moved[0].withColumn("ingestion_timestamp", F.expr("ingestion_timestamp + interval 80 days"))).unionByName(moved[1])
    whole = os.path.join(scratch, "whole.parquet")
    rows.coalesce(1).write.parquet(whole)
    parts = split_table(whole, os.path.join(scratch, "all"), 3)
    root, cp = os.path.join(scratch, "stats"), os.path.join(scratch, "cp")

    def run(upto):
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(staged(scratch, parts, upto))
        refresh_account_stats(stream, root, cp, buckets=4, available_now=True).awaitTermination()

    run(1)
    replace, calls = redo.replace_partitions, []

    def stop(new, path, columns):
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        replace(new, path, columns)

    monkeypatch.setattr(redo, "replace_partitions", stop)
    with pytest.raises(Exception):
        run(3)
    monkeypatch.undo()
    run(3)
    want = features.account_history_stats(cleaning.clean_transactions(rows))
    got = read_account_stats(spark, root)
    assert normalised([tuple(r) for r in got.collect()]) == normalised([tuple(r) for r in want.collect()])
    assert got.where("account_id = 'LEFT'").isEmpty() and not got.where("account_id = 'JOINED'").isEmpty()


def test_batches_without_a_valid_row_change_nothing(spark, data_root, scratch):
    from ledgerline.streaming.account_stats import read_account_stats, refresh_account_stats

    folder = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(table_path(folder, "bronze_txn"))
    merchants = spark.read.parquet(table_path(folder, "merchants"))
    src, silver, stats = (os.path.join(scratch, n) for n in ("source", "silver", "stats"))
    valid = rows.where("transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0 AND timestamp LIKE '2026-%'").limit(20)
    kept = valid.select("transaction_id").distinct().count()
    for part in (rows.where("transaction_id IS NULL"), valid, rows.where("transaction_id IS NULL")):
        part.coalesce(1).write.mode("append").parquet(src)
        silver_stream.refresh_silver(
            spark, src, rows.schema, merchants, silver, f"{silver}-cp", buckets=2, available_now=True
        ).awaitTermination()
        stream = spark.readStream.schema(rows.schema).parquet(src)
        refresh_account_stats(stream, stats, f"{stats}-cp", buckets=2, available_now=True).awaitTermination()
    assert silver_stream.read_refreshed_silver(spark, silver).count() == kept
    assert read_account_stats(spark, stats).agg(F.sum("tx_count")).first()[0] == kept
