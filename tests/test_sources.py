"""Connector settings and source helpers. Kafka, Delta and S3 jars are not
present, so only the settings they are given are checked."""

import os

from ledgerline.config import lake_options
from ledgerline.sources.paths import stream_source_path
from ledgerline.sources.publish import PRODUCER_OPTIONS
from ledgerline.sources.tables import spread, table_path


def test_object_store_settings(monkeypatch):
    # made-up credentials for the test
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "test-key")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "test-secret")
    opts = lake_options(endpoint="minio:9000", delta=True)
    assert opts["spark.hadoop.fs.s3a.endpoint"] == "http://minio:9000"
    assert opts["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert opts["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert opts["spark.hadoop.fs.s3a.access.key"] == "test-key"
    assert opts["spark.sql.extensions"] == "io.delta.sql.DeltaSparkSessionExtension"
    assert lake_options(endpoint="s3.example.test", ssl=True)["spark.hadoop.fs.s3a.endpoint"].startswith("https://")


def test_producer_settings():
    assert PRODUCER_OPTIONS == {"kafka.acks": "all", "kafka.retries": "3", "kafka.compression.type": "gzip"}


def test_single_file_becomes_a_glob(spark, data_root):
    path = table_path(os.path.join(data_root, "sf0.001"), "txn_messages")
    glob = stream_source_path(spark, path)
    assert glob != path and glob.endswith("[t]")
    folder = os.path.join(data_root, "sf0.001")
    assert stream_source_path(spark, folder) == folder


def test_spread_only_small_scans(spark, data_root):
    df = spark.read.parquet(table_path(os.path.join(data_root, "sf0.001"), "txn_messages"))
    spread_df = spread(df, "partition", "offset")
    assert spread_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert spread_df.count() == df.count()
    many = df.repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(many, "partition") is many


def test_overwrite_replaces_all_partitions(spark, scratch):
    from ledgerline.sources.tables import replace_partitions, write_table

    days = spark.createDataFrame([(1, "a"), (2, "b")], "day int, v string")
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        path = f"{scratch}/days"
        write_table(days, path, partition_by=["day"])
        write_table(days.filter("day = 1"), path, partition_by=["day"])
        assert [r["day"] for r in spark.read.parquet(path).collect()] == [1]
        replace_partitions(days.filter("day = 2"), path, ["day"])
        assert sorted(r["day"] for r in spark.read.parquet(path).collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)
