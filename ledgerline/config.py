"""Session settings, storage options and where a run keeps its tables.

Jobs that publish tables (silver, gold, quarantine) or keep streaming state
need a shared folder that every executor can reach. The folder comes from the
session: ``ledgerline.lake.root`` when set, otherwise a ``ledgerline-lake``
folder beside the checkpoint directory the cluster names in
``spark.checkpoint.dir``. On a cluster one of the two must be set; only a
local-mode session without either gets a scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "ledgerline.lake.root"


def build_session(app_name: str = "ledgerline", master: str | None = None, **conf: str) -> SparkSession:
    """Build a session with the settings every job here assumes.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing, and the UI off for batch runs. Extra settings are
    passed through as ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory the session names.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local-mode
    session without one gets a fresh scratch folder of its own.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("no shared folder: set spark.checkpoint.dir (or ledgerline.lake.root) on the session")


def lake_root(spark: SparkSession) -> str:
    """Root folder under which jobs publish tables and keep stream state."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ledgerline-lake"


def lake_path(spark: SparkSession, *parts: str) -> str:
    """Path of a table or state folder below the lake root."""
    return "/".join([lake_root(spark)] + [p.strip("/") for p in parts])


def new_run_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder for one run's stream state and sink."""
    return lake_path(spark, "runs", f"{kind}-{uuid.uuid4().hex[:12]}")


def lake_options(
    endpoint: str | None = None,
    path_style: bool = True,
    ssl: bool = False,
    delta: bool = False,
) -> dict[str, str]:
    """Session settings that put the layers on S3-compatible storage.

    Credentials are read from the standard AWS environment variables and never
    written into code. With ``delta`` the Delta Lake extension and catalog are
    enabled; the Delta jar must be on the classpath for those to load.
    """
    opts: dict[str, str] = {}
    if endpoint:
        scheme = "https" if ssl else "http"
        url = endpoint if "://" in endpoint else f"{scheme}://{endpoint}"
        opts.update(
            {
                "spark.hadoop.fs.s3a.endpoint": url,
                "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
                "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
                "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
            }
        )
        key = os.environ.get("AWS_ACCESS_KEY_ID")
        secret = os.environ.get("AWS_SECRET_ACCESS_KEY")
        if key and secret:
            opts["spark.hadoop.fs.s3a.access.key"] = key
            opts["spark.hadoop.fs.s3a.secret.key"] = secret
            opts["spark.hadoop.fs.s3a.aws.credentials.provider"] = (
                "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
            )
    if delta:
        opts.update(
            {
                "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
                "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
            }
        )
    return opts
