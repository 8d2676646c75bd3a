"""Runnable jobs: each reads the lake folder it is given and returns a DataFrame.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as ``<name>.parquet``: ``txn_messages`` (the topic), ``bronze_txn``
and ``bronze_txn_evolved`` (bronze batches), ``merchants`` (the merchant
dimension), ``profile_history`` (the type 2 account profile history),
``bronze_txn_revised`` (corrections) and ``txn_cancellations``.
Jobs that publish a table write it below the session's lake root (see
``ledgerline.config``) and return what was written.
"""

from __future__ import annotations

import datetime as dt
import logging
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import lake_path, new_run_path
from ledgerline.operators import cleaning, features, gold, history, lateness, merge, messages, quality, recovery, rings, scoring
from ledgerline.schemas import BRONZE_COLUMNS, CLEAN_COLUMNS, PROFILE_HISTORY_COLUMNS, SILVER_COLUMNS
from ledgerline.sources.paths import path_exists
from ledgerline.sources.tables import (
    append_evolving,
    materialize,
    read_lake_table,
    replace_partitions,
    spread,
    table_path,
    write_table,
)
from ledgerline.streaming.versioned import latest_version, version_number, write_version

log = logging.getLogger(__name__)
UTC = dt.timezone.utc
# Comparison filter threshold: the lower end of the producer's fraud amounts.
MIN_FRAUD_AMOUNT = 1000.0
TOP_K = 10
SCORED_FROM = dt.date(2026, 3, 16)
PROFILE_AS_OF = dt.datetime(2026, 2, 1, tzinfo=UTC)
PROFILE_EFFECTIVE_AT = dt.datetime(2026, 4, 1, tzinfo=UTC)
UPSERT_SPLIT = dt.datetime(2026, 3, 15, tzinfo=UTC)


# ---------------------------------------------------------------- inputs


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lake_table(spark, data_dir, "txn_messages")


def topic_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic spread over the cluster's cores before payloads are parsed."""
    return spread(topic(spark, data_dir), "partition", "offset")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lake_table(spark, data_dir, "bronze_txn")


def merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lake_table(spark, data_dir, "merchants")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(bronze(spark, data_dir))


def _materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Cut lineage of an intermediate read by several branches: one Parquet
    write to the shared lake folder, then every branch scans that table."""
    return materialize(df, name)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions written once to the shared folder, for jobs that
    read them in several branches (features, joins back, statistics)."""
    return _materialize(clean(spark, data_dir), "clean")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows computed from bronze and the merchant dimension."""
    return features.build_silver(clean_table(spark, data_dir), merchants(spark, data_dir))


def _with_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_account_features(clean_table(spark, data_dir))


# ---------------------------------------------------------------- topic


def message_count(spark, data_dir):
    return messages.message_count(topic(spark, data_dir))


def preview_messages(spark, data_dir):
    return messages.preview_messages(topic(spark, data_dir))


def parse_messages(spark, data_dir):
    return messages.parse_messages(topic_to_parse(spark, data_dir), json_text=True)


def corrupt_messages(spark, data_dir):
    """Quarantine unusable messages into their own table."""
    out = lake_path(spark, "quarantine", "corrupt_messages")
    write_table(messages.corrupt_messages(topic_to_parse(spark, data_dir)), out)
    return spark.read.parquet(out)


def transaction_feed(spark, data_dir):
    return messages.transaction_feed(topic_to_parse(spark, data_dir))


def fraud_tally(spark, data_dir):
    return messages.fraud_tally(topic_to_parse(spark, data_dir))


def partition_balance(spark, data_dir):
    return messages.partition_balance(topic(spark, data_dir))


def arrival_lag_by_day(spark, data_dir):
    return messages.arrival_lag_by_day(topic_to_parse(spark, data_dir))


def messages_daily_summary(spark, data_dir):
    rows = messages.messages_as_bronze(topic_to_parse(spark, data_dir))
    return messages.daily_from_messages(cleaning.clean_transactions(rows))


def publish_transactions(spark, data_dir):
    """Write clean transactions as keyed messages to a folder standing in
    for the topic, and return what was written."""
    from ledgerline.sources.publish import publish_transactions as publish

    out = new_run_path(spark, "publish")
    publish(clean(spark, data_dir), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- bronze / clean


def clean_transactions(spark, data_dir):
    return clean(spark, data_dir)


def invalid_transactions(spark, data_dir):
    """Write failing bronze rows to the quarantine table."""
    out = lake_path(spark, "quarantine", "invalid_transactions")
    write_table(cleaning.invalid_transactions(bronze(spark, data_dir)), out)
    return spark.read.parquet(out)


def duplicate_transactions(spark, data_dir):
    return cleaning.duplicate_transactions(bronze(spark, data_dir))


def append_evolving_bronze(spark, data_dir):
    return append_evolving(bronze(spark, data_dir), read_lake_table(spark, data_dir, "bronze_txn_evolved"))


def filter_by_amount(spark, data_dir):
    return gold.filter_by_amount(clean(spark, data_dir), MIN_FRAUD_AMOUNT)


def completeness(spark, data_dir):
    return quality.completeness(bronze(spark, data_dir))


def validation_report(spark, data_dir):
    return quality.validation_report(bronze(spark, data_dir))


def check_expectations(spark, data_dir):
    return quality.check_expectations(clean(spark, data_dir))


# ---------------------------------------------------------------- features


def time_since_previous(spark, data_dir):
    return _with_sequence_features(spark, data_dir).select("transaction_id", "account_id", "event_ts", "seconds_since_previous")


def velocity_24h(spark, data_dir):
    return _with_sequence_features(spark, data_dir).select("transaction_id", "account_id", "event_ts", "tx_count_24h")


def amount_outliers(spark, data_dir):
    return _with_sequence_features(spark, data_dir).select(
        "transaction_id", "account_id", "amount", "prior_count", "prior_mean", "prior_stddev", "is_amount_outlier"
    )


def impossible_travel(spark, data_dir):
    return _with_sequence_features(spark, data_dir).select(
        "transaction_id", "account_id", "event_ts", "distance_km", "is_impossible_travel"
    )


def merchant_enrichment(spark, data_dir):
    enriched = features.enrich_merchants(clean(spark, data_dir), merchants(spark, data_dir))
    return enriched.select("transaction_id", "merchant", "merchant_category")


def account_history_stats(spark, data_dir):
    return features.account_history_stats(clean(spark, data_dir))


def build_silver(spark, data_dir):
    """Write transactions_cleaned partitioned by event_date; a rerun replaces it."""
    out = lake_path(spark, "silver", "transactions_cleaned")
    rows = silver(spark, data_dir)
    write_table(rows, out, partition_by=["event_date"])
    return _read_partitioned(out, rows.select(*SILVER_COLUMNS))


def _read_partitioned(path: str, written: DataFrame) -> DataFrame:
    """Read back a partitioned table with the columns of ``written``; one without rows has no files to tell them."""
    return written.sparkSession.read.schema(written.schema).parquet(path).select(*written.columns)


# ---------------------------------------------------------------- gold


def hourly_volume(spark, data_dir):
    return gold.volume_by_period(clean(spark, data_dir), "hour")


def daily_volume(spark, data_dir):
    return gold.volume_by_period(clean(spark, data_dir), "day")


def category_average(spark, data_dir):
    return gold.average_by_category(clean(spark, data_dir))


def category_average_daily(spark, data_dir):
    return gold.average_by_category(clean(spark, data_dir), daily=True)


def fraud_label_by_category(spark, data_dir):
    return gold.fraud_label_by_category(clean(spark, data_dir))


def detected_fraud_rate(spark, data_dir):
    return gold.detected_fraud_rate(silver(spark, data_dir))


def detected_fraud_rate_daily(spark, data_dir):
    return gold.detected_fraud_rate(silver(spark, data_dir), daily=True)


def gold_daily_summary(spark, data_dir):
    """Write the gold daily_summary table; a rerun replaces it."""
    out = lake_path(spark, "gold", "daily_summary")
    write_table(gold.daily_summary(silver(spark, data_dir)), out)
    return spark.read.parquet(out)


def gold_fraud_cases(spark, data_dir):
    """Write the gold fraud_cases table partitioned by event_date."""
    out = lake_path(spark, "gold", "fraud_cases")
    cases = gold.fraud_cases(silver(spark, data_dir))
    write_table(cases, out, partition_by=["event_date"])
    cols = ["transaction_id", "account_id", "event_ts", "event_date", "amount", "merchant", "distance_km", "reasons", "is_fraud"]
    return _read_partitioned(out, cases.select(*cols))


def gold_account_profile(spark, data_dir):
    """Write the gold account_profile table; a rerun replaces it."""
    out = lake_path(spark, "gold", "account_profile")
    write_table(gold.account_profile(silver(spark, data_dir)), out)
    return spark.read.parquet(out)


def fraud_cases_by_reason(spark, data_dir):
    return gold.fraud_cases_by_reason(gold.fraud_cases(silver(spark, data_dir)))


def top_merchants(spark, data_dir):
    return gold.top_merchants(clean(spark, data_dir), TOP_K)


def top_merchants_daily(spark, data_dir):
    return gold.top_merchants(clean(spark, data_dir), TOP_K, daily=True)


def top_suspicious_accounts(spark, data_dir):
    return gold.top_suspicious_accounts(silver(spark, data_dir), TOP_K)


def rule_precision_recall(spark, data_dir):
    return gold.rule_precision_recall(silver(spark, data_dir))


def volume_by_merchant_category(spark, data_dir):
    enriched = features.enrich_merchants(clean(spark, data_dir), merchants(spark, data_dir))
    return gold.volume_by_merchant_category(enriched)


def merchant_category_fraud_share(spark, data_dir):
    enriched = features.enrich_merchants(clean(spark, data_dir), merchants(spark, data_dir))
    return gold.merchant_category_fraud_share(enriched)


def hourly_suspicious_rate(spark, data_dir):
    return gold.hourly_suspicious_rate(silver(spark, data_dir))


def device_sharing_accounts(spark, data_dir):
    revised = read_lake_table(spark, data_dir, "bronze_txn_revised")
    return gold.device_sharing_accounts(cleaning.clean_transactions(bronze(spark, data_dir).unionByName(revised)))


def device_rings(spark, data_dir):
    """Accounts in rings that share devices, over all transactions, revised ones included."""
    revised = read_lake_table(spark, data_dir, "bronze_txn_revised")
    return rings.device_rings(cleaning.clean_transactions(bronze(spark, data_dir).unionByName(revised)))


def score_fraud(spark, data_dir):
    """Fraud scores of the month's second half, learned from its first."""
    return scoring.score_fraud(silver(spark, data_dir), SCORED_FROM)


def unmatched_merchants(spark, data_dir):
    m = merchants(spark, data_dir)
    enriched = features.enrich_merchants(clean(spark, data_dir), m)
    return gold.unmatched_merchants(enriched, m)


def approx_active_accounts_daily(spark, data_dir):
    return gold.approx_active_accounts_daily(clean(spark, data_dir))


def approx_account_median(spark, data_dir):
    return gold.approx_account_median(clean(spark, data_dir))


# ---------------------------------------------------------------- merges and checks


def upsert_silver(spark, data_dir):
    """Store the target, merge the updates into it (twice, to show the merge
    is idempotent) and return the stored result."""
    from ledgerline.operators.merge import upsert

    b = bronze(spark, data_dir)
    split = F.lit(UPSERT_SPLIT).cast("timestamp")
    target = cleaning.clean_transactions(b.where(F.col("ingestion_timestamp") < split))
    updates = _materialize(cleaning.clean_transactions(b.where(~(F.col("ingestion_timestamp") < split))))
    root = new_run_path(spark, "upsert")
    write_table(target, f"{root}/v0")
    current = f"{root}/v0"
    for version in (1, 2):
        merged = upsert(spark.read.parquet(current), updates)
        current = f"{root}/v{version}"
        write_table(merged, current)
    return spark.read.parquet(current).select(*CLEAN_COLUMNS)


def apply_cancellations(spark, data_dir):
    """Merge corrected and new transactions into the stored clean table, delete
    cancelled ones, and return the table.

    The first run for an input folder starts from its bronze table; each later
    run continues from the table that the last one left, and the same input
    changes nothing. Every run writes a new version, which counts once it is
    complete, so a run that stops halfway leaves the table as it was.
    """
    return _apply_revisions(spark, data_dir)


def _apply_revisions(spark: SparkSession, data_dir: str, first: DataFrame | None = None) -> DataFrame:
    """See :func:`apply_cancellations`; ``first`` holds the clean rows of the bronze table, if they are at hand."""
    root = lake_path(spark, "silver", f"transactions_current-{zlib.crc32(data_dir.encode()):08x}")
    stored = latest_version(spark, root)
    target = spark.read.parquet(stored) if stored else first or clean_table(spark, data_dir)
    updates = _materialize(cleaning.clean_transactions(read_lake_table(spark, data_dir, "bronze_txn_revised")), "revised")
    cancelled = read_lake_table(spark, data_dir, "txn_cancellations")
    merged = merge.delete_cancelled(merge.upsert(target, updates), cancelled)
    write_version(merged, root, version_number(stored) + 1 if stored else 0)
    return spark.read.parquet(latest_version(spark, root)).select(*CLEAN_COLUMNS)


def audit_silver_changes(spark, data_dir):
    """What the revisions and cancellations changed in the clean table, and add it to
    the audit trail, a stored table that holds each change once."""
    first = clean_table(spark, data_dir)
    changes = _materialize(merge.table_changes(first, _apply_revisions(spark, data_dir, first)), "changes")
    trail = lake_path(spark, "audit", f"silver_changes-{zlib.crc32(data_dir.encode()):08x}")
    new = changes.subtract(spark.read.schema(changes.schema).parquet(trail)) if path_exists(spark, trail) else changes
    write_table(new, trail, mode="append")
    return changes


def transaction_history(spark, data_dir):
    """Write every version of every transaction with its validity; a rerun replaces the table."""
    revised, cancelled = (read_lake_table(spark, data_dir, n) for n in ("bronze_txn_revised", "txn_cancellations"))
    out = lake_path(spark, "silver", "transaction_history")
    write_table(history.transaction_history(bronze(spark, data_dir), revised, cancelled), out)
    return spark.read.parquet(out)


def restate_gold(spark, data_dir):
    """Bring the stored gold tables up to date with corrections and cancellations,
    and return every day whose figures differ from those first published.

    Each gold table gets a new version only when its rows change, so the same
    corrections applied again leave all of them as they are.
    """
    first = clean_table(spark, data_dir)
    published = _materialize(features.build_silver(first, merchants(spark, data_dir)), "published-silver")
    current = features.build_silver(_apply_revisions(spark, data_dir, first), merchants(spark, data_dir))
    current = _materialize(current, "current-silver")
    root = lake_path(spark, "gold", f"current-{zlib.crc32(data_dir.encode()):08x}")
    for name, build in (("daily_summary", gold.daily_summary), ("fraud_cases", gold.fraud_cases), ("account_profile", gold.account_profile)):
        if latest_version(spark, f"{root}/{name}") is None:
            write_version(build(published), f"{root}/{name}", 0)
        stored = latest_version(spark, f"{root}/{name}")
        old, new = spark.read.parquet(stored), _materialize(build(current), name)
        if not (new.exceptAll(old).isEmpty() and old.exceptAll(new).isEmpty()):
            write_version(new, f"{root}/{name}", version_number(stored) + 1)
    return gold.restated_days(gold.daily_summary(published), spark.read.parquet(latest_version(spark, f"{root}/daily_summary")))


def recover_transactions(spark, data_dir):
    """Merge transactions of repaired messages into the stored clean table and return them.

    Messages that stay invalid go to the quarantine table. The first run for an
    input folder starts from its bronze table, later ones from the stored
    table, and a run that finds nothing new writes no new version.
    """
    repaired = _materialize(recovery.repair_messages(topic_to_parse(spark, data_dir)), "repaired")
    rejected = repaired.where("NOT is_valid").select("partition", "offset", "key_text", "raw_value", "kafka_timestamp")
    write_table(rejected, lake_path(spark, "quarantine", "unrepaired_messages"))
    recovered = _materialize(recovery.recovered_transactions(repaired), "recovered")
    root = lake_path(spark, "silver", f"transactions_recovered-{zlib.crc32(data_dir.encode()):08x}")
    stored = latest_version(spark, root)
    target = spark.read.parquet(stored) if stored else clean_table(spark, data_dir)
    if stored is None or not recovered.join(target, "transaction_id", "left_anti").isEmpty():
        write_version(merge.upsert(target, recovered.select(*CLEAN_COLUMNS)), root, version_number(stored) + 1 if stored else 0)
    return recovered.drop("ingestion_timestamp", "hour_of_day", "day_of_week")


def late_row_feature_changes(spark, data_dir):
    """How many silver rows late and corrected transactions changed, per event day."""
    revised = read_lake_table(spark, data_dir, "bronze_txn_revised")
    return lateness.late_row_feature_changes(bronze(spark, data_dir).unionByName(revised))


def profile_history_scd2(spark, data_dir):
    """Store the history, apply the gold profile snapshot (twice; the replay
    changes nothing) and return the stored history."""
    profiles = read_lake_table(spark, data_dir, "profile_history")
    snapshot = _materialize(gold.account_profile(silver(spark, data_dir)))
    root = new_run_path(spark, "profile_history")
    write_table(profiles, f"{root}/v0")
    current = f"{root}/v0"
    for version in (1, 2):
        nxt = merge.scd2_merge(spark.read.parquet(current), snapshot, PROFILE_EFFECTIVE_AT)
        current = f"{root}/v{version}"
        write_table(nxt, current)
    return spark.read.parquet(current).select(*PROFILE_HISTORY_COLUMNS)


def profile_as_of(spark, data_dir):
    return merge.profile_as_of(read_lake_table(spark, data_dir, "profile_history"), PROFILE_AS_OF)


def rewrite_touched_days(spark, data_dir):
    """Write clean transactions by event_date, then replace only the dates a
    later batch holds (twice: the rewrite is idempotent)."""
    out = f"{new_run_path(spark, 'by_day')}/transactions_cleaned"
    write_table(clean(spark, data_dir), out, partition_by=["event_date"])
    later = read_lake_table(spark, data_dir, "bronze_txn_evolved").select(*BRONZE_COLUMNS)
    batch = _materialize(cleaning.clean_transactions(later))
    for _ in range(2):
        replace_partitions(batch.hint("rebalance", "event_date"), out, ["event_date"])
    return _read_partitioned(out, batch.select(*CLEAN_COLUMNS))


def reconcile_gold(spark, data_dir):
    """Rebuild the daily summary from silver, compare it with silver and fail
    on any difference."""
    s = _materialize(silver(spark, data_dir))
    report = quality.reconcile(s, gold.daily_summary(s))
    return quality.assert_reconciled(_materialize(report))


def _layer_volumes(spark, data_dir) -> dict[str, DataFrame]:
    """Rows, files and bytes per day of the stored layers: the bronze table as
    given, and silver and gold as this job writes them."""
    b = spark.read.parquet(table_path(data_dir, "bronze_txn"))
    bday = F.make_date("ingestion_year", "ingestion_month", "ingestion_day")
    run = new_run_path(spark, "layers")
    silver_path = f"{run}/silver/transactions_cleaned"
    gold_path = f"{run}/gold/daily_summary"
    rows = silver(spark, data_dir)
    write_table(rows, silver_path, partition_by=["event_date"])
    s = spark.read.schema(rows.schema).parquet(silver_path)
    write_table(gold.daily_summary(s), gold_path)
    g = spark.read.parquet(gold_path)
    return {
        "bronze": quality.layer_day_volume(b, "bronze", bday),
        "silver": quality.layer_day_volume(s, "silver", F.col("event_date").cast("date")),
        "gold": quality.layer_day_volume(g, "gold", F.col("event_date")),
    }


def layer_volume(spark, data_dir):
    """Rows, files and bytes per layer and day, with the growth from day to day."""
    return quality.layer_volume(list(_layer_volumes(spark, data_dir).values()))


def layer_alerts(spark, data_dir):
    """Every day of every layer with its status. Each status other than 'ok' is an
    alert, which is written to the alerts table and logged."""
    report = _materialize(quality.layer_alerts(_layer_volumes(spark, data_dir)), "layer-status")
    out = lake_path(spark, "alerts", "layers")
    write_table(report.where("status != 'ok'"), out)
    for status, layer, n in spark.read.parquet(out).groupBy("status", "layer").count().collect():
        log.warning("%s: %s on %d days", layer, status, n)
    return report
