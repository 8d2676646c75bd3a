"""Transaction versions, worked out by hand and against the current clean table."""

import datetime as dt
import os

from frames import normalised
from ledgerline.operators import cleaning, merge
from ledgerline.operators.history import VERSION_COLUMNS, transaction_history
from ledgerline.sources.tables import read_lake_table

T0 = dt.datetime(2026, 3, 1)
BRONZE = (
    "transaction_id string, account_id string, transaction_type string, amount double, merchant string, category string, "
    "timestamp string, location map<string,double>, device_id string, is_fraud boolean, kafka_timestamp timestamp, ingestion_timestamp timestamp"
)


def at(hour):
    return T0 + dt.timedelta(hours=hour)


def copy(tid, hour, amount, sent=0):
    return (tid, "A", None, amount, "m", "food", "2026-03-01T00:00:00", None, None, None, at(sent), at(hour))


def test_versions_by_hand(spark):
    first = [copy("a", 1, 5.0), copy("a", 2, 5.0), copy("a", 3, 6.0), copy("b", 1, 1.0), copy("b", 4, 1.0), copy("c", 1, 1.0), copy("d", 1, 2.0), copy("d", 2, -1.0)]
    revised = [copy("c", 1, 9.0), copy("a", 3, 7.0, sent=-1)]
    cancelled = [("b", at(2)), ("b", at(2)), ("b", at(3)), ("d", at(1)), ("a", at(0)), ("x", at(1))]
    found = transaction_history(
        spark.createDataFrame(first + first[:3], BRONZE), spark.createDataFrame(revised, BRONZE),
        spark.createDataFrame(cancelled, "transaction_id string, cancelled_at timestamp"),
    )
    assert {(r["transaction_id"], r["valid_from"], r["valid_to"], r["amount"]) for r in found.collect()} == {
        ("a", at(1), at(3), 5.0),
        ("a", at(3), None, 6.0),
        ("b", at(1), at(2), 1.0),
        ("b", at(4), None, 1.0),
        ("c", at(1), None, 9.0),
    }


def test_open_versions_are_the_current_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    bronze, revised, cancelled = (read_lake_table(spark, folder, n) for n in ("bronze_txn", "bronze_txn_revised", "txn_cancellations"))
    current = merge.delete_cancelled(merge.upsert(cleaning.clean_transactions(bronze), cleaning.clean_transactions(revised)), cancelled)
    still = transaction_history(bronze, revised, cancelled).where("valid_to IS NULL")
    columns = ["transaction_id", *VERSION_COLUMNS]
    assert normalised([tuple(r) for r in still.select(*columns).collect()]) == normalised([tuple(r) for r in current.select(*columns).collect()])
