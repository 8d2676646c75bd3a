"""Physical plans: the shapes the jobs rely on at scale."""

import os

from ledgerline.operators import cleaning, features
from ledgerline.plans import jobs
from ledgerline.sources.tables import read_lake_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_has_no_python_and_broadcasts_merchants(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    silver = jobs.silver(spark, folder)
    text = plan_text(silver)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastHashJoin" in text


def test_validity_filters_reach_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    clean = cleaning.clean_transactions(read_lake_table(spark, folder, "bronze_txn"))
    text = clean._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(account_id), IsNotNull(amount)" in text


def test_projection_pruned_at_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    df = jobs.filter_by_amount(spark, folder)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "device_id" not in text.split("ReadSchema")[1].split("\n")[0]


def test_account_windows_share_one_sort(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    clean = jobs.clean(spark, folder)
    seq = features.account_sequence_features(clean)
    lines = plan_text(seq).splitlines()
    first = next(i for i, line in enumerate(lines) if "Window [" in line)
    below = []
    for line in lines[first:]:
        below.append(line)
        if "Exchange hashpartitioning(account_id" in line:
            break
    # the row-ordered and the range-ordered window sit on one sort of the
    # (account_id, chunk) partitions, fed by one exchange
    assert sum("Window [" in line for line in below) == 2
    assert sum("Sort [" in line for line in below) == 1
    assert "hashpartitioning(account_id" in below[-1] and "chunk" in below[-1]


def test_silver_rows_are_shuffled_once(spark, data_root):
    silver = jobs.silver(spark, os.path.join(data_root, "sf0.001"))
    exchanges = [line for line in plan_text(silver).splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
    assert len([line for line in exchanges if "account_id" in line]) == 1
    assert not [line for line in exchanges if "transaction_id" in line]


def test_restated_gold_cleans_bronze_once(spark, data_root, scratch, monkeypatch):
    calls, clean = [], jobs.clean
    monkeypatch.setattr(jobs, "clean", lambda *a: calls.append(a) or clean(*a))
    monkeypatch.setattr(jobs, "lake_path", lambda _, *parts: os.path.join(scratch, *parts))
    assert not jobs.restate_gold(spark, os.path.join(data_root, "sf0.001")).isEmpty()
    assert len(calls) == 1


def test_cancellations_applied_again_change_nothing(spark, data_root):
    folder = os.path.join(data_root, "odd")
    first, again = (sorted(map(str, jobs.apply_cancellations(spark, folder).collect())) for _ in range(2))
    assert first and first == again
