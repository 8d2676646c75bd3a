"""Gold aggregates over clean transactions and the silver table.

All of them are grouped aggregations with partial (map-side) aggregation, so
a hot key is combined before the shuffle. Money is summed exactly as
DECIMAL(18,2); ratios are null when their divisor is zero; periods are UTC
and half-open, and empty periods are left out.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import money_sum, ratio_pct
from ledgerline.functions.timefmt import floor_to, period_micros



def _is_fraud() -> Column:
    """The label, a null counting as not fraud."""
    return F.coalesce(F.col("is_fraud"), F.lit(False))


def volume_by_period(clean: DataFrame, period: str = "hour") -> DataFrame:
    """Transactions and exact total amount per UTC hour or day of event time."""
    size = period_micros(period)
    start = floor_to(F.col("event_ts"), size)
    return (
        clean.groupBy(start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("tx_count"), money_sum(F.col("amount")).alias("total_amount"))
        .select(
            "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + F.lit(size)).alias("window_end"),
            "tx_count",
            "total_amount",
        )
    )


def average_by_category(clean: DataFrame, daily: bool = False) -> DataFrame:
    """Mean amount per payload category (exact text; null is one group)."""
    keys = ["event_date", "category"] if daily else ["category"]
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("tx_count"), F.avg("amount").alias("avg_amount"))


def fraud_label_by_category(clean: DataFrame) -> DataFrame:
    """Labelled fraud count and share per payload category."""
    return (
        clean.groupBy("category")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.count_if(_is_fraud()).alias("fraud_count"))
        .withColumn("fraud_pct", ratio_pct(F.col("fraud_count"), F.col("tx_count")))
    )


def detected_fraud_rate(silver: DataFrame, daily: bool = False) -> DataFrame:
    """Share of silver rows the rules flag as suspicious (label not used)."""
    keys = ["event_date"] if daily else []
    agg = silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tx_count"), F.count_if(F.col("is_suspicious")).alias("suspicious_count")
    )
    return agg.withColumn("suspicious_pct", ratio_pct(F.col("suspicious_count"), F.col("tx_count")))


def daily_summary(silver: DataFrame) -> DataFrame:
    """Gold daily summary per UTC event day.

    active_accounts is an exact distinct count. It is computed as a second
    aggregation over (day, account) pairs, so each account is combined
    map-side once per day and no single task sees one day's raw rows.
    """
    per_account = silver.groupBy("event_date", "account_id").agg(
        F.count(F.lit(1)).alias("n"),
        money_sum(F.col("amount")).alias("total"),
        F.max("amount").alias("max_amount"),
        F.count_if(_is_fraud()).alias("fraud"),
        F.count_if(F.col("is_suspicious")).alias("suspicious"),
    )
    day = per_account.groupBy("event_date").agg(
        F.sum("n").alias("tx_count"),
        F.sum("total").try_cast("decimal(18,2)").alias("total_amount"),
        F.max("max_amount").alias("max_amount"),
        F.count("account_id").alias("active_accounts"),
        F.sum("fraud").alias("labelled_fraud_count"),
        F.sum("suspicious").alias("suspicious_count"),
    )
    return day.select(
        "event_date",
        F.col("tx_count").cast("bigint").alias("tx_count"),
        "total_amount",
        (F.col("total_amount").cast("double") / F.col("tx_count").cast("double")).alias("avg_amount"),
        "max_amount",
        F.col("active_accounts").cast("bigint").alias("active_accounts"),
        F.col("labelled_fraud_count").cast("bigint").alias("labelled_fraud_count"),
        F.col("suspicious_count").cast("bigint").alias("suspicious_count"),
        ratio_pct(F.col("suspicious_count"), F.col("tx_count")).alias("suspicious_pct"),
    )


#: Figures of the daily summary whose change restates a day.
RESTATED_FIGURES = ["tx_count", "total_amount", "max_amount", "active_accounts", "labelled_fraud_count", "suspicious_count"]


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days on which two daily summaries differ, with the figures of both sides.

    ``changed_columns`` names the figures that differ; it is null for a day that only one side has.
    """
    def side(summary: DataFrame, name: str) -> DataFrame:
        return summary.select("event_date", F.struct(*RESTATED_FIGURES).alias(name))

    both = side(before, "old").join(side(after, "new"), "event_date", "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in RESTATED_FIGURES]))
    changed = both.withColumn("changed_columns", F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), differing))
    figures = [F.col(f"{side}.{c}").alias(f"{c}_{name}") for c in RESTATED_FIGURES for side, name in (("old", "before"), ("new", "after"))]
    return changed.where("changed_columns IS NULL OR size(changed_columns) > 0").select("event_date", "changed_columns", *figures)


def rule_reasons() -> Column:
    """Names of the rules that fired, comma separated."""
    return F.concat_ws(
        ",",
        F.when(F.col("is_amount_outlier"), F.lit("amount_outlier")),
        F.when(F.col("is_impossible_travel"), F.lit("impossible_travel")),
    )


def fraud_cases(silver: DataFrame) -> DataFrame:
    """Suspicious transactions for investigation, with the rules that fired.

    Rows are chosen by the rules only; the label is copied for review.
    """
    return silver.where(F.col("is_suspicious")).select(
        "transaction_id",
        "account_id",
        "event_ts",
        "event_date",
        "amount",
        "merchant",
        "distance_km",
        rule_reasons().alias("reasons"),
        "is_fraud",
    )


def fraud_cases_by_reason(cases: DataFrame) -> DataFrame:
    """Cases per day and combination of rules, with labelled frauds."""
    return cases.groupBy("event_date", "reasons").agg(
        F.count(F.lit(1)).alias("case_count"),
        F.count_if(_is_fraud()).alias("labelled_fraud"),
        money_sum(F.col("amount")).alias("total_amount"),
    )


def account_profile(silver: DataFrame) -> DataFrame:
    """Behaviour profile per account.

    Exact medians come from Spark's aggregate;
    the median's partial buffers hold (distinct amount, count) pairs, so a hot
    account is combined map-side and bounded by its distinct amounts. The
    deviation comes from exact decimal sums, subtracted as decimals, so the same
    rows give the same digits in any order and equal amounts give 0. Where an
    amount or a sum is too large for that, Spark's deviation is taken.
    """
    exact = F.col("amount").try_cast("decimal(18,6)")
    agg = silver.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        money_sum(F.col("amount")).alias("total_amount"),
        F.median("amount").alias("median_amount"),
        F.count(exact).alias("exact_count"),
        F.try_sum(exact).alias("sum"),
        F.try_sum(exact * exact).alias("squares"),
        F.stddev_samp("amount").alias("deviation"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count_if(F.col("is_suspicious")).alias("suspicious_count"),
    )
    n = F.col("tx_count")
    spread = F.try_subtract(F.try_multiply(n.cast("decimal(12,0)"), F.col("squares")), F.try_multiply(F.col("sum"), F.col("sum")))
    deviation = F.sqrt(F.greatest(spread.cast("double"), F.lit(0.0)) / (n.cast("double") * (n - 1)))
    return agg.select(
        "account_id",
        F.col("tx_count").cast("bigint").alias("tx_count"),
        "total_amount",
        (F.col("total_amount").cast("double") / F.col("tx_count").cast("double")).alias("avg_amount"),
        "median_amount",
        F.when(n > 1, F.when((F.col("exact_count") == n) & spread.isNotNull(), deviation).otherwise(F.col("deviation"))).alias(
            "stddev_amount"
        ),
        "first_seen",
        "last_seen",
        F.col("suspicious_count").cast("bigint").alias("suspicious_count"),
    )


def _ranked(agg: DataFrame, k: int, order: list[Column], per: list[str] | None = None) -> DataFrame:
    """First ``k`` rows of ``agg`` by ``order``, numbered from 1.

    Without ``per`` this is a global top-k: Spark plans ``orderBy().limit(k)``
    as a per-partition top-k and a final merge of k rows per partition, never
    an unpartitioned window over all groups. With ``per`` the ranking window is
    partitioned by those keys, and each partition's input is first cut to its
    local top k by Spark's window group limit.
    """
    if per:
        w = Window.partitionBy(*per).orderBy(*order)
        return agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = agg.orderBy(*order).limit(k)
    # Numbering k rows: the window below sees at most k rows.
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w))


def top_merchants(clean: DataFrame, k: int = 10, daily: bool = False) -> DataFrame:
    """Merchants with the most clean transactions, ties by merchant name."""
    keys = ["event_date", "merchant"] if daily else ["merchant"]
    agg = (
        clean.where(F.col("merchant").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("tx_count"), money_sum(F.col("amount")).alias("total_amount"))
    )
    ranked = _ranked(agg, k, [F.col("tx_count").desc(), F.col("merchant").asc()], ["event_date"] if daily else None)
    cols = (["event_date"] if daily else []) + [
        F.col("rank").cast("int").alias("rank"),
        "merchant",
        "tx_count",
        "total_amount",
    ]
    return ranked.select(*cols)


def top_suspicious_accounts(silver: DataFrame, k: int = 10) -> DataFrame:
    """Accounts with the most suspicious transactions, ties by account id."""
    agg = (
        silver.groupBy("account_id")
        .agg(
            F.count_if(F.col("is_suspicious")).alias("suspicious_count"),
            money_sum(F.when(F.col("is_suspicious"), F.col("amount"))).alias("suspicious_amount"),
            F.count(F.lit(1)).alias("tx_count"),
        )
        .where(F.col("suspicious_count") > 0)
    )
    ranked = _ranked(agg, k, [F.col("suspicious_count").desc(), F.col("account_id").asc()])
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "account_id",
        F.col("suspicious_count").cast("bigint").alias("suspicious_count"),
        "suspicious_amount",
        F.col("tx_count").cast("bigint").alias("tx_count"),
    )


def rule_precision_recall(silver: DataFrame) -> DataFrame:
    """Confusion counts of the rules against the label, precision, recall."""
    pos = _is_fraud()
    pred = F.coalesce(F.col("is_suspicious"), F.lit(False))
    agg = silver.agg(
        F.count_if(pos & pred).alias("true_positives"),
        F.count_if(~pos & pred).alias("false_positives"),
        F.count_if(pos & ~pred).alias("false_negatives"),
        F.count_if(~pos & ~pred).alias("true_negatives"),
    )
    tp = F.col("true_positives").cast("double")
    return agg.select(
        "true_positives",
        "false_positives",
        "false_negatives",
        "true_negatives",
        F.try_divide(tp, tp + F.col("false_positives")).alias("precision"),
        F.try_divide(tp, tp + F.col("false_negatives")).alias("recall"),
    )


def volume_by_merchant_category(enriched: DataFrame) -> DataFrame:
    """Daily count and amount per dimension category; unmatched rows form
    their own null group per day."""
    return enriched.groupBy("event_date", "merchant_category").agg(
        F.count(F.lit(1)).alias("tx_count"), money_sum(F.col("amount")).alias("total_amount")
    )


def unmatched_merchants(enriched: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchants of clean transactions without a category, with volume.

    in_dimension tells whether the dimension lists the merchant (with a null
    category) or misses it entirely.
    """
    agg = (
        enriched.where(F.col("merchant").isNotNull() & F.col("merchant_category").isNull())
        .groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("tx_count"), money_sum(F.col("amount")).alias("total_amount"))
    )
    known = merchants.select("merchant").where(F.col("merchant").isNotNull()).distinct().withColumn("in_dim", F.lit(True))
    return agg.join(known, "merchant", "left").select(
        "merchant", "tx_count", "total_amount", F.coalesce(F.col("in_dim"), F.lit(False)).alias("in_dimension")
    )


def hourly_suspicious_rate(silver: DataFrame) -> DataFrame:
    """Share of silver rows the rules flag as suspicious, per UTC hour of event time."""
    size = period_micros("hour")
    hours = silver.groupBy(floor_to(F.col("event_ts"), size).alias("window_start")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.count_if(F.col("is_suspicious")).alias("suspicious_count")
    )
    return hours.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(size)).alias("window_end"),
        "tx_count",
        "suspicious_count",
        ratio_pct(F.col("suspicious_count"), F.col("tx_count")).alias("suspicious_pct"),
    )


def merchant_category_fraud_share(enriched: DataFrame) -> DataFrame:
    """Labelled frauds per dimension category: their share of the category's
    rows, and of all labelled frauds. Rows without a category are one group."""
    groups = enriched.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("tx_count"), F.count_if(_is_fraud()).alias("fraud_count")
    )
    # one row per category is all that this window sees
    all_frauds = F.sum("fraud_count").over(Window.partitionBy(F.lit(1)))
    return groups.withColumn("fraud_pct", ratio_pct(F.col("fraud_count"), F.col("tx_count"))).withColumn(
        "share_of_frauds_pct", ratio_pct(F.col("fraud_count"), all_frauds)
    )


def device_sharing_accounts(clean: DataFrame) -> DataFrame:
    """Devices that at least two accounts use, with their accounts and rows.

    Account ids that differ only in the case of a-z are one account. Rows are
    first counted per (device, account), so a busy device is combined map-side.
    """
    account = F.translate("account_id", string.ascii_lowercase, string.ascii_uppercase)
    return (
        clean.where(F.col("device_id").isNotNull())
        .groupBy("device_id", account.alias("account"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("account_count"), F.sum("n").alias("tx_count"))
        .where(F.col("account_count") > 1)
    )


def approx_active_accounts_daily(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct accounts per day estimated with HyperLogLog++ (relative
    standard deviation ``rsd``); the transaction count is exact."""
    return clean.groupBy("event_date").agg(
        F.approx_count_distinct("account_id", rsd).cast("bigint").alias("approx_active_accounts"),
        F.count(F.lit(1)).alias("tx_count"),
    )


def approx_account_median(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median amount per account from Spark's quantile sketch.

    ``percentile_approx`` returns one of the account's amounts whose rank is
    within n / accuracy of the middle; its sketch has bounded size per group,
    so a hot account costs memory in proportion to ``accuracy``, not rows.
    """
    return clean.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.percentile_approx("amount", 0.5, accuracy).alias("approx_median_amount"),
    )


def filter_by_amount(clean: DataFrame, min_amount: float = 1000.0) -> DataFrame:
    """Clean transactions with an amount strictly above ``min_amount``."""
    return clean.where(F.col("amount") > F.lit(min_amount)).select(
        "transaction_id", "account_id", "event_ts", "amount", "merchant", "is_fraud"
    )
