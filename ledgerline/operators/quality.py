"""Data-quality checks. Each returns a DataFrame so results can be stored,
queried and alerted on like any other table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import money_sum, ratio_pct
from ledgerline.operators.cleaning import with_validity
from ledgerline.schemas import CATEGORIES, TRANSACTION_TYPES

VALIDATION_RULES = ["missing_transaction_id", "missing_account_id", "bad_amount", "bad_timestamp"]


def completeness(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Percentage of filled (non-null) values per column, in one pass.

    NaN and empty text count as filled. filled_pct is null for an empty table.
    """
    cols = list(columns) if columns else df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__f{i}") for i, c in enumerate(cols)])
    stacked = agg.select(
        F.col("__rows").alias("rows"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__f{i}").alias("filled")) for i, c in enumerate(cols)])
        ).alias("c"),
    )
    return stacked.select(
        F.col("c.column_name").alias("column_name"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("c.filled").cast("bigint").alias("filled"),
        ratio_pct(F.col("c.filled"), F.col("rows")).alias("filled_pct"),
    )


def _rule_rows(counts: DataFrame, rules: Sequence[str]) -> DataFrame:
    stacked = counts.select(
        F.col("rows"),
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("failed")) for r in rules])).alias("r"),
    )
    return stacked.select(
        F.col("r.rule").alias("rule"),
        F.col("r.failed").cast("bigint").alias("failed"),
        F.col("rows").cast("bigint").alias("rows"),
        ratio_pct(F.col("r.failed"), F.col("rows")).alias("failure_pct"),
    )


def validation_counts(bronze: DataFrame) -> DataFrame:
    """One row: all rows, rows failing each rule, and valid rows beyond the
    first per transaction id (duplicate_transaction_id).

    The distinct count is planned by Spark as a grouping on the id first,
    so it is partially aggregated and shuffled by id, never gathered whole.
    """
    flagged = with_validity(bronze)
    return flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(r)).alias(r) for r in VALIDATION_RULES],
        (F.count_if(F.col("is_valid")) - F.count_distinct(F.when(F.col("is_valid"), F.col("transaction_id")))).alias(
            "duplicate_transaction_id"
        ),
    )


def validation_report(bronze: DataFrame) -> DataFrame:
    """Failures and failure rate per validation rule, over all bronze rows."""
    return _rule_rows(validation_counts(bronze), VALIDATION_RULES + ["duplicate_transaction_id"])


# Expectations declared for clean transactions: (kind, column, argument).
CLEAN_EXPECTATIONS = [
    ("not_null", "transaction_id", None),
    ("not_null", "account_id", None),
    ("not_null", "event_ts", None),
    ("unique", "transaction_id", None),
    ("range", "amount", (0.01, 10000.0)),
    ("range", "lat", (-90.0, 90.0)),
    ("range", "lon", (-180.0, 180.0)),
    ("in_set", "transaction_type", TRANSACTION_TYPES),
    ("in_set", "category", CATEGORIES),
]


def _failures(kind: str, column: str, arg) -> F.Column:
    c = F.col(column)
    if kind == "not_null":
        return F.count_if(c.isNull())
    if kind == "unique":
        # rows beyond the first per value; Spark plans the distinct count as
        # a partial aggregation on the column, so no value is gathered whole
        return F.count(c) - F.count_distinct(c)
    if kind == "range":
        lo, hi = arg
        return F.count_if(c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi))))
    if kind == "in_set":
        return F.count_if(c.isNotNull() & ~c.isin(*arg))
    raise ValueError(f"unknown expectation kind: {kind!r}")


def check_expectations(df: DataFrame, rules=CLEAN_EXPECTATIONS) -> DataFrame:
    """Run declared expectations in one aggregation, one row per rule.

    Kinds: not_null; unique (rows beyond the first per value fail); range
    (inclusive bounds, nulls pass); in_set (exact match, nulls pass). failed
    counts the breaking rows and passed is failed = 0.
    """
    counts = df.agg(*[_failures(k, c, a).alias(f"__r{i}") for i, (k, c, a) in enumerate(rules)])
    entries = [
        F.struct(F.lit(k).alias("e"), F.lit(c).alias("c"), F.col(f"__r{i}").cast("bigint").alias("f"))
        for i, (k, c, _) in enumerate(rules)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("x")).select(
        F.col("x.e").alias("expectation"),
        F.col("x.c").alias("column_name"),
        F.col("x.f").alias("failed"),
        (F.col("x.f") == 0).alias("passed"),
    )


def reconcile(detail: DataFrame, summary: DataFrame, key: str = "event_date") -> DataFrame:
    """Compare a gold summary with the silver detail it was built from.

    Per key present on either side: the detail's row count and exact amount
    sum, the summary's tx_count and total_amount, and a status of ok,
    mismatch, missing_in_gold or missing_in_silver.
    """
    d = detail.groupBy(key).agg(
        F.count(F.lit(1)).alias("silver_count"), money_sum(F.col("amount")).alias("silver_total")
    )
    g = summary.select(key, F.col("tx_count").alias("gold_count"), F.col("total_amount").cast("decimal(18,2)").alias("gold_total"))
    j = d.join(g, key, "full")
    status = (
        F.when(F.col("gold_count").isNull(), F.lit("missing_in_gold"))
        .when(F.col("silver_count").isNull(), F.lit("missing_in_silver"))
        .when(
            (F.col("silver_count") == F.col("gold_count")) & F.col("silver_total").eqNullSafe(F.col("gold_total")),
            F.lit("ok"),
        )
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        key,
        F.col("silver_count").cast("bigint").alias("silver_count"),
        F.col("gold_count").cast("bigint").alias("gold_count"),
        "silver_total",
        "gold_total",
        status.alias("status"),
    )


class ReconciliationError(RuntimeError):
    """Raised when gold does not agree with silver."""


def assert_reconciled(report: DataFrame) -> DataFrame:
    """Fail the run when any reconciliation status is not 'ok'."""
    bad = report.where(F.col("status") != "ok").limit(20).collect()
    if bad:
        raise ReconciliationError(f"gold and silver disagree on {len(bad)}+ keys, e.g. {bad[0].asDict()}")
    return report


def layer_day_volume(df: DataFrame, layer: str, day: F.Column) -> DataFrame:
    """Rows, data files and stored bytes per day of one stored layer.

    Files and bytes come from each row's ``_metadata`` (the file it was read
    from), so ``df`` must be a direct scan of the stored table.
    """
    per_file = df.select(
        day.alias("day"), F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")
    ).groupBy("day", "f").agg(F.count(F.lit(1)).alias("n"), F.max("s").alias("s"))
    return per_file.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("s").cast("bigint").alias("bytes"),
    ).withColumn("layer", F.lit(layer))


def layer_volume(volumes: Sequence[DataFrame], max_growth: float | None = None) -> DataFrame:
    """Union per-layer day volumes and add day-over-day growth (rows divided
    by the rows of the layer's previous present day).

    With ``max_growth``, an ``excessive_growth`` column flags days whose
    growth is above it; days with no rows are absent, so an empty layer shows
    as a missing day.
    """
    allv = volumes[0]
    for v in volumes[1:]:
        allv = allv.unionByName(v)
    w = Window.partitionBy("layer").orderBy("day")
    out = allv.select(
        "layer",
        "day",
        "rows",
        "files",
        "bytes",
        F.try_divide(F.col("rows").cast("double"), F.lag("rows").over(w).cast("double")).alias("growth"),
    )
    if max_growth is not None:
        out = out.withColumn("excessive_growth", F.coalesce(F.col("growth") > F.lit(max_growth), F.lit(False)))
    return out


def layer_alerts(volumes: dict[str, DataFrame], max_growth: float = 2.0) -> DataFrame:
    """Every day of every layer with its rows, growth and status.

    ``volumes`` holds ``day`` and ``rows`` for each layer's days with rows. Days
    between a layer's first and last that are missing there have 0 rows and are
    'empty'; growth is measured from the last day that has any, and above
    ``max_growth`` the status is 'excessive_growth', otherwise 'ok'. A layer
    without rows is one 'empty' row without a day.
    """
    spark = next(iter(volumes.values())).sparkSession
    parts = []
    for layer, days in volumes.items():
        parts.append(days.select(F.lit(layer).alias("layer"), "day", F.col("rows").cast("bigint").alias("rows")))
    known = reduce(DataFrame.unionByName, parts).where("day IS NOT NULL AND rows > 0")
    growth = F.col("rows") / F.lag("rows").over(Window.partitionBy("layer").orderBy("day"))
    known = known.withColumn("growth", growth)
    span = known.groupBy("layer").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    layers = spark.createDataFrame([(name,) for name in volumes], "layer string")
    calendar = layers.join(span, "layer", "left").select("layer", F.explode_outer(F.sequence("first", "last")).alias("day"))
    status = (
        F.when(F.col("rows").isNull(), "empty").when(F.col("growth") > F.lit(max_growth), "excessive_growth").otherwise("ok")
    )
    found = calendar.join(known, ["layer", "day"], "left")
    return found.select("layer", "day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "growth", status.alias("status"))
