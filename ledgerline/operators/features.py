"""Per-account sequence features and the silver table.

Every feature here looks along one account's transactions in event order
(event time, then transaction id): time since the previous transaction, the
number of transactions in the trailing 24 hours, the mean and sample standard
deviation of all earlier amounts, and the distance from the previous
location.

Skew. A single account may hold a large share of all rows, so no step puts a
whole account into one task. Accounts with more than ``chunk_rows`` clean rows
are cut into equal-width time chunks of about ``chunk_rows`` rows each, and a
chunk left with more than twice that by a burst is cut again over its own
span; the windows run
per (account, chunk), and what a chunk needs from the chunks before it (row
counts, amount moments, the last row) comes from a small per-chunk summary
whose prefix is taken per account. The trailing 24-hour count is a difference
of two running counts: up to the row's time, and up to 24 hours earlier; the
second one is read from a "probe" row placed at the earlier time in whichever
chunk holds it and joined back by transaction id. Accounts below the
threshold are one chunk, which makes the same plan an ordinary account window.

Volume. Almost every account fits one task, and then both running counts are
window frames of the row itself. ``with_account_features`` therefore shuffles
the rows of such accounts once, whole, and takes all their features there;
only accounts above ``chunk_rows`` go through chunks and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.geo import haversine_km
from ledgerline.functions.timefmt import MICROS_PER_HOUR, MICROS_PER_SECOND
from ledgerline.schemas import SILVER_COLUMNS
from ledgerline.sources.tables import materialize

DEFAULT_CHUNK_ROWS = 2_000_000
# Chunk ids are first-level index * SUB_CHUNKS + part within a split chunk.
SUB_CHUNKS = 1 << 20
LOOKBACK_MICROS = 24 * MICROS_PER_HOUR
TRAVEL_GAP_MICROS = 30 * 60 * MICROS_PER_SECOND
TRAVEL_KM = 500.0
OUTLIER_SIGMAS = 3.0
OUTLIER_MIN_HISTORY = 5
# Accounts are first counted together in this many groups.
COUNT_GROUPS = 1 << 16


def _merge_moments(na: Column, ma: Column, m2a: Column, nb: Column, mb: Column, m2b: Column) -> tuple[Column, Column, Column]:
    """Combine (count, mean, sum of squared deviations) of two disjoint sets."""
    na = F.coalesce(na, F.lit(0))
    nb = F.coalesce(nb, F.lit(0))
    n = na + nb
    delta = mb - ma
    mean = F.when(na == 0, mb).when(nb == 0, ma).otherwise(ma + delta * nb / n)
    m2 = (
        F.when(na == 0, m2b)
        .when(nb == 0, m2a)
        .otherwise(m2a + m2b + delta * delta * na * nb / n)
    )
    return n, mean, m2


def account_sequence_features(clean: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Sequence features of each clean transaction, keyed by transaction_id.

    Returns transaction_id, seconds_since_previous, tx_count_24h,
    prior_count, prior_mean, prior_stddev, is_amount_outlier, distance_km and
    is_impossible_travel.
    """
    base = clean.select(
        "account_id",
        "transaction_id",
        F.unix_micros("event_ts").alias("us"),
        "amount",
        "lat",
        "lon",
    )

    # Accounts too large for one task get a chunk width. The list is bounded
    # by rows / chunk_rows and is used once; adaptive execution broadcasts it
    # only when its measured size is under the broadcast threshold.
    hot = (
        base.groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("us").alias("lo"), F.max("us").alias("hi"))
        .where(F.col("n") > F.lit(chunk_rows))
        .select(
            "account_id",
            "lo",
            F.greatest(
                F.lit(1).cast("bigint"),
                F.ceil((F.col("hi") - F.col("lo") + 1) * F.lit(float(chunk_rows)) / F.col("n")).cast("bigint"),
            ).alias("width"),
        )
    )
    marked = base.join(hot, "account_id", "left")

    def first_level(t: Column) -> Column:
        return F.when(F.col("width").isNull(), F.lit(0).cast("bigint")).otherwise(
            F.floor((t - F.col("lo")) / F.col("width")).cast("bigint")
        )

    # Equal-width chunks assume a hot account's rows spread over its time
    # span. A chunk that still holds more than twice chunk_rows (a burst) is
    # cut again by width over its own span; the list of such chunks is
    # bounded by rows / chunk_rows, like the hot list.
    splits = (
        marked.where(F.col("width").isNotNull())
        .select("account_id", first_level(F.col("us")).alias("c1"), "us")
        .groupBy("account_id", "c1")
        .agg(F.count(F.lit(1)).alias("n1"), F.min("us").alias("lo1"), F.max("us").alias("hi1"))
        .where(F.col("n1") > F.lit(2 * chunk_rows))
        .withColumn(
            "width2",
            F.greatest(
                F.lit(1).cast("bigint"),
                F.ceil((F.col("hi1") - F.col("lo1") + 1) * F.lit(float(chunk_rows)) / F.col("n1")).cast("bigint"),
            ),
        )
        .select(
            "account_id",
            "c1",
            "lo1",
            "width2",
            F.floor((F.col("hi1") - F.col("lo1")) / F.col("width2")).cast("bigint").alias("last_c2"),
        )
    )

    # Each row and its probe come out of one scan: the probe sits 24 hours
    # and one microsecond earlier, in whichever chunk holds that time.
    probe_us = F.col("us") - F.lit(LOOKBACK_MICROS + 1)
    pair = F.explode(
        F.array(
            F.struct(F.lit(1).alias("kind"), F.col("us").alias("t")),
            F.struct(F.lit(0).alias("kind"), probe_us.alias("t")),
        )
    )
    exploded = (
        marked.select("account_id", "transaction_id", "amount", "lat", "lon", "lo", "width", pair.alias("e"))
        .withColumn("c1", first_level(F.col("e.t")))
        .join(splits, ["account_id", "c1"], "left")
    )
    is_real = F.col("e.kind") == 1
    # A time before or after a split chunk's rows goes to its first or last
    # part, which gives the same running counts.
    c2 = F.when(F.col("width2").isNull(), F.lit(0).cast("bigint")).otherwise(
        F.least(F.col("last_c2"), F.greatest(F.lit(0).cast("bigint"), F.floor((F.col("e.t") - F.col("lo1")) / F.col("width2")).cast("bigint")))
    )
    chunk = F.col("c1") * F.lit(SUB_CHUNKS) + c2
    events = exploded.select(
        "account_id",
        chunk.alias("chunk"),
        F.col("e.t").alias("us"),
        F.col("e.kind").alias("kind"),
        "transaction_id",
        F.when(is_real, F.col("amount")).alias("amount"),
        F.when(is_real, F.col("lat")).alias("lat"),
        F.when(is_real, F.col("lon")).alias("lon"),
        F.col("width").isNotNull().alias("hot"),
    ).where(F.col("chunk") >= 0)

    part = ["account_id", "chunk"]
    w_rows = Window.partitionBy(*part).orderBy("us", "kind", "transaction_id")
    before = w_rows.rowsBetween(Window.unboundedPreceding, -1)
    w_upto = Window.partitionBy(*part).orderBy("us").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    real_amount = F.when(F.col("kind") == 1, F.col("amount"))
    windowed = events.select(
        "account_id",
        "chunk",
        "us",
        "kind",
        "transaction_id",
        "amount",
        "lat",
        "lon",
        F.last(F.when(F.col("kind") == 1, F.struct("us", "lat", "lon")), ignorenulls=True).over(before).alias("prev_in"),
        F.count(real_amount).over(before).alias("i_n"),
        F.avg(real_amount).over(before).alias("i_mean"),
        F.var_pop(real_amount).over(before).alias("i_var"),
        F.min(real_amount).over(before).alias("i_min"),
        F.max(real_amount).over(before).alias("i_max"),
        F.sum(F.col("kind")).over(w_upto).alias("upto_in"),
    )

    # Per-chunk summary of hot accounts and its prefix per account. Accounts
    # below the threshold are a single chunk with nothing before it, so only
    # hot rows are summarised: the table has one row per hot chunk, and every
    # chunk index between a hot account's first and last is present so that a
    # probe always finds its chunk.
    hot_reals = events.where(F.col("hot") & (F.col("kind") == 1))
    summary = hot_reals.groupBy(*part).agg(
        F.count(F.lit(1)).alias("c_n"),
        F.avg("amount").alias("c_mean"),
        (F.var_pop("amount") * F.count(F.lit(1))).alias("c_m2"),
        F.min("amount").alias("c_min"),
        F.max("amount").alias("c_max"),
        F.max("us").alias("c_last_us"),
    )
    # The last row of each hot chunk (latest time, then largest id): only the
    # rows at the chunk's latest time are kept by a join with the small
    # summary, so the struct comparison runs on a handful of rows.
    tails = (
        hot_reals.join(summary.select(*part, F.col("c_last_us").alias("us")), [*part, "us"], "left_semi")
        .groupBy(*part)
        .agg(F.max(F.struct("transaction_id", "lat", "lon")).alias("t"))
        .select(*part, F.col("t.lat").alias("c_last_lat"), F.col("t.lon").alias("c_last_lon"))
    )
    summary = summary.join(tails, part, "left").withColumn(
        "c_last",
        F.when(
            F.col("c_last_us").isNotNull(),
            F.struct(F.col("c_last_us").alias("us"), F.col("c_last_lat").alias("lat"), F.col("c_last_lon").alias("lon")),
        ),
    )
    # Chunk 0 holds each hot account's first row, so the chunk range is
    # 0..last chunk (and every part of a split chunk); the first chunk's mean
    # is the shift that keeps the running sums of squares well conditioned.
    dense_first = summary.groupBy("account_id").agg(
        F.max(F.floor(F.col("chunk") / F.lit(SUB_CHUNKS))).cast("bigint").alias("last_c1"),
        F.min_by("c_mean", "chunk").alias("shift"),
    ).select("account_id", "shift", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last_c1"))).alias("c1"))
    dense_hot = (
        dense_first.join(splits.select("account_id", "c1", "last_c2"), ["account_id", "c1"], "left")
        .select(
            "account_id",
            "shift",
            "c1",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.col("last_c2"), F.lit(0).cast("bigint")))).alias("c2"),
        )
        .select("account_id", "shift", (F.col("c1") * F.lit(SUB_CHUNKS) + F.col("c2")).alias("chunk"))
    )
    chunks = dense_hot.join(summary, part, "left").fillna({"c_n": 0})
    w_acc = Window.partitionBy("account_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.col("shift"), F.lit(0.0))
    dev = F.col("c_mean") - shift
    prefix = chunks.select(
        *part,
        F.coalesce(F.sum("c_n").over(w_acc), F.lit(0)).alias("p_n"),
        F.sum(F.col("c_n") * dev).over(w_acc).alias("p_s"),
        F.sum(F.col("c_m2") + F.col("c_n") * dev * dev).over(w_acc).alias("p_q"),
        F.min("c_min").over(w_acc).alias("p_min"),
        F.max("c_max").over(w_acc).alias("p_max"),
        F.last("c_last", ignorenulls=True).over(w_acc).alias("p_last"),
        shift.alias("p_shift"),
    )
    prefix = prefix.select(
        *part,
        "p_n",
        (F.col("p_shift") + F.try_divide(F.col("p_s"), F.col("p_n").cast("double"))).alias("p_mean"),
        F.greatest(F.lit(0.0), F.col("p_q") - F.try_divide(F.col("p_s") * F.col("p_s"), F.col("p_n").cast("double"))).alias(
            "p_m2"
        ),
        "p_min",
        "p_max",
        "p_last",
    )

    joined = windowed.join(prefix, part, "left")
    upto = F.coalesce(F.col("p_n"), F.lit(0)) + F.col("upto_in")

    i_m2 = F.col("i_var") * F.col("i_n")
    n, mean, m2 = _merge_moments(F.col("p_n"), F.col("p_mean"), F.col("p_m2"), F.col("i_n"), F.col("i_mean"), i_m2)
    lo_amt = F.least(F.col("p_min"), F.col("i_min"))
    hi_amt = F.greatest(F.col("p_max"), F.col("i_max"))
    stddev = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(lo_amt == hi_amt, F.lit(0.0))
        .otherwise(F.sqrt(F.greatest(F.lit(0.0), m2) / (n - 1)))
    )
    has_prev_in = F.col("prev_in").isNotNull()
    real = F.col("kind") == 1

    def on_real(c: Column) -> Column:
        return F.when(real, c)

    # A real row and its probe meet again by transaction id: one hash
    # aggregation over two rows per id instead of a self-join of the window.
    per_row = joined.select(
        "transaction_id",
        on_real(F.col("us")).alias("r_us"),
        on_real(F.col("amount")).alias("r_amount"),
        on_real(F.col("lat")).alias("r_lat"),
        on_real(F.col("lon")).alias("r_lon"),
        on_real(upto).alias("upto_real"),
        F.when(~real, upto).alias("upto_probe"),
        on_real(n).alias("r_n"),
        on_real(F.when(n > 0, mean)).alias("r_mean"),
        on_real(stddev).alias("r_sd"),
        on_real(F.when(has_prev_in, F.col("prev_in.us")).otherwise(F.col("p_last.us"))).alias("prev_us"),
        on_real(F.when(has_prev_in, F.col("prev_in.lat")).otherwise(F.col("p_last.lat"))).alias("prev_lat"),
        on_real(F.when(has_prev_in, F.col("prev_in.lon")).otherwise(F.col("p_last.lon"))).alias("prev_lon"),
    )
    cols = [c for c in per_row.columns if c != "transaction_id"]
    out = per_row.groupBy("transaction_id").agg(*[F.max(c).alias(c) for c in cols])

    return out.select(
        "transaction_id",
        *_sequence_columns(F.col("upto_real") - F.coalesce(F.col("upto_probe"), F.lit(0))),
    )


def _sequence_columns(tx_count_24h: Column) -> list[Column]:
    """The sequence features of rows that hold their own values (``r_us``, ``r_amount``,
    ``r_lat``, ``r_lon``), those of the row before (``prev_us``, ``prev_lat``, ``prev_lon``)
    and count, mean and deviation of all earlier amounts (``r_n``, ``r_mean``, ``r_sd``)."""
    gap = F.col("r_us") - F.col("prev_us")
    distance = haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("r_lat"), F.col("r_lon"))
    outlier = (
        (F.col("r_n") >= OUTLIER_MIN_HISTORY)
        & (F.col("r_sd") > 0)
        & (F.col("r_amount") > F.col("r_mean") + F.lit(OUTLIER_SIGMAS) * F.col("r_sd"))
    )
    return [
        (gap / F.lit(float(MICROS_PER_SECOND))).alias("seconds_since_previous"),
        tx_count_24h.cast("bigint").alias("tx_count_24h"),
        F.col("r_n").cast("bigint").alias("prior_count"),
        F.col("r_mean").alias("prior_mean"),
        F.col("r_sd").alias("prior_stddev"),
        F.coalesce(outlier, F.lit(False)).alias("is_amount_outlier"),
        distance.alias("distance_km"),
        F.coalesce((distance > F.lit(TRAVEL_KM)) & (gap < F.lit(TRAVEL_GAP_MICROS)), F.lit(False)).alias(
            "is_impossible_travel"
        ),
    ]


def large_accounts(clean: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Accounts with more than ``chunk_rows`` rows, at most one per ``chunk_rows`` rows of the table.

    Such an account lies in a group of accounts that is as large, so only the
    accounts of large groups are counted one by one.
    """
    group = F.pmod(F.xxhash64("account_id"), F.lit(COUNT_GROUPS)).alias("__group")
    keys = clean.select("account_id", group)
    full = keys.groupBy("__group").count().where(F.col("count") > F.lit(chunk_rows)).select("__group")
    counts = keys.join(F.broadcast(full), "__group", "left_semi").groupBy("account_id").count()
    return counts.where(F.col("count") > F.lit(chunk_rows)).select("account_id")


def with_account_features(clean: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, grouped_by: Sequence[str] = ()) -> DataFrame:
    """``clean`` with the sequence features of each row and its account's mean and median amount.

    The rows of accounts that fit one task are shuffled once. ``grouped_by``
    names columns that follow from the account id; these rows then come
    grouped by them, ready for a table partitioned that way.
    """
    large = materialize(large_accounts(clean, chunk_rows), "large-accounts")
    if large.isEmpty():
        return _whole_account_features(clean, grouped_by)
    rows = clean.join(F.broadcast(large), "account_id", "left_semi")
    chunked = rows.join(account_sequence_features(rows, chunk_rows), "transaction_id")
    whole = _whole_account_features(clean.join(F.broadcast(large), "account_id", "left_anti"), grouped_by)
    return whole.unionByName(enrich_account_history(chunked, rows))


def _whole_account_features(clean: DataFrame, grouped_by: Sequence[str] = ()) -> DataFrame:
    """Features of accounts that fit one task, all from windows over one partitioning and sort."""
    if grouped_by:
        clean = clean.repartitionByRange(*grouped_by, "account_id")
    account = Window.partitionBy(*grouped_by, "account_id")
    by_row = account.orderBy("r_us", "transaction_id")
    before = by_row.rowsBetween(Window.unboundedPreceding, -1)
    by_time = account.orderBy("r_us")
    upto = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    day_before = by_time.rangeBetween(Window.unboundedPreceding, -(LOOKBACK_MICROS + 1))
    amount = F.col("amount")
    rows = clean.withColumn("r_us", F.unix_micros("event_ts")).select(
        "*",
        F.lag("r_us").over(by_row).alias("prev_us"),
        F.lag("lat").over(by_row).alias("prev_lat"),
        F.lag("lon").over(by_row).alias("prev_lon"),
        F.count(amount).over(before).alias("r_n"),
        F.avg(amount).over(before).alias("r_mean"),
        F.var_pop(amount).over(before).alias("r_var"),
        F.min(amount).over(before).alias("r_min"),
        F.max(amount).over(before).alias("r_max"),
    )
    rows = rows.select(
        "*", F.count(F.lit(1)).over(upto).alias("upto"), F.count(F.lit(1)).over(day_before).alias("upto_day_before")
    )
    # Amounts with up to six decimals are summed exactly, so the mean has the same digits in any order.
    exact = amount.try_cast("decimal(18,6)")
    all_exact = F.bool_and(F.coalesce(exact.cast("double") == amount, F.lit(False))).over(account)
    exact_mean = F.try_sum(exact).over(account) / F.count(amount).over(account).cast("decimal(12,0)")
    rows = rows.select(
        "*",
        F.coalesce(F.when(all_exact, exact_mean.cast("double")), F.avg(amount).over(account)).alias("account_avg_amount"),
        F.median(amount).over(account).alias("account_median_amount"),
    )
    n = F.col("r_n")
    deviation = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(F.col("r_min") == F.col("r_max"), F.lit(0.0))
        .otherwise(F.sqrt(F.greatest(F.lit(0.0), F.col("r_var") * n) / (n - 1)))
    )
    rows = rows.withColumns({"r_sd": deviation, "r_amount": amount, "r_lat": F.col("lat"), "r_lon": F.col("lon")})
    return rows.select(
        *clean.columns,
        *_sequence_columns(F.col("upto") - F.col("upto_day_before")),
        "account_avg_amount",
        "account_median_amount",
    )


def account_history_stats(clean: DataFrame) -> DataFrame:
    """Per account: transactions, mean amount and exact median amount.

    The median is Spark's exact percentile, whose partial buffers hold
    (distinct amount, count) pairs; a hot account's partials are merged
    map-side and bounded by its distinct amounts, not by its rows.
    """
    return clean.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.avg("amount").alias("account_avg_amount"),
        F.median("amount").alias("account_median_amount"),
    )


def enrich_account_history(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add each row's account mean and exact median amount over ``history``.

    The statistics describe the whole history passed in and feed no rule.
    They join back by account id through a shuffle join that adaptive
    execution splits when one account is much larger than the rest.
    """
    return df.join(account_history_stats(history).drop("tx_count"), "account_id")


def merchant_categories(merchants: DataFrame) -> DataFrame:
    """The merchant dimension with repeated identical rows counted once."""
    return merchants.select("merchant", "merchant_category").dropDuplicates(["merchant", "merchant_category"])


def enrich_merchants(df: DataFrame, merchants: DataFrame, broadcast_max_rows: int = 1_000_000) -> DataFrame:
    """Add merchant_category by exact merchant name; unmatched rows keep null.

    The dimension is broadcast only after its row count is checked against
    ``broadcast_max_rows``; a larger dimension goes through a shuffle join.
    """
    dim = merchant_categories(merchants).where(F.col("merchant").isNotNull())
    if dim.count() <= broadcast_max_rows:
        dim = F.broadcast(dim)
    return df.join(dim, "merchant", "left")


def build_silver(
    clean: DataFrame,
    merchants: DataFrame,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    grouped_by: Sequence[str] = (),
    extra: Sequence[str] = (),
) -> DataFrame:
    """The silver table: clean rows with sequence, merchant and account
    features and the two fraud rules. ``is_fraud`` is copied, never read.
    ``extra`` names further columns of ``clean`` to keep; for ``grouped_by``
    see :func:`with_account_features`."""
    df = enrich_merchants(with_account_features(clean, chunk_rows, grouped_by), merchants)
    df = df.withColumn("is_suspicious", F.col("is_amount_outlier") | F.col("is_impossible_travel"))
    return df.select(*SILVER_COLUMNS, *extra)
