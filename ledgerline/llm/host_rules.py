"""Quality rules with host-level verdicts.

Every document is measured and checked on its own; then the share of failing
documents of each host decides whether the host as a whole is trusted. Hosts
with few documents say little about themselves, so their failure rates are
shrunk towards the rate of all hosts with a beta prior fitted to the data.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import WHITE_SPACE, WHITE_SPACE_RUN, own_columns
from ledgerline.sources.tables import materialize

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: A document with fewer words fails.
MIN_WORDS = 50
#: A document fails when more than this percentage of its words lies in repeated three-word windows.
MAX_REPEAT_PERCENT = 50
#: Further rules that count against a host, not against the document alone.
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUP_LINE_SHARE = 0.5
#: A host is rejected when its shrunk failure rate of any rule is above this.
MAX_HOST_RATE = 0.5
#: The prior weighs as much as so many documents, at least and at most.
MIN_PRIOR_DOCS, MAX_PRIOR_DOCS = 2.0, 1000.0

RULES = ("short", "repetitive", "symbols", "dup_lines")


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _neighbours(array: Column, n: Column) -> tuple[Column, Column]:
    """An array without its last element and without its first (``n``: its size)."""
    less = F.greatest(n - 1, F.lit(0))
    return F.slice(array, 1, less), F.slice(array, 2, less)


def measure(texts: DataFrame) -> DataFrame:
    """Add word and line counts to rows that have a column ``text``, and drop it.

    Null texts count as empty. ``n_repeat_words`` finds repeated windows inside
    the row: each window's hash is packed with its position into one long,
    sorted, and equal neighbours are windows that occur more than once. The
    words covered by them follow from the gaps between their positions.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    others = [c for c in texts.columns if c != "text"]
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    split = texts.select(
        *others,
        F.char_length(_without(text, WHITE_SPACE)).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE_RUN)).alias("words"),
    )
    n = F.size("words")
    windows = F.greatest(n - 2, F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, windows), F.slice("words", 2, windows), lambda a, b: F.xxhash64(a, b))
    hashed = split.select(
        *others,
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        n.cast("long").alias("n_words"),
        # bits needed for a position
        F.length(F.bin(n.cast("long"))).alias("bits"),
        F.zip_with(pairs, F.slice("words", 3, windows), lambda p, c: F.xxhash64(p, c)).alias("windows"),
    )
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    packed = hashed.withColumn("low", low).withColumn(
        "windows",
        F.sort_array(
            F.transform("windows", lambda h, i: h.bitwiseAND(F.bitwise_not(F.col("low"))).bitwiseOR(i.cast("long")))
        ),
    )
    left, right = _neighbours(F.col("windows"), F.size("windows"))
    none = F.lit(-1).cast("long")

    def repeated(keep_left: bool) -> Column:
        return F.zip_with(
            left,
            right,
            lambda a, b: F.when(
                a.bitwiseXOR(b).bitwiseAND(F.bitwise_not(F.col("low"))) == 0, (a if keep_left else b).bitwiseAND(F.col("low"))
            ).otherwise(none),
        )

    found = packed.withColumn(
        "places", F.sort_array(F.array_remove(F.array_distinct(F.concat(repeated(True), repeated(False))), none))
    )
    left, right = _neighbours(F.col("places"), F.size("places"))
    covered = F.aggregate(
        F.zip_with(left, right, lambda a, b: F.least(b - a, F.lit(3).cast("long"))),
        F.lit(3).cast("long"),
        lambda total, step: total + step,
    )
    return found.select(
        *others,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        F.when(F.size("places") > 0, covered).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
    )


def rule_failures() -> dict[str, Column]:
    """Which rules a measured document fails."""
    return {
        "short": F.col("n_words") < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"),
        "symbols": F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"),
        "dup_lines": F.col("n_dup_lines") > MAX_DUP_LINE_SHARE * F.col("n_lines"),
    }


def prior_weight(mean: float, squares: float, n_hosts: int, n_docs: float, square_docs: float) -> float:
    """As how many documents the beta prior of a rule weighs.

    ``squares`` is the sum over hosts of failures squared by documents, and
    ``square_docs`` that of documents squared. Hosts of equal quality differ by
    chance too, the small ones most; only what they differ beyond that tells
    how far to trust a host's own rate. Where nothing does, the prior weighs most.
    """
    chance = n_hosts - 1
    room = n_docs - square_docs / n_docs - chance if n_docs else 0.0
    if room < 1e-9 or not 0 < mean < 1:
        return MAX_PRIOR_DOCS
    beyond = ((squares - n_docs * mean * mean) / (mean * (1 - mean)) - chance) / room
    return min(max(1 / beyond - 1, MIN_PRIOR_DOCS), MAX_PRIOR_DOCS) if beyond > 0 else MAX_PRIOR_DOCS


def host_verdicts(measured: DataFrame) -> DataFrame:
    """One row per host with its documents, its shrunk failure rate of each rule,
    and ``host_rejected``.

    The prior of a rule is a beta distribution with the failure rate of all
    documents as its mean; its weight follows from how much the hosts differ
    beyond chance (method of moments). Documents without a host take no part.
    """
    failures = rule_failures()
    hosts = (
        measured.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n_docs"), *[F.sum(failed.cast("long")).alias(rule) for rule, failed in failures.items()])
    )
    hosts = materialize(hosts, "host-failures")
    docs = F.col("n_docs").cast("double")
    moments = hosts.agg(
        F.count(F.lit(1)).alias("n_hosts"),
        F.sum(docs).alias("n_docs"),
        F.sum(docs * docs).alias("square_docs"),
        *[F.sum(r).alias(f"{r}_failures") for r in RULES],
        *[F.sum(F.col(r).cast("double") * F.col(r) / docs).alias(f"{r}_squares") for r in RULES],
    ).first()
    n_docs, square_docs = moments["n_docs"] or 0.0, moments["square_docs"] or 0.0
    rates = []
    for rule in RULES:
        mean = (moments[f"{rule}_failures"] or 0) / max(n_docs, 1.0)
        weight = prior_weight(mean, moments[f"{rule}_squares"] or 0.0, moments["n_hosts"], n_docs, square_docs)
        rates.append(((F.col(rule) + mean * weight) / (F.col("n_docs") + weight)).alias(f"{rule}_rate"))
    shrunk = hosts.select("host", F.col("n_docs").alias("host_docs"), *rates)
    worst = F.greatest(*[F.col(f"{r}_rate") for r in RULES])
    return shrunk.withColumn("host_rejected", worst > MAX_HOST_RATE)


def judge_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", carry: bool = False
) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns ``doc_id``, the measurements, ``base_failed`` (too short or too
    repetitive), ``host_rejected`` and ``kept``, one row per input row; with
    ``carry`` also the input row as the struct ``row``. Null and empty texts
    fail as too short. Documents without a host are judged by their own text
    alone. Repeated rows are judged and counted once each; an empty table
    gives no rows.
    """
    texts = own_columns(docs, carry, doc_id=id_column, text=text_column, host=host_column)
    measured = materialize(measure(texts), "measured-documents")
    verdicts = materialize(host_verdicts(measured).select("host", "host_rejected"), "host-verdicts")
    failures = rule_failures()
    base_failed = failures["short"] | failures["repetitive"]
    rejected = F.coalesce(F.col("host_rejected"), F.lit(False))
    return (
        measured.join(verdicts, "host", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("host_rejected", rejected)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with the same columns."""
    return judge_documents(docs, carry=True).filter("kept").select("row.*")
