"""Draw the documents that look most like a target corpus.

Words are hashed into buckets. The logarithm of how much more often a bucket
occurs in the target than in all documents is its gain, and the mean gain of a
document's words is its weight. Gumbel noise added to the weights makes the
largest scores a random draw in proportion to them. The cutoff is found without
sorting all documents: a quantile sketch gives a bracket around it, exact
counts outside the bracket confirm it, and only the bracket is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import own_columns, small_batches
from ledgerline.sources.tables import materialize

BUCKETS = 10_000
#: Documents with fewer words are scored but never drawn.
MIN_WORDS = 20
#: A text is cut into words in blocks of about so many bytes.
BLOCK_BYTES = 1 << 20
#: Different words whose buckets are remembered by a worker.
KEPT_WORDS = 200_000
#: A bracket with more rows is narrowed again before it is sorted.
SORTED_ROWS = 100_000
SKETCH_ERROR = 1e-3
#: Gains, weights and scores are in thousandths.
SCALE = 1000

#: Lower-cases A-Z, keeps digits, letters and all bytes beyond ASCII, and makes the rest spaces.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class _Buckets(dict):
    """Buckets of words, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found = crc32(word) % BUCKETS
        return found


def _features(text: bytes | None, longest_run: int, buckets: _Buckets) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and buckets of all runs of 1 to ``longest_run`` words, block by block."""
    plain = (text or b"").translate(_PLAIN)
    start, tail = 0, []
    while start < len(plain):
        end = plain.find(b" ", start + BLOCK_BYTES)
        end = len(plain) if end < 0 else end
        words = plain[start:end].split()
        start = end
        runs = words
        if longest_run > 1:
            # runs that begin in the block before end in this one
            joined = tail + words
            runs = words + [
                b" ".join(joined[i - n : i]) for n in range(2, longest_run + 1) for i in range(max(n, len(tail) + 1), len(joined) + 1)
            ]
            tail = joined[1 - longest_run :]
        yield len(words), np.fromiter(map(buckets.__getitem__, runs), np.int64, len(runs))


def count_features(texts: DataFrame, longest_run: int = 1) -> np.ndarray:
    """How often each bucket occurs in ``text`` of all rows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, buckets = np.zeros(BUCKETS, np.int64), _Buckets()
        for batch in small_batches(batches):
            for text in batch["text"].cast(pa.binary()).to_pylist():
                for _, found in _features(text, longest_run, buckets):
                    counts += np.bincount(found, minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithms of the smoothed frequency ratios, floored to thousandths."""
    top = (target + 1.0) * (float(source.sum()) + BUCKETS)
    bottom = (source + 1.0) * (float(target.sum()) + BUCKETS)
    return np.floor(SCALE * np.log(top / bottom)).astype(np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in thousandths that depends on ``seed`` and the key alone."""
    digest = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digest, 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(F.lit(-float(SCALE)) * F.log(-F.log(uniform)))


def nth_largest(values: DataFrame, n: int) -> int:
    """The n-th largest (from 1) of the whole numbers in the column ``value``.

    ``values`` is read several times, so it should come from a stored table.
    """

    def between(low: int, high: int) -> Column:
        return F.col("value").between(low, high)

    rows, low, high = values.agg(F.count("value"), F.min("value"), F.max("value")).first()
    error = SKETCH_ERROR
    while low < high and rows > SORTED_ROWS:
        place = 1 - n / rows
        ends = values.stat.approxQuantile("value", [max(place - error, 0.0), min(place + error, 1.0)], error / 2)
        a, b = max(low, math.floor(ends[0])), min(high, math.ceil(ends[1]))
        above, inside = values.agg(F.count_if(F.col("value") > b), F.count_if(between(a, b))).first()
        if inside == rows:
            # a few values hold nearly all rows, so the range is halved instead
            a, b, above = (low + high) // 2 + 1, high, 0
            inside = values.filter(between(a, b)).count()
            if n > inside:
                a, b, above, inside = low, a - 1, inside, rows - inside
        elif not above < n <= above + inside:
            error *= 4
            continue
        values, n, rows, low, high = values.filter(between(a, b)), n - above, inside, a, b
    return low if low == high else values.orderBy(F.desc("value")).limit(n).agg(F.min("value")).first()[0]


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest_run: int = 1,
    seed: int = 2024,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_column: str = "text",
) -> DataFrame:
    """Score all documents by likeness to ``target`` and draw ``percent`` % of them.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``, one row per input row; ``rank`` runs from 1 at the highest score,
    ties by the smaller id, and is null for documents that aren't drawn. Only
    documents of at least ``MIN_WORDS`` words are drawn and counted for the
    share. Ids are whole numbers; rows without one come last among equals.
    Null and empty texts have no features and weight 0. Repeated rows are
    rows of their own. Empty tables give no rows or, as the target, gains of
    the documents' frequencies alone.
    """
    texts = own_columns(docs, doc_id=id_column, text=text_column)
    gains = bucket_gains(count_features(texts, longest_run), count_features(own_columns(target, text=target_column), longest_run))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets()
        for batch in small_batches(batches):
            found = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in zip(found, batch["text"].cast(pa.binary()).to_pylist()):
                for words, features in _features(text, longest_run, buckets):
                    row += words, len(features), gains[features].sum()
            found[:, 2] //= np.maximum(found[:, 1], 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found.T.copy())], ["doc_id", "n_words", "n_features", "weight"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    weighed = texts.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scored-documents")

    able = F.col("n_words") >= MIN_WORDS
    wanted = percent * scored.filter(able).count() // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    cutoff = nth_largest(scored.filter(able).select(F.col("score").alias("value")), wanted)
    higher = scored.filter(able & (F.col("score") > cutoff)).count()
    # the order of bits turned around is the order of ids turned around
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    last = nth_largest(scored.filter(able & (F.col("score") == cutoff)).select(F.bitwise_not(place).alias("value")), wanted - higher)
    drawn = able & ((F.col("score") > cutoff) | ((F.col("score") == cutoff) & (F.bitwise_not(place) >= last)))
    return with_ranks(scored.filter(drawn), wanted).unionByName(scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long")))


def with_ranks(drawn: DataFrame, most: int) -> DataFrame:
    """Number rows from 1 by falling ``score`` and rising ``doc_id``; those after ``most`` get null.

    Scores are thousandths of bounded logarithms, so their different values are
    few however many rows there are: those are counted and summed up, and only
    rows of equal score are sorted together.
    """
    counts = drawn.groupBy("score").agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values("score", ascending=False)
    counts["before"] = counts["n"].cumsum() - counts["n"]
    before = drawn.sparkSession.createDataFrame(counts[["score", "before"]], "score long, before long")
    within = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    rank = F.col("before") + within
    ranked = drawn.join(F.broadcast(before), "score").withColumn("rank", F.when(rank <= most, rank))
    return ranked.select(*drawn.columns, "rank")
