"""Text quality by a regularised quadratic discriminant.

Each document becomes a few transformed statistics of its text. Good and bad
documents are modelled as one normal distribution each, whose covariance is
shrunk towards the common one, and the score follows from the difference of
the two log densities.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import own_columns, small_batches
from ledgerline.sources.tables import materialize

STATISTICS = (
    "words",
    "distinct_words",
    "repeated_at_once",
    "word_length",
    "symbols",
    "marks",
    "capitals",
    "digits",
    "distinct_lines",
    "words_per_line",
)
#: Share of the common covariance in that of each class, and of its mean variance on the diagonal.
TOWARDS_COMMON = 0.1
TOWARDS_ROUND = 0.01

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARK = np.isin(_BYTES, list(b".,;:!?'\"()-"))
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~np.isin(_BYTES, [*range(65, 91), *range(97, 123), *range(48, 58)]) & ~_MARK


def text_statistics(text: str | None) -> list[float]:
    """The transformed statistics of a text; a null text counts as empty."""
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = max(int(seen.sum() - seen[:33].sum()), 1)
    # short texts are drawn towards ordinary shares
    share = lambda kind: math.log(0.005 + int(seen[kind].sum()) / (letters + 50))
    lines = [line for line in data.split(b"\n") if line.strip()]
    distinct = set(words)
    at_once = sum(map(eq, words, words[1:]))
    return [
        math.log1p(n),
        math.log((len(distinct) + 1) / (n + 1)) / math.log(n + 3),
        math.log(0.01 + at_once / (n + 1)),
        math.log((letters + 50) / (n + 10)),
        share(_SYMBOL),
        share(_MARK),
        share(_CAPITAL),
        share(_DIGIT),
        (len(set(lines)) + 1) / (len(lines) + 1),
        math.log((n + 10) / (len(lines) + 1)),
    ]


def add_statistics(texts: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics ``x`` of every row of ``texts``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            x = pa.array([text_statistics(t) for t in batch["text"].to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], x], ["doc_id", "x"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, x array<double>")


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log densities' constants of the two classes."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        distance = [(((x - m) @ w.T) ** 2).sum(axis=1) for m, w in zip(self.means, self.whiten)]
        difference = (self.constants[1] - distance[1] / 2) - (self.constants[0] - distance[0] / 2)
        return 1 / (1 + np.exp(-np.clip(difference, -700, 700)))


def fit(labelled: DataFrame) -> Discriminant:
    """Fit to ``x`` and ``label`` (0 or 1) of all rows given.

    Spark sums the products of all statistics, so the fit covers any number of
    rows and only the sums reach the driver. A class without rows gets the
    common distribution and a small share.
    """
    k = len(STATISTICS)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    x = [F.col("x")[i] for i in range(k)]
    sums = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(v) for v in x], *[F.sum(x[i] * x[j]) for i, j in pairs]
    )
    n, total, products = np.zeros(2), np.zeros((2, k)), np.zeros((2, k, k))
    for row in sums.collect():
        n[row[0]], total[row[0]] = row[1], row[2 : 2 + k]
        for (i, j), value in zip(pairs, row[2 + k :]):
            products[row[0], i, j] = products[row[0], j, i] = value
    everything = max(n.sum(), 1)
    center = total.sum(axis=0) / everything
    means = np.array([total[c] / n[c] if n[c] else center for c in (0, 1)])
    scatter = np.array([products[c] - n[c] * np.outer(means[c], means[c]) for c in (0, 1)])
    common = (scatter.sum(axis=0) + np.eye(k)) / (everything + 1)
    whiten, constants = [], []
    for c in (0, 1):
        own = scatter[c] / n[c] if n[c] > 1 else common
        # few rows say little about a covariance
        shrink = max(TOWARDS_COMMON, k / (n[c] + k))
        mixed = (1 - shrink) * own + shrink * common
        mixed = (1 - TOWARDS_ROUND) * mixed + TOWARDS_ROUND * np.trace(mixed) / k * np.eye(k)
        factor = np.linalg.cholesky(mixed)
        whiten.append(np.linalg.inv(factor))
        constants.append(math.log((n[c] + 1) / (n.sum() + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiten), np.array(constants))


def score_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> DataFrame:
    """Score every document with a discriminant fitted to the labelled ones.

    Returns ``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier), one
    row per input row. Null and empty texts are scored by the same statistics;
    labels other than 0 and 1 are left out; without labels every score is 0.5.
    """
    texts = own_columns(docs, doc_id=id_column, text=text_column)
    measured = materialize(add_statistics(texts), "text-statistics")
    known = own_columns(labels, doc_id=id_column, label=label_column).filter("label IN (0, 1)")
    model = fit(measured.join(known, "doc_id").select("x", F.col("label").cast("int").alias("label")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(x))], ["doc_id", "score"])

    kind = measured.schema["doc_id"].dataType.simpleString()
    return measured.mapInArrow(run, f"doc_id {kind}, score double")
