"""Bounded samples of labelled documents, for fitting models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(texts: DataFrame, labels: DataFrame, per_class: int, seed: int = 3) -> list[tuple[str, int]]:
    """At most ``per_class`` different texts of each label (0 and 1), chosen by hash.

    ``texts`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``. Copies of a text count once, so a large group of copies can't
    fill the sample. Only hashes are compared; the texts chosen are then read
    by id.
    """
    known = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    hashed = texts.filter("text IS NOT NULL").select("doc_id", F.xxhash64(F.lit(seed), "text").alias("hash"))
    distinct = hashed.join(known, "doc_id").groupBy("hash").agg(F.min(F.struct("doc_id", "label")).alias("first"))
    chosen = reduce(
        DataFrame.unionByName,
        [distinct.filter(F.col("first.label") == label).orderBy("hash").limit(per_class) for label in (0, 1)],
    ).select("first.*")
    rows = texts.join(F.broadcast(chosen.distinct()), "doc_id").select("text", "label").collect()
    return sorted((r["text"], r["label"]) for r in rows)


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether an id belongs to one of ``folds`` parts, by the CRC-32 of its text form."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold
