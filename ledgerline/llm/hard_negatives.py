"""Mine hard negatives: vectors of other labels that score nearly as high as an
anchor's positives.

The anchors of a block are joined to a minimum spanning tree that begins at the
origin. By the Cauchy-Schwarz inequality an anchor's score with a vector
differs from its parent's by at most the length of the edge between the two
times the length of the vector. Going down the tree, only vectors whose bounds
reach into a window of wanted scores are scored anew; for the others the bounds
are passed on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import own_columns
from ledgerline.sources.tables import materialize

#: Anchors in one tree, and vectors that one task compares with them, about.
TREE_ANCHORS = 1_024
BLOCK_VECTORS = 32_768
#: Vectors that go down a tree together.
TOGETHER = 2_048


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """Point, parent and edge length in the order in which points join the tree; the origin is parent -1."""
    near = np.linalg.norm(points, axis=1)
    parent = np.full(len(points), -1)
    left = np.ones(len(points), bool)
    order = []
    for _ in range(len(points)):
        node = int(np.where(left, near, np.inf).argmin())
        order.append((node, int(parent[node]), float(near[node])))
        left[node] = False
        length = np.linalg.norm(points - points[node], axis=1)
        closer = left & (length < near)
        near[closer], parent[closer] = length[closer], node
    return order


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of numbers that are multiplied without rounding."""
    whole = column.combine_chunks().flatten().to_numpy().reshape(-1, size)
    return whole.astype(np.float64) if size * float(np.abs(whole).max(initial=0)) ** 2 < 2**52 else whole


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores with their ids, highest first and ties by id."""
    if len(scores) > k:
        wanted = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[wanted], ids[wanted]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _positives(anchors: pa.Table, vectors: pa.Table, size: int, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Each anchor's k highest-scoring other vectors of its label in a block."""
    ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
    rows, points = _matrix(vectors["vector"], size), _matrix(anchors["vector"], size)
    members = {label: np.flatnonzero(labels == label) for label in np.unique(labels).tolist()}
    same = {label: (rows[found], ids[found]) for label, found in members.items()}
    for anchor, label, point in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), points):
        if label in same:
            scores, own = same[label][0] @ point, same[label][1]
            scores, found = _best(scores[own != anchor].astype(np.int64), own[own != anchor], k)
            yield anchor, anchor, found, scores


class _Windows:
    """One anchor's windows of wanted scores, with the best finds so far in each."""

    def __init__(self, positives: list[dict], low: int, high: int, k: int):
        self.positives = [p["vec_id"] for p in positives]
        # the smallest and largest whole scores between the two percentages
        self.low = [-(-low * p["score"] // 100) for p in positives]
        self.high = [high * p["score"] // 100 for p in positives]
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in positives]
        self.k = k

    def reached(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether scores between these bounds can be wanted."""
        hit = np.zeros(len(low), bool)
        for a, b in zip(self.low, self.high):
            if a <= b:
                hit |= (high >= a) & (low <= b)
        return hit

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for i, (a, b) in enumerate(zip(self.low, self.high)):
            inside = (scores >= a) & (scores <= b)
            if inside.any():
                old = self.found[i]
                both = np.concatenate([old[0], scores[inside]]), np.concatenate([old[1], ids[inside]])
                self.found[i] = _best(*both, self.k)
                if len(self.found[i][0]) == self.k:
                    # from now on only scores that reach the last place are wanted
                    self.low[i] = int(self.found[i][0][-1])


def _negatives(anchors: pa.Table, vectors: pa.Table, size: int, low: int, high: int, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Anchor, positive, and the best vectors of other labels in its window."""
    ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
    rows, points = _matrix(vectors["vector"], size), _matrix(anchors["vector"], size)
    lengths = np.linalg.norm(rows, axis=1)
    own = anchors["label"].to_pylist()
    windows = [_Windows(p, low, high, k) for p in anchors["positives"].to_pylist()]
    tree = spanning_tree(points)
    children = np.bincount([parent + 1 for _, parent, _ in tree], minlength=len(points) + 1)
    for at in range(0, len(rows), TOGETHER):
        some, length, some_ids, some_labels = (x[at : at + TOGETHER] for x in (rows, lengths, ids, labels))
        bounds = {-1: (np.zeros(len(some)), np.zeros(len(some)))}
        waiting = children.copy()
        for node, parent, edge in tree:
            # a little more than the exact reach, for rounding
            reach = edge * length * (1 + 1e-9) + 1e-6
            below, above = bounds[parent][0] - reach, bounds[parent][1] + reach
            waiting[parent + 1] -= 1
            if not waiting[parent + 1]:
                del bounds[parent]
            asked = np.flatnonzero(windows[node].reached(below, above))
            scores = (some[asked] @ points[node]).astype(np.int64)
            below[asked] = above[asked] = scores
            if waiting[node + 1]:
                bounds[node] = below, above
            wanted = some_labels[asked] != own[node]
            windows[node].add(scores[wanted], some_ids[asked][wanted])
    for anchor, window in zip(anchors["vec_id"].to_pylist(), windows):
        for positive, (scores, found) in zip(window.positives, window.found):
            yield anchor, positive, found, scores


def usable_rows(vectors: DataFrame) -> tuple[DataFrame, int]:
    """One row for each id with a label and a vector of as many numbers as most have, and that number."""
    good = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").filter(F.forall("vector", lambda v: v.isNotNull()))
    lengths = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    first = good.filter(F.size("vector") == size).groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row"))
    return first.select("vec_id", "row.vector", "row.label"), size


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    label_column: str = "label",
) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    ``vectors`` holds whole-number vectors whose inner products fit in 64 bits;
    ``anchors`` holds the ids of those to mine for. An anchor's positives are
    its ``n_positives`` highest-scoring other rows of the same label. For each
    of them, the ``n_negatives`` highest-scoring rows of other labels are
    returned whose score is between ``low_percent`` and ``high_percent`` % of
    the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Ties go to the
    smaller id. Rows with a null id, label, vector or component, or with a
    vector of another length than most, take no part, and of several rows with
    one id only the first in order of vector and label does. Anchors without positives, and empty tables, give
    no rows.
    """
    named = own_columns(vectors, vec_id=id_column, vector=vector_column, label=label_column)
    good, size = usable_rows(
        named.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), F.col("label").cast("long"))
    )
    if not size:
        nothing = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return vectors.sparkSession.createDataFrame([], nothing)
    good = materialize(good, "vectors")
    asked = own_columns(anchors, vec_id=id_column).select(F.col("vec_id").cast("long")).distinct()
    asked = materialize(good.join(asked, "vec_id", "left_semi"), "anchors")
    trees, blocks = -(-asked.count() // TREE_ANCHORS), -(-good.count() // BLOCK_VECTORS)

    def search(own: DataFrame, find: Callable[[pa.Table, pa.Table], Iterator[tuple]]) -> DataFrame:
        """What ``find`` yields for every tree of anchors with every block of vectors."""

        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            found = list(find(left, right)) if left.num_rows and right.num_rows else []
            lengths = [len(ids) for _, _, ids, _ in found]
            anchor, positive = (np.repeat(np.array([f[i] for f in found], np.int64), lengths) for i in (0, 1))
            ids, scores = (np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (2, 3))
            return pa.table([anchor, positive, ids, scores], ["anchor_id", "positive_id", "vec_id", "score"])

        def dealt(rows: DataFrame, by: str, parts: int, other: str, others: int) -> DataFrame:
            part = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(max(parts, 1))).cast("int").alias(by)
            return rows.select("*", part, F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1))).alias(other))

        left = dealt(own, "tree", trees, "block", blocks).groupBy("tree", "block")
        right = dealt(good, "block", blocks, "tree", trees).groupBy("tree", "block")
        return left.cogroup(right).applyInArrow(run, "anchor_id long, positive_id long, vec_id long, score long")

    def ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    near = ranked(search(asked, lambda left, right: _positives(left, right, size, n_positives)), n_positives, "anchor_id")
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    near = materialize(asked.join(near, "vec_id"), "anchors-with-positives")
    found = search(near, lambda left, right: _negatives(left, right, size, low_percent, high_percent, n_negatives))
    positives = near.select(F.col("vec_id").alias("anchor_id"), F.explode("positives").alias("positive")).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), F.col("positive.score").alias("positive_score")
    )
    return (
        ranked(found, n_negatives, "anchor_id", "positive_id")
        .join(positives, ["anchor_id", "positive_id"])
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
