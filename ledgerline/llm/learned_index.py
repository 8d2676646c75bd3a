"""Approximate nearest neighbours through learned partitions.

The neighbour graph of a sample is cut into balanced partitions that keep
neighbours together, and a small classifier learns which partitions hold a
vector's neighbours. It files every vector under its likeliest partition and
routes every query to several; their vectors are compared exactly.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import own_columns
from ledgerline.sources.tables import materialize

#: Vectors that partitions and classifier are fitted to, at most.
SAMPLE_VECTORS = 10_000
#: Neighbours of each sample vector in the graph.
GRAPH_NEIGHBOURS = 10
HIDDEN = 128
#: Share of the true neighbours that the routing should find among the sample.
TARGET_RECALL = 0.96
#: Vectors and queries that one task compares at a time, about.
BLOCK_VECTORS = 5_000
BLOCK_QUERIES = 20_000


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int, skip: np.ndarray) -> np.ndarray:
    """Positions of the k vectors with the largest inner product, ``skip`` left out, in any order."""
    out = []
    for at in range(0, len(queries), 200):
        products = queries[at : at + 200] @ vectors.T
        products[np.arange(len(products)), skip[at : at + 200]] = -np.inf
        out.append(np.argpartition(-products, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def partition_graph(vectors: np.ndarray, neighbours: np.ndarray, parts: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """A partition number for each node, with at most 5 % more nodes in one than on average.

    Starts from balanced cuts along random directions; then every round lets
    nodes move to the partition that holds most of their neighbours while
    there is room, those that gain most first.
    """
    rng = np.random.default_rng(seed)
    n = len(vectors)
    part = np.zeros(n, np.int64)
    queue = [(np.arange(n), 0, parts)]
    while queue:
        nodes, first, count = queue.pop()
        if count == 1:
            part[nodes] = first
            continue
        order = nodes[np.argsort(vectors[nodes] @ rng.normal(size=vectors.shape[1]))]
        half = count // 2
        cut = len(nodes) * half // count
        queue += [(order[:cut], first, half), (order[cut:], first + half, count - half)]
    room = math.ceil(1.05 * n / parts)
    sizes = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        rows = np.repeat(np.arange(n), neighbours.shape[1])
        np.add.at(votes, (rows, part[neighbours].ravel()), 1)
        np.add.at(votes, (neighbours.ravel(), part[rows]), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        moved = 0
        for node in np.argsort(-gain, kind="stable").tolist():
            if gain[node] <= 0:
                break
            if sizes[best[node]] < room:
                sizes[part[node]] -= 1
                sizes[best[node]] += 1
                part[node] = best[node]
                moved += 1
        if moved < n // 200:
            break
    return part


@dataclass
class Router:
    """A classifier with one hidden layer, and how many partitions to search."""

    weights: tuple[np.ndarray, ...]
    probes: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
        return np.maximum(unit @ w1 + b1, 0) @ w2 + b2

    def parts(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The likeliest partitions of each vector, likeliest first."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")[:, :probes]


def _train(vectors: np.ndarray, targets: np.ndarray, epochs: int = 20, rate: float = 0.01, seed: int = 0) -> Router:
    """Fit the classifier to the share of each vector's neighbours in each partition (Adam)."""
    rng = np.random.default_rng(seed)
    size, parts = vectors.shape[1], targets.shape[1]
    weights = [
        rng.normal(size=(size, HIDDEN)) * math.sqrt(2 / size) * 4,
        np.zeros(HIDDEN),
        rng.normal(size=(HIDDEN, parts)) * 0.1,
        np.zeros(parts),
    ]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for _ in range(epochs):
        order = rng.permutation(len(unit))
        for at in range(0, len(order), 256):
            x, y = unit[order[at : at + 256]], targets[order[at : at + 256]]
            hidden = np.maximum(x @ weights[0] + weights[1], 0)
            raw = hidden @ weights[2] + weights[3]
            likely = np.exp(raw - raw.max(axis=1, keepdims=True))
            error = (likely / likely.sum(axis=1, keepdims=True) - y) / len(x)
            back = (error @ weights[2].T) * (hidden > 0)
            step += 1
            for w, g, m, s in zip(weights, (x.T @ back, back.sum(0), hidden.T @ error, error.sum(0)), mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Router(tuple(weights))


def fit(sample: np.ndarray, parts: int, wanted: int = 20, target: float = TARGET_RECALL) -> Router:
    """Learn partitions from a sample, and search as many of them as ``target`` needs there."""
    n, size = sample.shape
    if parts < 2 or n < 20 * parts:
        return Router((np.zeros((size, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)))
    neighbours = _nearest(sample, sample, GRAPH_NEIGHBOURS, np.arange(n))
    part = partition_graph(sample, neighbours, parts)
    targets = np.zeros((n, parts))
    np.add.at(targets, (np.repeat(np.arange(n), GRAPH_NEIGHBOURS), part[neighbours].ravel()), 1 / (GRAPH_NEIGHBOURS + 1))
    targets[np.arange(n), part] += 1 / (GRAPH_NEIGHBOURS + 1)
    # vectors kept out of the training tell how well the routing works on new ones
    tested = np.arange(0, n, max(2, n // 500))
    known = np.setdiff1d(np.arange(n), tested)
    router = _train(sample[known], targets[known])
    filed = router.parts(sample, 1)[:, 0]
    found = filed[_nearest(sample[tested], sample, min(wanted, n - 1), tested)]
    order = router.parts(sample[tested], parts)
    place = np.argsort(order, axis=1)
    depth = place[np.arange(len(tested))[:, None], found]
    recall = [(depth < probes).mean() for probes in range(1, parts + 1)]
    router.probes = 1 + next(i for i, r in enumerate(recall) if r >= target)
    return router


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _compare(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[np.ndarray]:
    """Each query's k nearest of a block: query ids, ids and inner products."""
    out: list[list[np.ndarray]] = [[], [], []]
    for at in range(0, len(queries), 500):
        some, own = queries[at : at + 500], query_ids[at : at + 500]
        products = some @ vectors.T
        products[own[:, None] == ids[None, :]] = -np.inf
        if len(ids) > k:
            least = -np.partition(-products, k - 1, axis=1)[:, k - 1 : k]
        else:
            least = np.full((len(some), 1), -np.inf)
        # a little below the last place, as ties must be settled by id on exact scores
        rows, columns = np.nonzero((products >= least - 1e-9 * np.abs(least)) & (products > -np.inf))
        exact = np.zeros(len(rows))
        for d in range(vectors.shape[1]):
            exact += some[rows, d] * vectors[columns, d]
        order = np.lexsort((ids[columns], -exact, rows))
        rows, columns, exact = rows[order], columns[order], exact[order]
        first = np.searchsorted(rows, np.arange(len(some)))
        kept = np.arange(len(rows)) - first[rows] < k
        for whole, part in zip(out, (own[rows], ids[columns], exact)):
            whole.append(part[kept])
    return [np.concatenate(part) for part in out]


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows of ``vectors`` (``vec_id``, ``vector``) that can be compared, and their length.

    Null, zero and non-finite vectors, and those of another length than most,
    take no part.
    """
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL").filter(finite & F.exists("vector", lambda v: v != 0))
    lengths = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    return good.filter(F.size("vector") == size), size


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The k nearest vectors of each query by inner product, the query's own row left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest
    first and ties by the smaller id. Scores are exact; a neighbour is missed
    only where it lies in a partition that isn't searched. An empty table
    gives no rows.
    """
    named = own_columns(vectors, vec_id=id_column, vector=vector_column)
    good, size = usable_vectors(named.withColumn("vec_id", F.col("vec_id").cast("long")))
    n = good.count()
    parts = min(max(round(math.sqrt(n) / 8), 4), 256)
    sample = good.orderBy(F.xxhash64(F.lit(5), "vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("vector")

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_matrix(batch["vector"], size) for batch in batches if batch.num_rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(np.concatenate(found), parts, k))])], ["router"])

    # the sample is of bounded size, and one task learns from it
    learned = sample.coalesce(1).mapInArrow(learn, "router binary").first() if size else None
    router = pickle.loads(learned["router"]) if learned else fit(np.zeros((0, 1)), parts, k)

    def file_under(probes: int):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = router.parts(_matrix(batch["vector"], size), probes)
                    rows = pa.array(np.repeat(np.arange(len(found)), found.shape[1]))
                    columns = [batch["vec_id"].take(rows), batch["vector"].take(rows), pa.array(found.ravel())]
                    yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "part"])

        return run

    kind = good.schema["vector"].dataType.simpleString()
    columns = f"vec_id long, vector {kind}, part long"
    filed = materialize(good.mapInArrow(file_under(1), columns), "filed-vectors")
    asked = own_columns(queries, vec_id=id_column).filter("vec_id IS NOT NULL").distinct()
    routed = good.join(asked, "vec_id", "left_semi").mapInArrow(file_under(router.probes), columns)
    routed = materialize(routed, "routed-queries")

    # a partition with many vectors, or with many queries, is compared block by block
    blocks = filed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    query_blocks = routed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("query_blocks"))
    shape = materialize(blocks.join(query_blocks, "part"), "partition-blocks")

    def spread_out(table: DataFrame, own: str, other: str) -> DataFrame:
        cut = F.pmod(F.xxhash64("vec_id", "vector"), F.col(own)).cast("int").alias(own[:-1])
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])
        return table.join(shape, "part").select("vec_id", "vector", "part", cut, every)

    def compare(right: pa.Table, left: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        found = _compare(
            left["vec_id"].to_numpy(), _matrix(left["vector"], size), right["vec_id"].to_numpy(), _matrix(right["vector"], size), k
        )
        return pa.table([pa.array(c) for c in found], names)

    keys = ("part", "block", "query_block")
    found = (
        spread_out(filed, "blocks", "query_blocks")
        .groupBy(*keys)
        .cogroup(spread_out(routed, "query_blocks", "blocks").groupBy(*keys))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
