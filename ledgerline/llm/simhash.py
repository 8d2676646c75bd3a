"""SimHash near-duplicates, found through segments with one deleted bit.

Two fingerprints that differ in at most ``max_distance`` bits agree, up to one
bit, in at least one of ``max_distance // 2 + 1`` segments. Each segment is
indexed once for every bit of it that may differ; equal index keys are the
candidates, and comparing whole fingerprints verifies them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.llm.texts import own_columns, small_batches
from ledgerline.sources.tables import materialize

SEED = 42
#: Shingles whose hash bits are unpacked at once.
BLOCK = 1 << 15
#: A bucket with more fingerprints is searched outwards from one of them instead of pair by pair.
LARGE_BUCKET = 4096


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text as an unsigned integer.

    Letters A-Z are lower-cased, words are separated by ASCII white space, and
    every shingle counts as often as it occurs. A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle_words + 1, 1)
    digest = xxhash.xxh64_intdigest
    last = ends[-n:].tolist()
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(starts[:n].tolist(), last)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[i : i + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def add_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Fingerprints of ``docs`` (columns ``doc_id`` and ``text``) as signed longs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long")


def segments(max_distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment; together they cover 64 bits."""
    n = max_distance // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def index_keys(prints: DataFrame, max_distance: int) -> DataFrame:
    """64 rows for each fingerprint: a segment with one bit deleted, and which bit it was."""
    keys = []
    for first, width in segments(max_distance):
        segment = F.shiftrightunsigned(F.col("print"), first).bitwiseAND((1 << width) - 1)
        for bit in range(width):
            rest = segment.bitwiseAND(((1 << width) - 1) ^ (1 << bit))
            # the deleted bit's number mixes with the rest; hash clashes only add candidates
            keys.append(F.xxhash64(F.lit(first + bit), rest))
    return prints.select(F.explode(F.array(*keys)).alias("key"), "print")


def _links_inside(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all fingerprints linked inside runs of equal, sorted keys."""
    a, b = [], []
    edges = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(keys)]))
    large = ends - starts > LARGE_BUCKET
    for s, e in zip(starts[large], ends[large]):
        left = prints[s:e]
        while len(left):
            frontier, left = [left[0]], left[1:]
            while frontier and len(left):
                near = np.bitwise_count(left ^ (x := frontier.pop())) <= max_distance
                reached, left = left[near], left[~near]
                a.append(np.full(len(reached), x))
                b.append(reached)
                frontier.extend(reached)
    open_ = np.repeat(~large, ends - starts)
    at, step = np.flatnonzero(open_), 0
    while len(at):
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_distance]
        a.append(prints[near])
        b.append(prints[near + step])
    if not a:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return spanning_links(np.concatenate(a), np.concatenate(b))


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per value with the same connected groups as the links (a, b)."""
    values, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    other = root != np.arange(len(values))
    return values[other], values[root[other]]


def linked_prints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every pair of distinct fingerprints within
    ``max_distance`` bits, directly or through others."""

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        found = _links_inside(keys, prints, max_distance)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate((keys, batch["key"].to_numpy()))
            prints = np.concatenate((prints, batch["print"].to_numpy().view(np.uint64)))
            # the last bucket may go on in the next batch
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield links(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield links(keys, prints)

    return index_keys(prints, max_distance).repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id in the document's group, one row per
    input row. Documents without words share fingerprint zero and link like
    any other. Rows without an id are left out; repeated rows keep theirs.
    """
    texts = own_columns(docs, doc_id=id_column, text=text_column).filter(F.col("doc_id").isNotNull())
    marked = materialize(add_fingerprints(texts, shingle_words), "fingerprints")
    prints = materialize(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(linked_prints(prints.select("print"), max_distance))
    linked = prints.join(groups.withColumnRenamed("node", "print"), "print")
    firsts = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    linked = materialize(linked.join(firsts, "component").select("print", "group_id"), "linked-fingerprints")
    named = prints.join(linked, "print", "left").select("print", F.coalesce("group_id", "first_id").alias("component_id"))
    named = materialize(named, "named-fingerprints")
    return marked.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` that are the first of their group, with the same columns.

    Rows that repeat an id are one document, and one of them stays. Rows
    without an id can't be compared and stay.
    """
    groups = near_duplicates(docs, shingle_words=shingle_words, max_distance=max_distance)
    ids = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies"), F.min("component_id").alias("component_id"))
    gone = materialize(
        ids.filter((F.col("doc_id") != F.col("component_id")) | (F.col("copies") > 1)).select(
            F.col("doc_id").alias("gone_id"), (F.col("doc_id") == F.col("component_id")).alias("first")
        ),
        "near-copies",
    )
    single = docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
    repeated = gone.filter("first")
    if repeated.isEmpty():
        return single
    again = docs.join(repeated, docs["doc_id"] == repeated["gone_id"], "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(again)
