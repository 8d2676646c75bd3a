"""Score documents by how much more they read like a target corpus than like the rest.

Two n-gram models with one vocabulary, one smoothing and equal weight are
counted, one over all target texts and one over all background texts. A
document's score is the difference of its mean losses per token.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import own_columns, small_batches
from ledgerline.llm.word_ids import WordIds, give_back_memory, narrow_ids, read_ids
from ledgerline.sources.tables import materialize

#: Weight of the single-token model in each prediction, in tokens seen.
SMOOTHING = 50.0
#: Texts are handled in blocks of about so many tokens; a block asks for each of its pairs once.
BLOCK_TOKENS = 1 << 20
#: Pairs are counted in so many groups at least, and in more where a group would stand for over ``GROUP_TOKENS``.
PAIR_GROUPS = 1024
GROUP_TOKENS = 1 << 22
#: An odd factor, so that different pairs stay different when multiplied modulo 2^64, and its inverse.
MIX = 0x9E3779B97F4A7C15
UNMIX = pow(MIX, -1, 1 << 64)


def _tokens(ids: bytes, lengths: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of several texts in a row, and the token before each (a text begins
    after the last number of the vocabulary)."""
    tokens = read_ids(ids, int(lengths.sum())).astype(np.int64)
    before = np.roll(tokens, 1)
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = vocabulary - 1
    return tokens, before


def _mixed_pairs(ids: bytes, lengths: np.ndarray, vocabulary: int) -> np.ndarray:
    """One number for each token with the token before it, different for different pairs."""
    tokens, before = _tokens(ids, lengths, vocabulary)
    return (before * vocabulary + tokens).astype(np.uint64) * np.uint64(MIX)


def to_token_blocks(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """``texts`` (``doc_id``, ``text``) tokenized and joined to blocks of many texts.

    Returns ``doc_ids``, ``lengths`` (tokens of each text) and ``ids``,
    little-endian unsigned numbers of all texts in a row, in 16 bits each where
    they fit and otherwise in 32.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordIds.load(tokenizer_path)
        names: list[pa.Array] = []
        ids: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays(names)
            ends = pa.array([0, len(doc_ids)], pa.int32())
            lengths = pa.array([len(i) // 4 for i in ids], pa.int64())
            columns = [pa.ListArray.from_arrays(ends, doc_ids), pa.ListArray.from_arrays(ends, lengths), pa.array([narrow_ids(b"".join(ids))], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["doc_ids", "lengths", "ids"])

        for batch in small_batches(batches):
            found = encode.texts(batch["text"].to_pylist())
            names.append(batch["doc_id"])
            ids += found
            size += sum(map(len, found)) // 4
            if size >= BLOCK_TOKENS:
                yield block()
                names, ids, size = [], [], 0
        encode.forget()
        if names:
            yield block()

    return texts.mapInArrow(run, f"doc_ids array<{kind}>, lengths array<long>, ids binary")


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray]]:
    """Blocks one by one, with their ids and lengths."""
    for batch in small_batches(batches, 1):
        yield batch, batch["ids"][0].as_py(), batch["lengths"].flatten().to_numpy()
    del batches
    give_back_memory()


def count_tokens(blocks: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each token occurs (first row), and how often as the one before another (second row)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * vocabulary, np.int64)
        for _, ids, lengths in _blocks(batches):
            tokens, before = _tokens(ids, lengths, vocabulary)
            counts[:vocabulary] += np.bincount(tokens, minlength=vocabulary)
            counts[vocabulary:] += np.bincount(before, minlength=vocabulary)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])

    found = blocks.select("lengths", "ids").mapInArrow(run, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * vocabulary)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(2, vocabulary)


def block_pairs(blocks: DataFrame, vocabulary: int, groups: int) -> DataFrame:
    """The different token pairs of each block and how often they occur in it.

    Returns one row for each ``block`` and ``pair_group``, with ``pairs``
    (unsigned 64-bit numbers, in order) and ``counts`` (32-bit numbers). A
    pair is always in the same group.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, lengths in _blocks(batches):
            pairs, counts = np.unique(_mixed_pairs(ids, lengths, vocabulary), return_counts=True)
            counts = counts.astype("<i4")
            # the upper half of the number tells the group, so each group's pairs are neighbours
            group = ((pairs >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            ends = np.append(starts[1:], len(pairs))
            columns = [
                pa.array(np.full(len(starts), batch["block"][0].as_py(), np.int64)),
                pa.array(group[starts]),
                pa.array([pairs[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["block", "pair_group", "pairs", "counts"])

    return blocks.select("block", "lengths", "ids").mapInArrow(run, "block long, pair_group long, pairs binary, counts binary")


@dataclass
class PairModel:
    """Token probabilities given the token before."""

    single: np.ndarray
    contexts: np.ndarray
    scale: float

    @staticmethod
    def of(counts: np.ndarray, tokens: float) -> "PairModel":
        """A model of counts scaled to ``tokens`` in all."""
        scale = tokens / max(counts[0].sum(), 1)
        single, contexts = counts * scale
        return PairModel((single + 0.5) / (single.sum() + 0.5 * len(single)), contexts, scale)

    def loss(self, tokens: np.ndarray, before: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Losses of tokens that were ``seen`` so often after the ones before them."""
        return -np.log((seen * self.scale + SMOOTHING * self.single[tokens]) / (self.contexts[before] + SMOOTHING))


def pair_losses(pairs: DataFrame, models: list[PairModel]) -> DataFrame:
    """Losses of each block's pairs in both models.

    ``pairs`` has the pairs of all blocks, with ``is_target`` for the target's.
    Returns ``block``, ``pair_group`` and ``losses`` (two 32-bit floats for
    each pair, in the pairs' order) for the others. All counts of a pair meet
    in its group, one for each block that has the pair.
    """
    vocabulary = len(models[0].single)

    def run(group: pa.Table) -> pa.Table:
        is_target = group["is_target"].to_numpy()
        asked = group["pairs"].to_pylist()
        lengths = np.array([len(p) // 8 for p in asked])
        pairs, place = np.unique(np.frombuffer(b"".join(asked), np.uint64), return_inverse=True)
        counts = np.frombuffer(b"".join(group["counts"].to_pylist()), "<i4")
        of_target = np.repeat(is_target, lengths)
        before, tokens = np.divmod((pairs * np.uint64(UNMIX)).astype(np.int64), vocabulary)
        losses = np.empty((len(pairs), 2), "<f4")
        for i, (model, own) in enumerate(zip(models, (of_target, ~of_target))):
            losses[:, i] = model.loss(tokens, before, np.bincount(place[own], counts[own], len(pairs)))
        ends = np.cumsum(lengths)
        rows = np.flatnonzero(~is_target)
        found = [losses[place[ends[r] - lengths[r] : ends[r]]].tobytes() for r in rows]
        kept = group.select(["block", "pair_group"]).take(pa.array(rows))
        return kept.append_column("losses", pa.array(found, pa.binary()))

    return pairs.groupBy("pair_group").applyInArrow(run, "block long, pair_group long, losses binary")


def score_documents(
    docs: DataFrame,
    target: DataFrame,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_column: str = "text",
) -> DataFrame:
    """Cross-entropy difference of every document.

    Returns ``doc_id``, ``n_tokens``, the mean losses ``target_loss`` and
    ``background_loss``, and ``score``, their difference (lower: more like the
    target), one row per input row. The background model counts all of
    ``docs``. Texts without tokens, null ones included, have losses and score
    0. Every token pair has its own exact counts, which stay on the executors;
    only the counts of single tokens go to the driver. ``tokenizer_path``
    defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # one number more than the tokenizer has, for the start of a text
    vocabulary = len(WordIds.load(path).ends_word) + 1
    named = own_columns(target, text=target_column).select(F.lit(0).alias("doc_id"), "text"), own_columns(docs, doc_id=id_column, text=text_column)
    wanted, texts = (
        materialize(to_token_blocks(t, path).withColumn("block", F.monotonically_increasing_id()), "token-blocks") for t in named
    )
    counts = [count_tokens(blocks, vocabulary) for blocks in (wanted, texts)]
    tokens = [c[0].sum() for c in counts]
    models = [PairModel.of(c, max(tokens[0], 1.0)) for c in counts]
    groups = max(PAIR_GROUPS, int(sum(tokens) // GROUP_TOKENS))
    pairs = [
        block_pairs(blocks, vocabulary, groups).withColumn("is_target", F.lit(is_target))
        for blocks, is_target in ((wanted, True), (texts, False))
    ]
    losses = pair_losses(pairs[0].unionByName(pairs[1]), models)

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        lengths = block["lengths"].combine_chunks().flatten().to_numpy()
        doc_ids = block["doc_ids"].combine_chunks().flatten()
        _, place = np.unique(_mixed_pairs(block["ids"][0].as_py(), lengths, vocabulary), return_inverse=True)
        parts = found.sort_by("pair_group")["losses"].to_pylist()
        each = np.frombuffer(b"".join(parts), "<f4").reshape(-1, 2)[place]
        text = np.repeat(np.arange(len(lengths)), lengths)
        means = [np.bincount(text, each[:, i], len(lengths)) / np.maximum(lengths, 1) for i in (0, 1)]
        columns = [doc_ids, *map(pa.array, (lengths, *means, means[0] - means[1]))]
        return pa.Table.from_arrays(columns, ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return texts.groupBy("block").cogroup(losses.groupBy("block")).applyInArrow(
        run, f"doc_id {kind}, n_tokens long, target_loss double, background_loss double, score double"
    )
