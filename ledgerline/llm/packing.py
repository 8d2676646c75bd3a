"""Pack tokenized documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence. Pieces are dealt into
random groups of a bounded size, and each group is packed on its own by
first-fit decreasing: longest piece first, into the first sequence with room.
A tournament tree over the sequences' free room finds it in logarithmic time.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import own_columns, small_batches
from ledgerline.llm.word_ids import WordIds, narrow_ids, read_ids
from ledgerline.sources.tables import materialize

SEQUENCE_TOKENS = 2048
#: Added after the last token of every document.
END_OF_DOCUMENT = 1
#: Pieces in a group, about. A group wastes at most part of its last sequences.
GROUP_PIECES = 2000

PIECE = "start long, length long, ids binary, ids_crc32 long, doc_tokens long"


def cut_documents(
    texts: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, narrow: bool = False
) -> DataFrame:
    """Token ids of ``texts`` (``doc_id``, ``text``) in pieces of at most ``sequence_tokens``.

    ``ids`` holds little-endian unsigned 32-bit numbers; ``start`` counts the
    document's ids before the piece and ``doc_tokens`` all of its ids, the
    final end-of-document id included. With ``narrow``, pieces whose ids all fit
    in 16 bits hold them so.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    step = 4 * sequence_tokens
    names = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordIds.load(tokenizer_path)
        for batch in small_batches(batches):
            rows, starts, pieces, totals = [], [], [], []
            for row, ids in enumerate(encode.texts(batch["text"].to_pylist())):
                ids += end
                for at in range(0, len(ids), step):
                    rows.append(row)
                    starts.append(at // 4)
                    pieces.append(ids[at : at + step])
                    totals.append(len(ids) // 4)
            columns = [
                batch["doc_id"].take(pa.array(rows, pa.int64())),
                pa.array(starts, pa.int64()),
                pa.array([len(p) // 4 for p in pieces], pa.int64()),
                pa.array(map(narrow_ids, pieces) if narrow else pieces, pa.binary()),
                pa.array(map(zlib.crc32, pieces), pa.int64()),
                pa.array(totals, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)
        encode.forget()

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {PIECE}")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, in the order given."""
    n = len(lengths)
    leaves = 1 << max(n - 1, 0).bit_length()
    # tree[1] is the most room in any sequence; a leaf is one sequence
    tree = [capacity] * (2 * leaves)
    bins, offsets = np.empty(n, np.int64), np.empty(n, np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        at = 1
        while at < leaves:
            at *= 2
            if tree[at] < size:
                at += 1
        bins[piece], offsets[piece] = at - leaves, capacity - tree[at]
        tree[at] -= size
        while at > 1:
            at //= 2
            tree[at] = max(tree[2 * at], tree[2 * at + 1])
    return bins, offsets


def _part(pieces: DataFrame, seed: int = 11) -> Column:
    """The random group of each piece."""
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    return F.pmod(F.xxhash64(F.lit(seed), "piece_id"), F.lit(groups)).alias("part")


def place(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``piece_id``, ``sequence_id`` and ``offset`` for every row of ``pieces`` (``piece_id``, ``length``)."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece_id")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), sequence_tokens)
        first = int(group["part"].iloc[0]) << 32
        return pd.DataFrame({"piece_id": group["piece_id"], "sequence_id": first + bins, "offset": offsets})

    return (
        pieces.select("piece_id", "length", _part(pieces))
        .groupBy("part")
        .applyInPandas(pack, "piece_id long, sequence_id long, offset long")
    )


def _cut(docs: DataFrame, tokenizer_path: str | None, id_column: str, text_column: str, sequence_tokens: int, narrow: bool = False) -> DataFrame:
    """All pieces, written once with a number each."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = own_columns(docs, doc_id=id_column, text=text_column)
    cut = cut_documents(texts, path, sequence_tokens, narrow).withColumn("piece_id", F.monotonically_increasing_id())
    return materialize(cut, "pieces")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack all documents; one row per piece.

    Returns ``doc_id``, the columns of ``cut_documents``, ``sequence_id`` and
    the piece's ``offset`` in its sequence; pieces of a sequence follow each
    other without gaps. Null and empty texts are documents with the
    end-of-document id alone; repeated rows are packed once each; an empty
    table gives no rows. ``tokenizer_path`` defaults to ``word_bpe_49k.json``
    in the folder that TOKENIZER_DIR names.
    """
    pieces = _cut(docs, tokenizer_path, id_column, text_column, sequence_tokens)
    placed = materialize(place(pieces.select("piece_id", "length"), sequence_tokens), "placed-pieces")
    return pieces.join(placed, "piece_id").drop("piece_id")


def packed_sequences(docs: DataFrame, tokenizer_path: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Training sequences: ``sequence_id``, ``length``, the ids of the documents in
    it, where each begins, and all token ids as little-endian 32-bit numbers.

    Token ids travel once, in 16 bits where they fit, straight to the group that
    is packed together.
    """
    pieces = _cut(docs, tokenizer_path, "doc_id", "text", sequence_tokens, narrow=True)
    kind = pieces.schema["doc_id"].dataType.simpleString()

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece_id")
        group["ids"] = [read_ids(i, n).astype("<u4").tobytes() for i, n in zip(group["ids"], group["length"])]
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), sequence_tokens)
        group["sequence_id"] = (int(group["part"].iloc[0]) << 32) + bins
        group["offset"] = offsets
        in_order = group.sort_values(["sequence_id", "offset"]).groupby("sequence_id", sort=True)
        return pd.DataFrame(
            {
                "length": in_order["length"].sum(),
                "doc_ids": in_order["doc_id"].agg(list),
                "offsets": in_order["offset"].agg(list),
                "ids": in_order["ids"].agg(b"".join),
            }
        ).reset_index()

    return (
        pieces.select("piece_id", "doc_id", "length", "ids", _part(pieces))
        .groupBy("part")
        .applyInPandas(pack, f"sequence_id long, length long, doc_ids array<{kind}>, offsets array<long>, ids binary")
    )
