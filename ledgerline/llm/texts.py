"""What the text operators share: the definition of a word, safe projection of
input columns, and bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The white space that separates words: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: The same set as a Java regular expression.
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
#: One word, as a Java regular expression.
WORD = r"[^\x20\x09-\x0D]+"


def own_columns(docs: DataFrame, carry: bool = False, **columns: str | Column) -> DataFrame:
    """Project ``docs`` to columns with names of the operator's choosing.

    With ``carry`` the whole input row is kept in one struct column ``row``,
    so input columns can't clash with names the operator adds.
    """
    picked = [(F.col(f"`{c}`") if isinstance(c, str) else c).alias(name) for name, c in columns.items()]
    if carry:
        picked.append(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return docs.select(*picked)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of few rows, so that only few texts are
    held as Python strings at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
