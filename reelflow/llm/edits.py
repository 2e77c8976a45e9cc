"""Apply edits that were found elsewhere in the corpus to the texts they belong to."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Texts that a task edits at a time, for memory.
ROWS = 1000


def edit_texts(docs: DataFrame, marks: DataFrame, keys: dict[str, Column], edit: Callable[[bytes, object], tuple],
               counts: tuple[str, ...], text_col: str = "text") -> DataFrame:
    """``docs`` with the texts that ``edit(text, mark)`` returns, and the numbers it returns as columns ``counts``.

    ``marks`` has one row for each combination of ``keys`` (names and the
    expressions over ``docs`` that they equal, nulls included) and a column
    ``mark``, None for documents without a row. Null texts count as empty; they
    stay null unless edited. Columns named as one of ``counts`` are replaced.
    """
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), *(key.alias(name) for name, key in keys.items()))
    same = reduce(lambda a, b: a & b, (rows[name].eqNullSafe(marks[name]) for name in keys))
    found = rows.join(marks, same, "left").select("row", "mark")
    schema = T.StructType([found.schema["row"], T.StructField("text", T.StringType()),
                           *(T.StructField(name, T.LongType()) for name in counts)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(a, ROWS) for whole in batches for a in range(0, len(whole), ROWS)):
            texts = batch.column("row").field(text_col).cast(pa.large_binary())
            out = [edit(text.as_py() or b"", mark.as_py()) for text, mark in zip(texts, batch.column("mark"), strict=True)]
            kept = [None if not text.is_valid and not new[0] else new[0] for text, new in zip(texts, out, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()).cast(pa.string()),
                 *(pa.array([new[i + 1] for new in out], pa.int64()) for i in range(len(counts)))], ["row", "text", *counts])

    return found.mapInArrow(run, schema).select(
        *(F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c not in counts), *counts)
