"""Texts stored in shards, and questions that shards ask each other.

Work on a whole corpus often needs to know, for some hash in one place, what
other places have. Here the texts are first written in shards of a few
megabytes, in buckets. A shard then asks about its *distinct* hashes, packed by
slices of the hash space; each slice is answered by one group; and the answers
are joined back to the shard, whose texts stay where they are. However often the
corpus holds a passage, a shard asks about it once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.blocks import Block, text_blocks

SHARD_BYTES = 4_000_000
SHARD = "shard long, ids array<long>, texts array<binary>"


def write_buckets(rows: DataFrame, key: str, folder: str) -> DataFrame:
    """``rows`` written to ``folder`` in buckets of ``key``, so that joins on it leave them in place."""
    spark = rows.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"buckets_{uuid4().hex}"
    rows.write.option("compression", "zstd").option("path", folder).bucketBy(buckets, key).saveAsTable(name)
    written = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # leaves the files; the name was only needed to declare the buckets
    return written


def write_shards(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids and texts of ``docs`` in shards of about ``SHARD_BYTES``; null texts as empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in text_blocks(batch, size=SHARD_BYTES):
                ids = batch.column("id")[block.first:block.last]
                upto = pa.array([0, len(ids)], pa.int32())
                texts = pa.Array.from_buffers(pa.binary(), len(ids), [
                    None, pa.py_buffer(block.offsets.astype(np.int32)), pa.py_buffer(block.data)])
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.ListArray.from_arrays(upto, ids),
                                                  pa.ListArray.from_arrays(upto, texts)], ["shard", "ids", "texts"])
                number += 1

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return write_buckets(texts.mapInArrow(run, SHARD), "shard", folder)


def shard_block(batch: pa.RecordBatch, i: int) -> Block:
    """The texts of row ``i`` as one block."""
    texts = batch.column("texts")[i].values
    return next(text_blocks(pa.RecordBatch.from_arrays([texts], ["text"]), size=1 << 62))


class Question:
    """Distinct sorted hashes of a shard with a number for each; ``slices`` says where each slice of them begins."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, slices: int):
        self.hashes, self.values = hashes, values
        width = np.uint64(-(-(1 << 64) // slices))
        self.slices, upto = np.unique(hashes // width, return_index=True)
        self.upto = np.append(upto, len(hashes)).tolist()

    def rows(self, shard: int) -> pa.RecordBatch:
        cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(self.upto[:-1], self.upto[1:], strict=True)], pa.binary())
        return pa.RecordBatch.from_arrays([
            pa.array(self.slices.astype(np.int32)), pa.array(np.full(len(self.slices), shard)), cut(self.hashes), cut(self.values)],
            ["slice", "shard", "hashes", "numbers"])


ROWS = "slice int, shard long, hashes binary, numbers binary"


def ask(questions: DataFrame, answer: Callable[[np.ndarray, np.ndarray], np.ndarray], name: str) -> DataFrame:
    """``(shard, <name>)``: for each shard the answers to its question, one byte for each hash.

    ``answer`` gets all hashes and numbers of a slice, in any order.
    """
    def run(table: pa.Table) -> pa.Table:
        hashes, numbers = (np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(column)])
                           for column, kind in (("hashes", np.uint64), ("numbers", np.int64)))
        upto = np.concatenate([[0], np.cumsum([len(x.as_py()) // 8 for x in table.column("hashes")])]).tolist()
        out = answer(hashes, numbers).astype(np.uint8)
        return pa.table([table.column("shard"), table.column("slice"), pa.array(
            [out[a:b].tobytes() for a, b in zip(upto[:-1], upto[1:], strict=True)], pa.binary())], ["shard", "slice", "reply"])

    return by_shard(questions.groupBy("slice").applyInArrow(run, "shard long, slice int, reply binary"), name)


def by_shard(answers: DataFrame, name: str) -> DataFrame:
    """``(shard, <name>)``: the answers of all slices to each shard, in the order of the slices."""
    return answers.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("slice", "reply"))).alias(name))


def replies(batch: pa.RecordBatch, name: str, i: int) -> np.ndarray:
    """The answers for the shard of row ``i``, in the order of its hashes."""
    return np.frombuffer(b"".join(x["reply"] for x in batch.column(name)[i].as_py() or []), np.uint8)
