"""Find benchmark text in a training corpus with a positional inverted index.

``build_index`` stores, for each shard of whole documents, the sorted positions
of every term. ``search`` looks phrases up in it: the postings of a phrase's
rarest term in the shard, shifted by the term's place in the phrase, give the
possible starts, and the other terms' postings, from rare to frequent, thin
them out. With ``slop`` a term may stand that many words off its place, which
finds passages with small insertions or changes of order.

A shard is one row, so no posting list is ever gathered across the corpus, a
frequent word costs no more than its occurrences in a shard, and a lost
executor costs only its shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.blocks import byte_class, find_words, text_blocks, word_hashes

#: Words are runs of ASCII letters and digits and of everything outside ASCII.
WORD_BYTES = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
INDEX = "ids binary, known binary, first binary, terms binary, upto binary, positions binary, shard string"
HITS = "shard string, doc_no int, doc_id long, n_words long, spans array<struct<start:int,stop:int>>, items array<long>"
#: Words of benchmark text that are looked up, and broadcast, together; more are searched in several blocks.
BLOCK_WORDS = 250_000
#: Places left free between two documents of a shard, so that no match crosses them.
GAP = 1000


def _hashed_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                words = find_words(block, WORD_BYTES)
                hashes = word_hashes(block, words, fold=True)
                found = [hashes[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[block.first:block.last], pa.array(found, pa.binary())], ["id", "words"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, words binary")


def build_index(docs: DataFrame, vocabulary: np.ndarray | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row for each shard of documents, with the postings of its terms.

    ``vocabulary`` (sorted term hashes) limits the postings to terms that will be
    looked up; without it every term is stored. Null texts have no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary) if vocabulary is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in text_blocks(batch):
                words = find_words(block, WORD_BYTES)
                hashes = word_hashes(block, words, fold=True)
                sizes = np.diff(words.first)
                first = words.first + GAP * np.arange(len(words.first))
                places = (np.arange(len(hashes)) + GAP * np.repeat(np.arange(len(sizes)), sizes)).astype(np.int32)
                if shared is not None:
                    known = shared.value
                    at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                    kept = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                    places, hashes = places[kept], hashes[kept]
                terms, of, counts = np.unique(hashes, return_inverse=True, return_counts=True)
                order = np.argsort(of.astype(np.uint16) if len(terms) < 65536 else of, kind="stable")
                ids = batch.column("id")[block.first:block.last]
                row = [ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), ids.is_valid().to_numpy(zero_copy_only=False),
                       first.astype(np.int32), terms, np.cumsum(counts).astype(np.int32), places[order]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()], pa.binary()) for x in row] + [pa.array([f"{task}-{n}"])],
                    ["ids", "known", "first", "terms", "upto", "positions", "shard"])
                n += 1

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, INDEX)


class Phrases:
    """Distinct phrases (rows of term hashes, short ones padded) and the items that hold each."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]], length: int):
        rows, lengths, owners = [], [], []
        for item, words in items:
            size = min(length, len(words))
            if size:
                own = np.zeros((len(words) - size + 1, length), np.uint64)
                own[:, :size] = np.lib.stride_tricks.sliding_window_view(words, size)
                rows.append(own)
                lengths += [size] * len(own)
                owners += [item] * len(own)
        table = np.column_stack([np.concatenate(rows), np.array(lengths, np.uint64)]) if rows else np.zeros((0, length + 1), np.uint64)
        table, of = np.unique(table, axis=0, return_inverse=True)
        self.lengths = table[:, -1].astype(np.int64)
        self.vocabulary, at = np.unique(table[:, :-1], return_inverse=True)
        self.terms = at.reshape(len(table), length).astype(np.int32)
        self.items: list[set] = [set() for _ in table]
        for phrase, item in zip(of.reshape(-1).tolist(), owners, strict=True):
            self.items[phrase].add(item)


def _near(starts: np.ndarray, postings: np.ndarray, slop: int) -> np.ndarray:
    """Which of ``starts`` have a posting at most ``slop`` away; postings are sorted and not empty."""
    at = np.minimum(np.searchsorted(postings, starts - slop), len(postings) - 1)
    return np.abs(postings[at] - starts) <= slop


def search(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """For every document of the index, the word spans in which a phrase occurs and the items it is from.

    With ``slop`` (below ``GAP``) a phrase's terms may stand up to that many words off their places.
    """
    if not 0 <= slop < GAP:
        raise ValueError(f"slop must be from 0 to {GAP - 1}")
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def matches(own: Phrases, first, terms, upto, positions):
        at = np.minimum(np.searchsorted(terms, own.vocabulary), max(len(terms) - 1, 0))
        there = terms[at] == own.vocabulary if len(terms) else np.zeros(len(own.vocabulary), bool)
        begin = np.concatenate([[0], upto[:-1]])
        counts = np.where(there, (upto - begin)[at], 0) if len(terms) else np.zeros(len(own.vocabulary), np.int64)
        each = counts[own.terms]
        each[np.arange(each.shape[1]) >= own.lengths[:, None]] = np.iinfo(np.int32).max
        for p in np.flatnonzero(each.min(axis=1, initial=np.iinfo(np.int32).max) > 0):
            size, starts = own.lengths[p], None
            for k in np.argsort(each[p], kind="stable")[:size]:
                t = at[own.terms[p, k]]
                postings = positions[begin[t]:upto[t]].astype(np.int64) - k
                starts = postings if starts is None else starts[_near(starts, postings, slop)]
                if not len(starts):
                    break
            starts = starts[starts >= 0]
            doc = np.searchsorted(first, starts, "right") - 1
            whole = starts + size <= first[np.minimum(doc + 1, len(first) - 1)] - GAP
            if whole.any():
                yield p, doc[whole], starts[whole], size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, known = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["known"], bool)
                first, terms = np.frombuffer(row["first"], np.int32).astype(np.int64), np.frombuffer(row["terms"], np.uint64)
                upto, positions = np.frombuffer(row["upto"], np.int32).astype(np.int64), np.frombuffer(row["positions"], np.int32)
                spans: list[list] = [[] for _ in ids]
                items: list[set] = [set() for _ in ids]
                for p, docs, starts, size in matches(shared.value, first, terms, upto, positions):
                    for d, s in zip(docs.tolist(), starts.tolist(), strict=True):
                        s -= int(first[d])
                        spans[d].append({"start": s, "stop": s + int(size)})
                        items[d] |= shared.value.items[p]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["shard"]] * len(ids)), pa.array(range(len(ids)), pa.int32()),
                    pa.array(ids, mask=~known), pa.array(np.diff(first) - GAP),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                    pa.array([list(x) for x in items], pa.list_(pa.int64()))],
                    ["shard", "doc_no", "doc_id", "n_words", "spans", "items"])

    return index.mapInArrow(run, HITS)


#: Number of words in the union of the spans.
COVERED = """
    aggregate(array_sort(spans), named_struct('n', 0, 'upto', 0), (a, s) -> named_struct(
        'n', a.n + greatest(0, s.stop - greatest(s.start, a.upto)), 'upto', greatest(a.upto, s.stop)), a -> a.n)"""


def contamination(docs: DataFrame, benchmark: DataFrame, folder: str, window: int = 10, slop: int = 0) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, contaminated)`` for each row of ``docs``.

    A phrase is ``window`` consecutive words of a benchmark item, or the whole of
    a shorter one; ``n_hit`` counts a document's words inside any occurrence, and
    ``items`` lists the items found. The index is written to ``folder``, which
    must not exist yet. Null texts have no words. Equal rows of ``docs`` give
    equal rows of the result; a benchmark item without an id counts as one item.
    """
    spark = docs.sparkSession
    blocks, block, size = [], [], 0
    for row in _hashed_words(benchmark, "item_id", "text").toLocalIterator():
        block.append((row["id"], np.frombuffer(row["words"], np.uint64)))
        size += len(row["words"]) // 8
        if size >= BLOCK_WORDS:
            blocks.append(Phrases(block, window))
            block, size = [], 0
    if block or not blocks:
        blocks.append(Phrases(block, window))
    build_index(docs, blocks[0].vocabulary if len(blocks) == 1 else None).write.parquet(folder)
    index = spark.read.schema(INDEX).parquet(folder)
    hits = search(index, blocks[0], slop)
    for more in blocks[1:]:
        hits = hits.unionByName(search(index, more, slop))
    if len(blocks) > 1:
        hits = hits.groupBy("shard", "doc_no").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return hits.select("doc_id", "n_words", F.expr(COVERED).cast("long").alias("n_hit"), F.array_sort("items").alias("items"),
                       (F.size("spans") > 0).alias("contaminated"))
