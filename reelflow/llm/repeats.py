"""Removal of long passages that repeat across a corpus, by words or by bytes.

Repeats are found by hashes of windows as long as the shortest passage that
counts. Windows are first looked up by an anchor: of all half-window sequences in
a window, the one with the smallest hash. Windows with equal contents have equal
anchors, and neighbouring windows mostly share one. If everyone has the same
surroundings of an anchor, these are compared as a whole. Only where they differ
are the full windows looked up. Repeated windows that overlap make up the maximal
repeats.

Shards ask for each hash once (see ``shards``), so neither a passage that a third
of all documents share nor what stands around it makes a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.blocks import Block, Words, byte_values, find_words, prefix_sums, span_hashes, word_hashes
from reelflow.llm.shards import ROWS, Question, ask, replies, shard_block, write_shards

ALONE, SHARED, PARTED = 0, 1, 2
NO_ID = np.iinfo(np.int64).min


class Runs(NamedTuple):
    """Neighbouring windows of one text with the same anchor: the windows that start at ``begins`` to ``ends`` (exclusive)."""

    sums: np.ndarray
    first: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    spans: np.ndarray
    texts: np.ndarray


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    rows = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    rows.reshape(-1)[:len(values)] = values
    left = np.minimum.accumulate(rows, axis=1).reshape(-1)[width - 1:len(values)]
    np.minimum.accumulate(rows[:, ::-1], axis=1, out=rows[:, ::-1])
    return np.minimum(rows.reshape(-1)[:len(left)], left)


def find_runs(values: np.ndarray, first: np.ndarray, window: int, inside: bool) -> Runs:
    """``inside``: runs that may repeat one of their own windows get the span 0."""
    sums, size, n = prefix_sums(values), window // 2, len(values) - window + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Runs(sums, first, none, none, none.astype(np.uint64), none.astype(np.uint64), none)
    at = np.arange(len(values) - size + 1)
    grams = span_hashes(sums, at, at + size)
    anchors = _smallest(grams, window - size + 1)
    last = np.maximum(first[1:] - window + 1, first[:-1])  # after each text's last window
    whole = np.zeros(n + 1, np.int8)
    long = last > first[:-1]
    whole[first[:-1][long]] = 1
    np.subtract.at(whole, last[long], 1)
    begin = np.append(True, anchors[1:] != anchors[:-1])
    begin[first[:-1][long]] = True
    begins = np.flatnonzero(begin & (np.cumsum(whole[:n]) > 0))
    texts = np.searchsorted(first, begins, "right") - 1
    ends = np.minimum(np.append(begins[1:], n), last[texts])
    spans = span_hashes(sums, begins, ends + window - 1) | np.uint64(1)
    if inside:
        near = np.lib.stride_tricks.sliding_window_view(grams, window - size + 1)
        for a in range(0, len(begins), 5000):
            own = anchors[begins[a:a + 5000], None]
            head, tail = near[begins[a:a + 5000]] == own, near[ends[a:a + 5000] - 1] == own
            same = begins[a:a + 5000] + head.argmax(axis=1) == ends[a:a + 5000] - 1 + tail.argmax(axis=1)
            spans[a:a + 5000][~same | (head.sum(axis=1) > 1) | (tail.sum(axis=1) > 1)] = 0
    return Runs(sums, first, begins, ends, anchors[begins], spans, texts)


def by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the position of each key among them, its number, and its smallest and largest value."""
    if not len(keys):
        return keys, np.zeros(0, np.int64), np.zeros(0, np.int64), values, values
    distinct, of, counts = np.unique(keys, return_inverse=True, return_counts=True)
    ordered, starts = values[np.argsort(of, kind="stable")], np.cumsum(counts) - counts
    return distinct, of, counts, np.minimum.reduceat(ordered, starts), np.maximum.reduceat(ordered, starts)


def _nodes(runs: Runs, state: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Hash, first window, end, text and state of each node: a run as a whole, or every window where paths part."""
    whole, parted = np.flatnonzero(state != PARTED), np.flatnonzero(state == PARTED)
    sizes = runs.ends[parted] - runs.begins[parted]
    each = np.repeat(runs.begins[parted] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return (np.concatenate([runs.spans[whole], span_hashes(runs.sums, each, each + window)]),
            np.concatenate([runs.begins[whole], each]), np.concatenate([runs.ends[whole], each + 1]),
            np.concatenate([runs.texts[whole], np.repeat(runs.texts[parted], sizes)]),
            np.concatenate([state[whole], np.full(len(each), PARTED, np.uint8)]))


def _paths(anchors: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether an anchor is in one shard only, in several with the same surroundings, or where paths part."""
    _, of, counts, low, high = by_key(anchors, spans)
    return np.where((low != high) | (low == 0), PARTED, np.where(counts > 1, SHARED, ALONE))[of]


def _earlier(nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether another shard has the node in a document of a smaller id."""
    _, of, _, low, _ = by_key(nodes, ids)
    return low[of] < ids


def _elsewhere(nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether another shard has the node."""
    _, of, shards, _, _ = by_key(nodes, counts)
    return shards[of] > 1


def _symbols(block: Block, words: bool) -> tuple[np.ndarray, np.ndarray, Words | None]:
    if not words:
        return byte_values(block.data), block.offsets, None
    found = find_words(block)
    return word_hashes(block, found), found.first, found


OUT = "doc_id long, n_symbols long, n_removed long, n_spans long, kept binary"


def drop_repeats(docs: DataFrame, folder: str, window: int, words: bool, earlier: bool, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, n_symbols, n_removed, n_spans, kept)`` for every row of ``docs``.

    Symbols are words (runs of anything but ASCII white space) or bytes. A symbol
    goes if it lies in ``window`` symbols of its text that also start elsewhere:
    with ``earlier`` in a document of a smaller id, else anywhere, the same text
    included. ``kept`` has the other words, joined by blanks, or the other bytes,
    and ``n_spans`` counts the stretches removed. Null and empty texts have no
    symbols. Rows with equal ids don't precede each other; a null id precedes all
    others. The corpus is written to ``folder``, which must not exist.
    """
    slices = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = write_shards(docs, folder, id_col, text_col)

    def runs_of(batch: pa.RecordBatch, i: int) -> tuple[Block, Words | None, Runs]:
        block = shard_block(batch, i)
        values, first, found = _symbols(block, words)
        return block, found, find_runs(values, first, window, inside=not earlier)

    def nodes_of(batch: pa.RecordBatch, i: int, runs: Runs) -> tuple:
        """The nodes, their distinct hashes with numbers, which of these other shards may have, and each node's place among them."""
        anchors, of = np.unique(runs.anchors, return_inverse=True)
        state = replies(batch, "paths", i)[of] if len(anchors) else np.zeros(0, np.uint8)
        hashes, begins, ends, texts, state = _nodes(runs, state, window)
        ids = batch.column("ids")[i].values.fill_null(NO_ID).to_numpy()[texts]
        distinct, of, counts, low, _ = by_key(hashes, ids)
        shared = np.zeros(len(distinct), bool)
        shared[of[state != ALONE]] = True
        return begins, ends, ids, distinct, of, counts, low, shared

    def ask_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shard in enumerate(batch.column("shard").to_pylist()):
                runs = runs_of(batch, i)[2]
                anchors, _, _, low, high = by_key(runs.anchors, runs.spans)
                yield Question(anchors, np.where(low == high, low, np.uint64(0)), slices).rows(shard)

    def ask_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shard in enumerate(batch.column("shard").to_pylist()):
                _, _, _, distinct, _, counts, low, shared = nodes_of(batch, i, runs_of(batch, i)[2])
                yield Question(distinct[shared], (low if earlier else counts)[shared], slices).rows(shard)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block, found, runs = runs_of(batch, i)
                begins, ends, ids, distinct, of, counts, low, shared = nodes_of(batch, i, runs)
                repeated = np.zeros(len(distinct), bool)
                repeated[shared] = replies(batch, "repeats", i)
                gone = repeated[of] | (ids > low[of] if earlier else counts[of] > 1)
                depth = np.zeros(len(runs.sums), np.int64)
                np.add.at(depth, begins[gone], 1)
                np.add.at(depth, ends[gone] + window - 1, -1)
                yield cut_texts(batch.column("ids")[i].values, block, found, runs.first, np.cumsum(depth)[:-1] > 0)

    anchors = ask(shards.select("shard", "texts").mapInArrow(ask_anchors, ROWS), _paths, "paths")
    known = shards.join(anchors, "shard", "left")
    nodes = ask(known.mapInArrow(ask_nodes, ROWS), _earlier if earlier else _elsewhere, "repeats")
    return known.join(nodes, "shard", "left").mapInArrow(remove, OUT)


def cut_texts(ids: pa.Array, block: Block, words: Words | None, first: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    """What is left of each text without the symbols that are ``gone``."""
    kept, removed, spans = [], [], []
    begins = gone & ~np.append(False, gone[:-1])
    text = block.data.tobytes() if words else b""
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        removed.append(int(gone[a:b].sum()))
        spans.append(int(begins[a:b].sum()) + int(a < b and gone[a] and not begins[a]))
        if words:
            left = np.flatnonzero(~gone[a:b]) + a
            kept.append(b" ".join([text[x:y] for x, y in zip(words.starts[left].tolist(), words.ends[left].tolist(), strict=True)]))
        else:
            kept.append(block.data[a:b][~gone[a:b]].tobytes())
    return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(first)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                       pa.array(kept, pa.binary())], ["doc_id", "n_symbols", "n_removed", "n_spans", "kept"])


def drop_repeated_bytes(docs: DataFrame, folder: str, window: int = 400, **columns: str) -> DataFrame:
    """Texts without strings of ``window`` bytes or more that occur anywhere else."""
    return drop_repeats(docs, folder, window, words=False, earlier=False, **columns).withColumnRenamed("n_symbols", "n_bytes")
