"""Removal of long word passages that an earlier document has, by suffix trees partitioned by prefix.

A suffix here starts at a word and is known by the words after it. Equal suffixes
share any prefix, so suffixes can be split by one and each part gets a tree of its
own. The prefix ends with the suffix's anchor: of all half-window sequences in its
first ``window`` words, the one with the smallest hash. So its length varies, and
neighbouring suffixes mostly have the same anchor and travel as one stretch of text
instead of one by one. Prefixes are packed into groups that fit in memory.

Only branching parts of the corpus need trees. A prefix that occurs once has no
repeats. Where all occurrences of a prefix have the same surroundings, the tree is a
single path, and one symbol stands for it. A prefix with more than ``CROWDED``
stretches is lengthened to the whole window, after which nothing is left to tell
apart, so one symbol does there as well.

In each tree, the inner nodes at least ``window`` words deep are the repeats. A suffix
below such a node is one if the node also has a suffix of an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelflow.llm.blocks import Block, Words, find_words, span_hashes, word_hashes
from reelflow.llm.repeats import ALONE, NO_ID, OUT, PARTED, SHARED, Runs, by_key, cut_texts, find_runs
from reelflow.llm.shards import ROWS, Question, ask, by_shard, replies, shard_block, write_shards

LENGTHENED = 3
#: Stretches of text with one prefix, beyond which the prefix is lengthened.
CROWDED = 10_000
#: Words whose suffixes are sorted together; more only for a single prefix.
TREE_WORDS = 1_000_000
#: Shards whose branching stretches fit in one group.
GROUP_SHARDS = 64
STRETCHES = "slice int, shard long, prefixes binary, sizes binary, ids binary, words binary"


def _states(anchors: np.ndarray, spans: np.ndarray, crowded: int) -> np.ndarray:
    """How each prefix branches, from what every shard tells: an odd hash of its only surroundings, or twice their number."""
    spans = spans.view(np.uint64)
    _, of, shards, low, high = by_key(anchors, spans)
    stretches = np.bincount(of, np.where(spans & np.uint64(1), 1, spans >> np.uint64(1)))
    one = (low == high) & (low & np.uint64(1) > 0)
    return np.where(one, np.where(shards > 1, SHARED, ALONE), np.where(stretches > crowded, LENGTHENED, PARTED))[of]


class SuffixTree(NamedTuple):
    """The leaves of a tree from left to right, and how many words each has in common with the next one."""

    leaves: np.ndarray
    common: np.ndarray


def suffix_tree(words: np.ndarray, stops: np.ndarray, leaves: np.ndarray, depth: int) -> SuffixTree:
    """The tree of the suffixes that begin at ``leaves``, down to ``depth`` words at least.

    ``stops[i]`` is where the text of word ``i`` ends. Suffixes are sorted by
    doubling: ranks by the first 2, 4, 8 ... words follow from two ranks by half as many.
    """
    ranks = [np.unique(words, return_inverse=True)[1] + 1]
    while 1 << (len(ranks) - 1) < depth:
        step, last = 1 << (len(ranks) - 1), ranks[-1]
        after = np.zeros(len(words), np.int64)
        after[:-step] = last[step:]
        after[np.arange(len(words)) + step >= stops] = 0
        ranks.append(np.unique(last * (len(words) + 1) + after, return_inverse=True)[1] + 1)
    leaves = leaves[np.argsort(ranks[-1][leaves], kind="stable")]
    a, b = leaves[:-1].copy(), leaves[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        on = np.flatnonzero((a < stops[leaves[:-1]]) & (b < stops[leaves[1:]]))
        on = on[ranks[level][a[on]] == ranks[level][b[on]]]
        a[on] += 1 << level
        b[on] += 1 << level
    return SuffixTree(leaves, np.minimum(a, stops[leaves[:-1]]) - leaves[:-1])


def _earlier_leaves(words: np.ndarray, sizes: np.ndarray, ids: np.ndarray, window: int) -> np.ndarray:
    """For each suffix of at least ``window`` words, or text of one symbol: whether a text with a smaller id has its start too."""
    stops = np.repeat(np.cumsum(sizes), sizes)
    left = stops - np.arange(len(words))
    starts = np.flatnonzero((left >= window) | (np.repeat(sizes, sizes) == 1))
    tree = suffix_tree(words, stops, starts, window)
    nodes = np.flatnonzero(np.append(True, tree.common < np.minimum(window, left[tree.leaves[:-1]])))
    owners = np.repeat(ids, sizes)[tree.leaves]
    first = np.repeat(np.minimum.reduceat(owners, nodes), np.diff(np.append(nodes, len(owners))))
    earlier = np.zeros(len(words), bool)
    earlier[tree.leaves] = first < owners
    return earlier[starts]


def _grow(prefixes: np.ndarray, sizes: np.ndarray, ids: np.ndarray, words: np.ndarray, window: int, most: int) -> np.ndarray:
    """``_earlier_leaves`` for a whole group, in trees of whole prefixes with at most ``most`` words if possible."""
    order = np.argsort(prefixes, kind="stable")
    begins = np.cumsum(sizes) - sizes
    leaves = np.maximum(sizes - window + 1, 1)
    leaf = np.cumsum(leaves) - leaves
    new = np.flatnonzero(np.append(True, np.diff(prefixes[order]) != 0))
    upto = np.append(np.cumsum(sizes[order]) - sizes[order], sizes.sum())[np.append(new, len(order))]
    out, a = np.zeros(leaves.sum(), bool), 0
    while a < len(new):
        b = max(a + 1, int(np.searchsorted(upto, upto[a] + most, "right")) - 1)
        part = order[new[a]:new[b] if b < len(new) else len(order)]
        out[_ranges(leaf[part], leaves[part])] = _earlier_leaves(
            words[_ranges(begins[part], sizes[part])], sizes[part], ids[part], window)
        a = b
    return out


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Stretches(NamedTuple):
    """Neighbouring suffixes of one text with the same prefix; equal stretches of a shard have one number in ``of``."""

    begins: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    of: np.ndarray
    low: np.ndarray       # smallest id of each distinct stretch, and the following for these as well
    hashes: np.ndarray
    prefixes: np.ndarray
    states: np.ndarray
    example: np.ndarray


def _stretches(runs: Runs, states: np.ndarray, ids: np.ndarray, window: int) -> Stretches:
    whole, single = np.flatnonzero(states != LENGTHENED), np.flatnonzero(states == LENGTHENED)
    sizes = runs.ends[single] - runs.begins[single]
    each = _ranges(runs.begins[single], sizes)
    windows = span_hashes(runs.sums, each, each + window)
    hashes = np.concatenate([runs.spans[whole], windows])
    prefixes = np.concatenate([runs.anchors[whole], windows])
    owners = ids[np.concatenate([runs.texts[whole], np.repeat(runs.texts[single], sizes)])]
    # A window and a run can be equal, but then they differ in state, which belongs to the anchor they share.
    distinct, of, _, low, _ = by_key(hashes, owners)
    example = np.zeros(len(distinct), np.int64)
    example[of] = np.arange(len(of))
    return Stretches(np.concatenate([runs.begins[whole], each]), np.concatenate([runs.ends[whole], each + 1]), owners, of, low,
                     distinct, prefixes[example], np.concatenate([states[whole], np.repeat(states[single], sizes)])[example], example)


def drop_repeated_words(docs: DataFrame, folder: str, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, n_spans, kept)``: texts without passages of ``window`` words or more of an earlier document.

    Words are runs of anything but ASCII white space. A word goes if it lies in
    ``window`` words of its text that also start in a document of a smaller id.
    ``kept`` has the other words, joined by blanks, and ``n_spans`` counts the
    stretches removed. Null and empty texts have no words; an empty table gives an
    empty result. A very long text is handled whole, in a shard of its own. Rows with
    equal ids don't precede each other; a null id precedes all others. Other columns
    are ignored. The corpus is written to ``folder``, which must not exist.
    """
    shards = write_shards(docs, folder, id_col, text_col)
    slices = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), shards.count() // GROUP_SHARDS)
    width = np.uint64(-(-(1 << 64) // slices))

    def runs_of(batch: pa.RecordBatch, i: int) -> tuple[Block, Words, np.ndarray, Runs]:
        block = shard_block(batch, i)
        found = find_words(block)
        values = word_hashes(block, found)
        return block, found, values, find_runs(values, found.first, window, inside=False)

    def stretches_of(batch: pa.RecordBatch, i: int, runs: Runs) -> tuple[Stretches, np.ndarray]:
        """All stretches of a shard, and the distinct ones that other places may have, by group."""
        anchors, of = np.unique(runs.anchors, return_inverse=True)
        states = replies(batch, "paths", i)[of] if len(anchors) else np.zeros(0, np.uint8)
        found = _stretches(runs, states, batch.column("ids")[i].values.fill_null(NO_ID).to_numpy(), window)
        asked = np.flatnonzero(found.states != ALONE)
        return found, asked[np.argsort(found.prefixes[asked] // width, kind="stable")]

    def ask_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shard in enumerate(batch.column("shard").to_pylist()):
                runs = runs_of(batch, i)[3]
                spans, example = np.unique(runs.spans, return_index=True)
                anchors, _, counts, low, _ = by_key(runs.anchors[example], spans)
                yield Question(anchors, np.where(counts == 1, low, 2 * counts.astype(np.uint64)), slices).rows(shard)

    def send_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shard in enumerate(batch.column("shard").to_pylist()):
                _, _, values, runs = runs_of(batch, i)
                found, asked = stretches_of(batch, i, runs)
                groups, first = np.unique(found.prefixes[asked] // width, return_index=True)
                rows = []
                for part in np.split(asked, first[1:]) if len(asked) else []:
                    at, text = found.example[part], found.states[part] == PARTED
                    sizes = np.where(text, found.ends[at] - found.begins[at] + window - 1, 1)
                    words = np.repeat(found.hashes[part], sizes)
                    words[np.repeat(text, sizes)] = values[_ranges(found.begins[at][text], sizes[text])]
                    rows.append([x.tobytes() for x in (found.prefixes[part], sizes.astype(np.int64), found.low[part], words)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups.astype(np.int32)), pa.array(np.full(len(groups), shard)),
                     *(pa.array([row[k] for row in rows], pa.binary()) for k in range(4))],
                    ["slice", "shard", "prefixes", "sizes", "ids", "words"])

    def grow(table: pa.Table) -> pa.Table:
        columns = {name: [np.frombuffer(x.as_py(), kind) for x in table.column(name)] for name, kind in (
            ("prefixes", np.uint64), ("sizes", np.int64), ("ids", np.int64), ("words", np.uint64))}
        out = _grow(*(np.concatenate(columns[name]) for name in columns), window, TREE_WORDS)
        upto = np.cumsum([np.maximum(sizes - window + 1, 1).sum() for sizes in columns["sizes"]])
        return pa.table([table.column("shard"), table.column("slice"), pa.array(
            [part.tobytes() for part in np.split(out, upto[:-1])], pa.binary())], ["shard", "slice", "reply"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block, words, _, runs = runs_of(batch, i)
                found, asked = stretches_of(batch, i, runs)
                reply = np.append(replies(batch, "repeats", i), np.uint8(0))  # the last one for stretches that are nowhere else
                leaves = np.where(found.states == PARTED, (found.ends - found.begins)[found.example], 1)
                leaf = np.full(len(leaves), len(reply) - 1)
                leaf[asked] = np.cumsum(leaves[asked]) - leaves[asked]
                sizes = found.ends - found.begins
                starts, steps = _ranges(found.begins, sizes), _ranges(np.zeros(len(sizes), np.int64), sizes)
                own = np.repeat(found.of, sizes)
                gone = reply[leaf[own] + steps * (found.states[own] == PARTED)] > 0
                gone |= np.repeat(found.low[found.of] < found.ids, sizes)
                depth = np.zeros(len(runs.sums), np.int64)
                depth[starts[gone]] += 1
                depth[starts[gone] + window] -= 1
                yield cut_texts(batch.column("ids")[i].values, block, words, runs.first, np.cumsum(depth)[:-1] > 0)

    asked = shards.select("shard", "texts").mapInArrow(ask_prefixes, ROWS)
    known = shards.join(ask(asked, lambda anchors, spans: _states(anchors, spans, CROWDED), "paths"), "shard", "left")
    trees = known.mapInArrow(send_stretches, STRETCHES).groupBy("slice").applyInArrow(grow, "shard long, slice int, reply binary")
    return known.join(by_shard(trees, "repeats"), "shard", "left").mapInArrow(remove, OUT).withColumnRenamed("n_symbols", "n_words")
