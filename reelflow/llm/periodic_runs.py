"""Periodic stretches of texts: boilerplate, loops of a generator or table rows that repeat back to back.

A run of period ``q`` matches itself ``q`` words later. Matches are seeded by
k-grams as long as the match is guaranteed to hold: six words for short periods,
and for periods of ``2k`` to ``4k`` words a gram of ``k``, of which only every
``k``-th place is looked up. Two places of one text with the same gram and a lag
in the band lie on a diagonal. Seeds that follow one another on a diagonal are
covered by the same match, so it is extended once, not once a seed. A text of
``n`` words thus has at most ``2n`` seed pairs in a band, however often it
repeats itself, and there are ``log n`` bands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.blocks import find_words, join_words, mix, prefix_sums, span_hashes, text_blocks, word_hashes

SEED = 6
#: A run has at least two periods and so many words.
SHORTEST = 2 * SEED
#: Seed pairs that are looked at together.
PAIRS = 2_000_000


class Runs(NamedTuple):
    """Place of the first word, number of words, period and text of each run."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray
    texts: np.ndarray


def _matching(sums: np.ndarray, at: np.ndarray, lag: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on (``step`` 1) or before it (-1) equal those ``lag`` places later, up to ``limit``."""
    least, most = np.zeros(len(at), np.int64), limit.copy()
    while (least < most).any():
        half = (least + most + 1) // 2
        a, b = (at, at + half) if step > 0 else (at - half, at)
        equal = span_hashes(sums, a, b) == span_hashes(sums, a + lag, b + lag)
        least, most = np.where(equal, half, least), np.where(equal, most, half - 1)
    return least


def _seed_pairs(grams: np.ndarray, places: np.ndarray, stride: int, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places at multiples of ``stride`` and lags from ``low`` to ``high`` (exclusive) at which the same gram follows."""
    order = np.argsort(grams, kind="stable")
    grams, places = grams[order], places[order]
    width = np.int64(places.max() + high + 1)
    keys = np.cumsum(np.append(False, grams[1:] != grams[:-1])) * width + places
    seeds = np.flatnonzero(places % stride == 0)
    begins, ends = np.searchsorted(keys, keys[seeds] + low), np.searchsorted(keys, keys[seeds] + high)
    some = ends > begins
    seeds, begins, sizes = seeds[some], begins[some], (ends - begins)[some]
    upto = np.cumsum(sizes)
    first = 0
    while first < len(seeds):
        before = upto[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(upto, before + PAIRS, "right")))
        part = sizes[first:last]
        partner = np.repeat(begins[first:last] - upto[first:last] + part + before, part) + np.arange(part.sum())
        at = np.repeat(places[seeds[first:last]], part)
        yield at, places[partner] - at
        first = last


def find_runs(values: np.ndarray, first: np.ndarray) -> Runs:
    """All runs in texts given by a value for each word; ``first[i]:first[i + 1]`` are the words of text ``i``.

    Each run has its smallest period and can't be extended. Sorted by text, start and period.
    """
    n, found = len(values), [np.zeros((4, 0), np.int64)]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    sums, own, places = prefix_sums(values), mix(text.astype(np.uint64)), np.arange(n)

    def grams(at: np.ndarray, size: int) -> np.ndarray:
        return span_hashes(sums, at, at + size) ^ own[at]

    within = places[places + SEED <= first[text + 1]]
    short = grams(within, SEED)
    order = np.argsort(short)
    twice = np.append(False, short[order[1:]] == short[order[:-1]])[:len(short)]
    twice[:-1] |= twice[1:]
    single = np.ones(n + 1, np.int64)  # places where no gram begins that the text has twice
    single[within[order[twice]]] = 0
    single = np.append(0, np.cumsum(single))
    longest, size, stride, low, high = int(np.diff(first).max(initial=0)), SEED, 1, 1, SHORTEST
    while 2 * low <= longest and twice.any():
        begins = within[within + size <= first[text[within] + 1]]
        begins = begins[single[begins + size - SEED + 1] == single[begins]]
        for at, lag in _seed_pairs(grams(begins, size), begins, stride, low, high) if len(begins) else ():
            order = np.lexsort((at, lag))
            at, lag = at[order], lag[order]
            new = np.append(True, (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + stride) | (text[at[1:]] != text[at[:-1]]))
            heads, tails, lag = at[new], at[np.append(new[1:], True)], lag[new]
            start = heads - _matching(sums, heads, lag, heads - first[text[heads]], -1)
            end = tails + lag + _matching(sums, tails, lag, first[text[tails] + 1] - tails - lag, 1)
            run = end - start >= np.maximum(SHORTEST, 2 * lag)
            found.append(np.stack([text[start], start, end, lag])[:, run])
        size, stride = (SEED, SEED) if low == 1 else (2 * size, 2 * size)
        low, high = 2 * size, 4 * size
    text, start, end, lag = np.concatenate(found, axis=1)
    order = np.lexsort((lag, end, start, text))  # a stretch found with a multiple of its period ends at the same words
    text, start, end, lag = (x[order] for x in (text, start, end, lag))
    smallest = np.append(True, (text[1:] != text[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(text)]
    text, start, end, lag = (x[smallest] for x in (text, start, end, lag))
    order = np.lexsort((lag, start, text))
    return Runs(start[order], (end - start)[order], lag[order], text[order])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_words, runs, collapsed)`` for every row of ``docs``.

    ``runs`` are the stretches of at least 12 words and two periods in which each
    word equals the one ``period`` words before, as ``(start, length, period)``
    sorted by start and period; words (anything but blanks, tabs and line ends)
    are numbered from 0. ``collapsed`` has the words, joined by blanks, without
    those that lie in a run after its first period. Null and empty texts have no
    words. Rows are independent: repeated rows give repeated results, other
    columns of ``docs`` are not read, and an empty table gives an empty one. A text
    is held whole by one task, with about 100 bytes of memory for each word.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                words = find_words(block)
                runs = find_runs(word_hashes(block, words), words.first)
                depth = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(depth, runs.starts + runs.periods, 1)
                np.add.at(depth, runs.starts + runs.lengths, -1)
                rows = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (runs.starts - words.first[runs.texts], runs.lengths, runs.periods)],
                    ["start", "length", "period"])
                upto = np.searchsorted(runs.texts, np.arange(len(block.offsets))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[block.first:block.last], pa.array(np.diff(words.first)),
                     pa.ListArray.from_arrays(pa.array(upto), rows), join_words(block, words, np.cumsum(depth)[:-1] == 0)],
                    ["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                                "collapsed string").withColumnRenamed("id", id_col)
