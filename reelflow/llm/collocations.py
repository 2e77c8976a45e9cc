"""Phrases whose words stand together more often than apart, mined level by level.

A phrase can only be frequent if its words and shorter parts are. So the corpus
first gives its frequent words; then, for each length in turn, a table of hashed
counts, of fixed size, tells which phrases made of frequent parts may be frequent.
Those that pass are the candidates. Every place in a text is reduced to the longest
candidate that starts there, and equal ones are sent together with their number to
the part of the candidates that they belong to. There a double-array trie counts
exactly: numpy moves the states of all phrases from word to word at once, and each
accepting state adds up what passes through it. A candidate is in one trie only, a
trie holds a bounded number of them, and the texts are read a fixed number of times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.blocks import Block, Words, byte_class, byte_values, find_words, mix, prefix_sums, span_hashes, text_blocks

LONGEST = 4
PIECE_END = byte_class(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
IN_WORD = ~(PIECE_END | byte_class((0x20, 0x20), (0x09, 0x09)))
#: Hashed counts go to a fixed number of buckets; one bit for each is broadcast, 16 MB in all.
SLICES, WIDTH = 2048, 1 << 16
#: Phrases that one trie holds, about.
TRIE_PHRASES = 100_000
#: Places in a trie that are tried together.
WINDOW = 4096
BLOCK_BYTES = 2_000_000
COUNTS = "lang string, phrase string, n long"


class Places(NamedTuple):
    """The words of a block, a hash of each with its language, and how many words are left of its piece, itself included."""

    words: Words
    hashes: np.ndarray
    left: np.ndarray


def _language(names: np.ndarray) -> np.ndarray:
    """A hash of each language."""
    return np.array([span_hashes(prefix_sums(byte_values(raw)), np.zeros(1, np.int64), np.array([len(raw)]))[0]
                     for raw in (np.frombuffer(b"\0" + name.encode(), np.uint8) for name in names)], np.uint64)


def _places(block: Block, langs: np.ndarray) -> Places:
    words = find_words(block, IN_WORD)
    text = np.repeat(np.arange(len(langs)), np.diff(words.first))
    hashes = mix(span_hashes(prefix_sums(byte_values(block.data, fold=True)), words.starts, words.ends) ^ langs[text])
    piece = np.append(0, np.cumsum(PIECE_END[block.data]))[words.starts]
    last = np.append((piece[1:] != piece[:-1]) | (text[1:] != text[:-1]), True)[:len(piece)]
    ends = np.flatnonzero(last)
    return Places(words, hashes, ends[np.searchsorted(ends, np.arange(len(piece)))] - np.arange(len(piece)) + 1)


def _blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[tuple[Block, np.ndarray, Places]]:
    """Blocks of texts, the language of each text, and their words."""
    for batch in batches:
        codes = batch.column("lang").dictionary_encode()
        names = np.array(codes.dictionary.to_pylist(), object)
        hashes = _language(names)
        for block in text_blocks(batch, size=size):
            lang = codes.indices[block.first:block.last].to_numpy()
            yield block, names[lang], _places(block, hashes[lang])


def _strings(block: Block, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Spans of the block, in ascending order and not overlapping, as lower-case text."""
    if not len(starts):
        return pa.array([], pa.string())
    data = block.data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    edges = np.stack([starts, ends], 1).reshape(-1)
    spans = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return spans.take(pa.array(np.arange(0, len(edges), 2))).cast(pa.string())


def count_words(texts: DataFrame) -> DataFrame:
    """``(lang, phrase, n)`` for every word, and with a null phrase for all words of a language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, langs, (words, hashes, _) in _blocks(batches):
            _, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            order = np.argsort(at)
            at, counts = at[order], counts[order]
            names, text = np.unique(langs.astype(str), return_inverse=True)
            sizes = np.bincount(text, np.diff(words.first), len(names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(langs[np.searchsorted(words.first, at, "right") - 1], names), pa.string()),
                pa.concat_arrays([_strings(block, words.starts[at], words.ends[at]), pa.nulls(len(names), pa.string())]),
                pa.array(np.append(counts, sizes))], ["lang", "phrase", "n"])

    return texts.mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLICES * WIDTH)).astype(np.int64)


def _has_bit(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bucket = _bucket(hashes)
    return (bits[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8)) & 1 == 1


def _frequent_buckets(texts: DataFrame, hashes_of: Callable[[Places], np.ndarray], least: int) -> Broadcast:
    """A bit for each bucket: whether the hashes that fall into it occur ``least`` times or more, taken together."""
    count = np.min_scalar_type(least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, places in _blocks(batches):
            buckets, counts = np.unique(_bucket(hashes_of(places)), return_counts=True)
            slices, upto = np.unique(buckets // WIDTH, return_index=True)
            upto = np.append(upto, len(buckets)).tolist()
            cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(upto[:-1], upto[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(slices.astype(np.int32)), cut((buckets % WIDTH).astype(np.uint16)),
                                              cut(np.minimum(counts, least).astype(count))], ["slice", "buckets", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, buckets, counts in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                known = sums.setdefault(part, np.zeros(WIDTH, np.int64))
                known[np.frombuffer(buckets, np.uint16)] += np.frombuffer(counts, count)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(
            [np.packbits(x >= least).tobytes() for x in sums.values()], pa.binary())], ["slice", "bits"])

    found = texts.mapInArrow(run, "slice int, buckets binary, counts binary").repartition("slice").mapInArrow(total, "slice int, bits binary")
    bits = np.zeros((SLICES, WIDTH // 8), np.uint8)
    for row in found.collect():
        bits[row.slice] = np.frombuffer(row.bits, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def _longest(places: Places, frequent: list[Broadcast]) -> tuple[np.ndarray, np.ndarray]:
    """How many words the longest candidate has that starts at each place, and the hashes of phrases one word longer than ``frequent`` knows.

    ``frequent`` has the buckets of phrases of one word, two words and so on. All parts of the phrases hashed may be frequent.
    """
    sums, lengths = prefix_sums(places.hashes), np.zeros(len(places.left), np.int8)
    at, hashes = np.arange(len(lengths)), places.hashes
    for size, bits in enumerate(frequent, 1):
        lengths[at[_has_bit(bits.value, hashes)]] = size
        at = np.flatnonzero((lengths[:-1] == size) & (lengths[1:] == size) & (places.left[:-1] > size))
        hashes = span_hashes(sums, at, at + size + 1)
    return lengths, hashes


def _candidates(texts: DataFrame, frequent: list[Broadcast], parts: int) -> DataFrame:
    """``(part, lang, phrases, counts)``: the longest candidates at the places of some texts, a line for each, and how often they stand there.

    Candidates that begin with the same two words are in the same part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, langs, places in _blocks(batches):
            lengths, sums = _longest(places, frequent)[0], prefix_sums(places.hashes)
            at = np.flatnonzero(lengths > 1)
            _, once, counts = np.unique(span_hashes(sums, at, at + lengths[at]), return_index=True, return_counts=True)
            at = at[once]
            names, lang = np.unique(langs.astype(str), return_inverse=True)
            key = (span_hashes(sums, at, at + 2) % np.uint64(parts)).astype(np.int64) * len(names) + lang[
                np.searchsorted(places.words.first, at, "right") - 1]
            order = np.argsort(key, kind="stable")
            at, counts = at[order], counts[order].astype(np.int32)
            keys, upto = np.unique(key[order], return_index=True)
            upto, first = np.append(upto, len(at)), np.append(0, np.cumsum(lengths[at], dtype=np.int64))
            used, word = np.unique(np.repeat(at - first[:-1], lengths[at]) + np.arange(first[-1]), return_inverse=True)
            words = _strings(block, places.words.starts[used], places.words.ends[used]).take(pa.array(word))
            lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), words), " ")
            yield pa.RecordBatch.from_arrays([
                pa.array(keys // len(names), pa.int32()), pa.array(names[keys % len(names)], pa.string()),
                pc.binary_join(pa.ListArray.from_arrays(pa.array(upto, pa.int32()), lines), "\n"),
                pa.array([counts[a:b].tobytes() for a, b in pairwise(upto.tolist())], pa.binary())], ["part", "lang", "phrases", "counts"])

    return texts.mapInArrow(run, "part int, lang string, phrases string, counts binary")


class Trie(NamedTuple):
    """A double-array trie over words.

    ``letters`` are the sorted hashes of its words, ``numbers`` count these from 1. Word ``c`` leads
    from state ``s`` to ``base[s] + c`` if ``check`` of that is ``s``. ``phrase``
    numbers the accepting states, others have -1. State 0 is the root; the arrays
    have room for every step.
    """

    letters: np.ndarray
    numbers: np.ndarray
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray

    def count(self, places: Places, phrases: int, starts: np.ndarray | None = None, times: np.ndarray | None = None) -> np.ndarray:
        """How often each of the ``phrases`` occurs; given ``starts``, only there, and as many ``times`` as each of these counts."""
        letter = np.minimum(np.searchsorted(self.letters, places.hashes), len(self.letters) - 1)
        letter = np.where(self.letters[letter] == places.hashes, self.numbers[letter], 0)
        at = np.arange(len(letter)) if starts is None else starts
        times = np.ones(len(at), np.int64) if times is None else times
        state, seen = np.zeros(len(at), np.int64), np.zeros(phrases, np.int64)
        for depth in range(LONGEST):
            inside = places.left[at] > depth
            at, state, times = at[inside], state[inside], times[inside]
            step = self.base[state] + letter[at + depth]
            known = (letter[at + depth] > 0) & (self.check[step] == state)
            at, state, times = at[known], step[known], times[known]
            found = self.phrase[state]
            np.add.at(seen, found[found >= 0], times[found >= 0])
        return seen


def build_trie(hashes: np.ndarray, first: np.ndarray) -> Trie:
    """The trie of phrases, at least one, whose words have the ``hashes`` from ``first[i]`` to ``first[i + 1]``."""
    letters, codes, often = np.unique(hashes, return_inverse=True, return_counts=True)
    numbers = np.empty(len(letters), np.int32)
    numbers[np.argsort(-often, kind="stable")] = np.arange(1, len(letters) + 1)  # steps to frequent words stay close together
    codes, sizes, room, draw = numbers[codes].astype(np.int64), np.diff(first), len(letters) + 1, Random(1)
    spare = 2 * room + len(codes) + 2 * WINDOW
    base, check, phrase = (np.full(2 * spare, empty, np.int32) for empty in (0, -1, -1))
    state, frontier = np.zeros(len(sizes), np.int64), room
    for depth in range(int(sizes.max())):
        alive = np.flatnonzero(sizes > depth)
        edges, of = np.unique(state[alive] * room + codes[first[alive] + depth], return_inverse=True)
        parents, begins, fans = np.unique(edges // room, return_index=True, return_counts=True)
        steps = edges % room
        for i in np.argsort(-fans, kind="stable")[:np.count_nonzero(fans > 1)].tolist():  # the widest first, while there is room
            own = steps[begins[i]:begins[i] + fans[i]]
            start = frontier
            for _ in range(6):
                at = draw.randint(room, frontier)
                gaps = at + np.flatnonzero(check[at:at + max(16, WINDOW // len(own))] < 0)
                fits = (check[gaps[:, None] + (own - own[0])] < 0).all(axis=1)
                if fits.any():
                    start = int(gaps[fits.argmax()])
                    break
            base[parents[i]], slots = start - own[0], start - own[0] + own
            check[slots] = parents[i]
            frontier = max(frontier, int(slots[-1]) + 1)
            if frontier + spare > len(base):
                base, check, phrase = (np.append(x, np.full(len(x), empty, np.int32)) for x, empty in ((base, 0), (check, -1), (phrase, -1)))
        single = fans == 1  # these fit into any gap
        slots = room + np.flatnonzero(check[room:frontier + len(fans)] < 0)[:np.count_nonzero(single)]
        base[parents[single]], check[slots] = slots - steps[begins[single]], parents[single]
        frontier = max(frontier, int(slots.max(initial=0)) + 1)
        state[alive] = (base[edges // room] + steps)[of]
        ends = np.flatnonzero(sizes == depth + 1)
        phrase[state[ends]] = ends
    return Trie(letters, numbers, *(x[:frontier + room] for x in (base, check, phrase)))


def _count(candidates: DataFrame) -> DataFrame:
    """``(lang, phrase, n)`` of all candidates of two words or more, each part counted with a trie of its own."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = pa.table([pa.array([], pa.string()), pa.array([], pa.string()), pa.array([], pa.int64())], ["lang", "text", "n"])
        for batch in batches:
            lines = pc.split_pattern(batch.column("phrases"), "\n")
            counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.int32).astype(np.int64)
            more = pa.table([batch.column("lang").take(pc.list_parent_indices(lines)), lines.flatten(), pa.array(counts)], longest.column_names)
            longest = pa.concat_tables([longest, more]).group_by(["lang", "text"], use_threads=False).aggregate(
                [("n", "sum")]).rename_columns(longest.column_names)
        for block, langs, places in _blocks(longest.combine_chunks().to_batches(), size=1 << 40):
            starts, sizes, sums = places.words.first[:-1], np.diff(places.words.first), prefix_sums(places.hashes)
            own = []
            for size in range(2, LONGEST + 1):
                row = np.flatnonzero(sizes >= size)
                row = row[np.sort(np.unique(span_hashes(sums, starts[row], starts[row] + size), return_index=True)[1])]
                own.append((row, np.full(len(row), size)))
            row, size = map(np.concatenate, zip(*own, strict=True))
            first = np.append(0, np.cumsum(size))
            trie = build_trie(places.hashes[np.repeat(starts[row] - first[:-1], size) + np.arange(first[-1])], first)
            seen = trie.count(places, len(row), starts, longest["n"].to_numpy())
            phrases = [_strings(block, places.words.starts[starts[r]], places.words.ends[starts[r] + s - 1]) for r, s in own]
            yield pa.RecordBatch.from_arrays([pa.array(langs[row], pa.string()), pa.concat_arrays(phrases), pa.array(seen)], ["lang", "phrase", "n"])

    return candidates.groupBy("part").applyInArrow(count, COUNTS)


def count_frequent(docs: DataFrame, folder: str, least: int = 30, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``(lang, phrase, n)`` of all phrases of one to four words that occur ``least`` times or more in a language.

    The phrase null has the number of all words of a language. Phrases don't cross
    ``. , ; : ! ?`` or line ends; their words are what stands between blanks and tabs,
    with A-Z in lower case. Occurrences may overlap. A null language counts as ``und``,
    null and empty texts have no words, repeated rows count as often as they come, and
    other columns are not read. Counts are written to ``folder``, which must not exist.
    """
    spark = docs.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = written(count_words(texts).where(F.col("phrase").isNull() | (F.col("n") >= least)), "words")
    frequent = [_frequent_buckets(words.where("phrase is not null").select("lang", F.col("phrase").alias("text")), lambda p: p.hashes, 1)]
    for _ in range(2, LONGEST + 1):
        shorter = list(frequent)
        frequent.append(_frequent_buckets(texts, lambda p, shorter=shorter: _longest(p, shorter)[1], least))
    parts = -(-sum(int(np.bitwise_count(bits.value).sum()) for bits in frequent[1:]) // TRIE_PHRASES)
    if parts:
        phrases = written(_count(_candidates(texts, frequent, parts)).where(F.col("n") >= least), "phrases")
    for bits in frequent:
        bits.destroy()
    return words.unionByName(phrases) if parts else words


def collocations(counts: DataFrame, top: int = 2000, absorbed: int = 80) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language, from ``count_frequent``.

    A phrase that occurs ``a`` times is cut into two parts with ``l`` and ``r``
    occurrences where ``floor(2000000 * a / (l + r))`` is lowest, at the first such
    place; that is its score. It is left out if a longer phrase that holds it occurs
    at least ``absorbed`` percent as often. Ties go to the more frequent phrase, then
    to the first in byte order. ``n`` counts the words of the language. Without
    frequent phrases the result is empty.
    """
    words = counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    phrases = words.where("size > 1")
    cut = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr(
        "transform(sequence(1, size - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') as left,"
        " array_join(slice(words, k + 1, size), ' ') as right))")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    part = lambda side, n: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    scored = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = phrases.where("size > 2").select("lang", "n", F.explode(F.array_distinct(F.expr(
        "flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(words, i, s), ' '))))")))
        .alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.lit(100) * F.col("longer") < F.lit(absorbed) * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    total = counts.where("phrase is null").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
